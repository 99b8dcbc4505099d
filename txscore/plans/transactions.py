"""Jobs over the raw transaction export: quarantine, duplicates and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import prepare
from txscore.operators import transactions as ops
from txscore.operators.matching import match_in_order
from txscore.sources import tables
from txscore.sources.state import new_id, workspace

# Hours within which transferred money is expected to be cashed out.
CASH_OUT_STEPS = 24


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_types(tables.txn_log(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every export line unfit for training, with the first rule it breaks.

    The failing lines are written to a new quarantine table of this run; the
    export itself is only read.
    """
    bad = ops.invalid_lines(tables.txn_log(spark, data_dir))
    path = f"{workspace(spark, data_dir)}/quarantine/txn_log/{new_id('run')}"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of export lines that repeat in every column but their position."""
    return ops.duplicate_lines(tables.txn_log(spark, data_dir))


def fraud_rate_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count and rate of fraud among TRANSFER and CASH_OUT rows."""
    return ops.hourly_fraud_rate(_kept(spark, data_dir))


def top_fraud_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten receiving accounts that took the most frauds, with their traffic."""
    return ops.top_fraud_destinations(_kept(spark, data_dir))


def approx_daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, estimated distinct senders and receivers (HyperLogLog++, 1% relative sd)."""
    return ops.approx_daily_accounts(tables.txn_log(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known type, the 1st, 50th and 99th percentile of amount from a quantile sketch."""
    return ops.approx_amount_quantiles(tables.txn_log(spark, data_dir))


def balance_mask_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept type, rows whose balances contradict a non-zero amount."""
    return ops.balance_mask_counts(_kept(spark, data_dir))


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the sender-drained and receiver-empty rules over kept rows."""
    return ops.rule_baseline_metrics(_kept(spark, data_dir))


def flag_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy fraud flag against the label, per stored type value."""
    return ops.flag_rule_metrics(tables.txn_log(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics per stored type value, dirty variants included."""
    return ops.profile_amounts(tables.txn_log(spark, data_dir))


def trace_cash_outs(spark: SparkSession, data_dir: str, span: int = CASH_OUT_STEPS) -> DataFrame:
    """Every transfer with the cash-out of the same amount that follows within ``span`` hours, each used once."""
    amount = F.col("amount")
    rows = tables.txn_log(spark, data_dir).where(
        F.col("type").isin("TRANSFER", "CASH_OUT") & (amount > 0) & ~F.isnan(amount) & (amount < float("inf")))
    found = match_in_order(rows, F.col("type") == "TRANSFER", span)
    return found.select(F.col("opener").alias("transfer_row_seq"), "amount", F.col("closer").alias("cash_out_row_seq"),
                        (F.col("closer_step") - F.col("opener_step")).alias("hours_between"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_KEPT = "type IN ('TRANSFER', 'CASH_OUT')"

VALIDATE_TRANSACTIONS_SQL = """
SELECT row_seq, reason FROM (
  SELECT row_seq, CASE
    WHEN type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'type_unknown'
    WHEN amount IS NULL THEN 'amount_missing'
    WHEN amount < 0 THEN 'amount_negative'
    WHEN oldbalanceOrg IS NULL OR newbalanceOrig IS NULL OR oldbalanceDest IS NULL
         OR newbalanceDest IS NULL THEN 'balance_missing'
    WHEN nameOrig IS NULL OR NOT regexp_full_match(nameOrig, 'C[0-9]+')
         OR nameDest IS NULL OR NOT regexp_full_match(nameDest, '[CM][0-9]+') THEN 'name_malformed'
    WHEN isFraud IS NULL OR isFraud NOT IN (0, 1)
         OR isFlaggedFraud IS NULL OR isFlaggedFraud NOT IN (0, 1) THEN 'label_invalid'
  END AS reason
  FROM txn_log
) WHERE reason IS NOT NULL
"""

DUPLICATE_LINES_SQL = """
SELECT min(row_seq) AS first_row_seq, count(*) AS copies FROM txn_log
GROUP BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
         oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
HAVING count(*) >= 2
"""

FRAUD_RATE_BY_STEP_SQL = f"""
SELECT step, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS DOUBLE) / count(*) AS fraud_rate
FROM txn_log WHERE {_KEPT} GROUP BY step
"""

TOP_FRAUD_DESTINATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY frauds DESC, nameDest) AS INTEGER) AS rank, nameDest, frauds, rows
FROM (
  SELECT nameDest, count(*) FILTER (WHERE isFraud = 1) AS frauds, count(*) AS rows
  FROM txn_log WHERE {_KEPT} AND nameDest IS NOT NULL
  GROUP BY nameDest HAVING count(*) FILTER (WHERE isFraud = 1) >= 1
)
QUALIFY rank <= 10
"""

BALANCE_MASK_COUNTS_SQL = f"""
SELECT type, count(*) AS rows,
       count(*) FILTER (WHERE oldbalanceDest = 0 AND newbalanceDest = 0
                        AND (amount IS NULL OR amount <> 0)) AS masked_dest,
       count(*) FILTER (WHERE oldbalanceOrg = 0 AND newbalanceOrig = 0
                        AND (amount IS NULL OR amount <> 0)) AS masked_orig,
       count(*) FILTER (WHERE amount = 0) AS zero_amount
FROM txn_log WHERE {_KEPT} GROUP BY type
"""

_SCORES = """
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall"""

RULE_BASELINE_METRICS_SQL = f"""
WITH r AS (
  SELECT 'A' AS rule, coalesce(amount = oldbalanceOrg, false) AS p, isFraud FROM txn_log WHERE {_KEPT}
  UNION ALL
  SELECT 'B' AS rule, coalesce(oldbalanceDest = 0, false) AS p, isFraud FROM txn_log WHERE {_KEPT}
), c AS (
  SELECT rule, count(*) FILTER (WHERE p AND isFraud = 1) AS tp, count(*) FILTER (WHERE p AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE NOT p AND isFraud = 1) AS fn, count(*) FILTER (WHERE NOT p AND isFraud = 0) AS tn
  FROM r GROUP BY rule
)
SELECT rule, tp, fp, fn, tn,{_SCORES},
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
FROM c
"""

FLAG_RULE_METRICS_SQL = f"""
WITH c AS (
  SELECT type, count(*) AS rows,
         count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 1) AS tp,
         count(*) FILTER (WHERE isFlaggedFraud = 1 AND isFraud = 0) AS fp,
         count(*) FILTER (WHERE isFlaggedFraud = 0 AND isFraud = 1) AS fn
  FROM txn_log GROUP BY type
)
SELECT type, rows, tp, fp, fn,{_SCORES}
FROM c
"""

PROFILE_NUMERIC_SQL = """
SELECT type, count(amount) AS count,
       round_even(avg(amount) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(amount) * 100, 0) / 100 AS std,
       round_even(min(amount) * 100, 0) / 100 AS min,
       round_even(quantile_cont(amount, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(amount, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(amount, 0.75) * 100, 0) / 100 AS p75,
       round_even(max(amount) * 100, 0) / 100 AS max
FROM txn_log GROUP BY type
"""
