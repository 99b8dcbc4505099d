"""Balance-error features over the prepared transaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators import features as feat
from txscore.operators import prepare
from txscore.sources import tables


def _kept_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.normalize_columns(prepare.filter_types(tables.txn_log(spark, data_dir)))


def balance_error_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver balances stuck at zero despite a non-zero amount marked -1, with the receiver-side error."""
    out = feat.balance_error_dest(_kept_renamed(spark, data_dir))
    return out.select("row_seq", "amount", "oldBalanceDest", "newBalanceDest", "errorBalanceDest")


def balance_error_orig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender balances stuck at zero despite a non-zero amount blanked, with the sender-side error."""
    out = feat.balance_error_orig(_kept_renamed(spark, data_dir))
    return out.select("row_seq", "amount", "oldBalanceOrig", "newBalanceOrig", "errorBalanceOrig")


def receiver_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every transaction's receiver got in the 24 hours before it, and how long it had been quiet."""
    return feat.receiver_velocity(prepare.filter_types(tables.txn_log(spark, data_dir)))


# ---------------------------------------------------------------- expected results as DuckDB SQL

RECEIVER_VELOCITY_SQL = """
WITH k AS (SELECT row_seq, step, nameDest, amount FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT'))
SELECT row_seq, step, nameDest,
       CASE WHEN nameDest IS NOT NULL THEN count(*) OVER day END AS received_count,
       CASE WHEN nameDest IS NOT NULL THEN coalesce(sum(amount) OVER day, 0.0) END AS received_amount,
       CASE WHEN nameDest IS NOT NULL THEN CAST(step - max(step) OVER earlier AS INTEGER) END AS hours_since_last
FROM k WINDOW
  day AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
  earlier AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

BALANCE_ERROR_DEST_SQL = """
WITH k AS (
  SELECT row_seq, amount, oldbalanceDest AS o, newbalanceDest AS n,
         oldbalanceDest = 0 AND newbalanceDest = 0 AND (amount IS NULL OR amount <> 0) AS m
  FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT')
), v AS (
  SELECT row_seq, amount, CASE WHEN m THEN -1.0 ELSE o END AS o2, CASE WHEN m THEN -1.0 ELSE n END AS n2 FROM k
)
SELECT row_seq, amount, o2 AS oldBalanceDest, n2 AS newBalanceDest, o2 + amount - n2 AS errorBalanceDest FROM v
"""

BALANCE_ERROR_ORIG_SQL = """
WITH k AS (
  SELECT row_seq, amount, oldbalanceOrg AS o, newbalanceOrig AS n,
         oldbalanceOrg = 0 AND newbalanceOrig = 0 AND (amount IS NULL OR amount <> 0) AS m
  FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT')
), v AS (
  SELECT row_seq, amount, CASE WHEN m THEN NULL ELSE o END AS o2, CASE WHEN m THEN NULL ELSE n END AS n2 FROM k
)
SELECT row_seq, amount, o2 AS oldBalanceOrig, n2 AS newBalanceOrig, n2 + amount - o2 AS errorBalanceOrig FROM v
"""
