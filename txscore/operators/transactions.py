"""Checks and reports over raw transaction lines.

All of these are single aggregations (with map-side partial aggregation, so
a receiving account or sender holding a large share of rows costs no more
than any other key) or narrow filters; none needs a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import metrics as M
from txscore.functions.columns import exact_equal, not_zero_or_null
from txscore.operators.stats import describe

RAW_BALANCES = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
# Account names: senders are 'C' + digits, receivers 'C' (customer) or 'M' (merchant) + digits.
SENDER_NAME = r"^C[0-9]+\z"
RECEIVER_NAME = r"^[CM][0-9]+\z"


def line_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a line breaks, or null for a line fit for training."""
    type_ok = F.coalesce(F.col("type").isin(list(config.KNOWN_TYPES)), F.lit(False))
    balance_missing = None
    for c in RAW_BALANCES:
        balance_missing = F.col(c).isNull() if balance_missing is None else balance_missing | F.col(c).isNull()
    names_ok = (F.coalesce(F.col("nameOrig").rlike(SENDER_NAME), F.lit(False))
                & F.coalesce(F.col("nameDest").rlike(RECEIVER_NAME), F.lit(False)))
    labels_ok = (F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False))
                 & F.coalesce(F.col("isFlaggedFraud").isin(0, 1), F.lit(False)))
    reason = (F.when(~type_ok, "type_unknown")
              .when(F.col("amount").isNull(), "amount_missing")
              .when(F.col("amount") < 0, "amount_negative")
              .when(balance_missing, "balance_missing")
              .when(~names_ok, "name_malformed")
              .when(~labels_ok, "label_invalid"))
    return df.withColumn("reason", reason)


def invalid_lines(df: DataFrame) -> DataFrame:
    """row_seq and reason of every line that breaks a rule; repeated lines are judged separately."""
    return line_reject_reason(df).where(F.col("reason").isNotNull()).select("row_seq", "reason")


def duplicate_lines(df: DataFrame, position: str = "row_seq") -> DataFrame:
    """Groups of lines equal in every column but their position (nulls equal nulls)."""
    cols = [c for c in df.columns if c != position]
    return (df.groupBy(*cols)
            .agg(F.min(position).alias("first_row_seq"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_row_seq", "copies"))


def hourly_fraud_rate(kept: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per step; a late line counts under its own step."""
    return (kept.groupBy("step")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isFraud") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("rows")))


def top_fraud_destinations(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k receiving accounts with the most frauds (ties by name), with their traffic.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged at the end,
    so only k rows per partition move after the aggregate.
    """
    per_dest = (kept.where(F.col("nameDest").isNotNull())
                .groupBy("nameDest")
                .agg(F.count_if(F.col("isFraud") == 1).alias("frauds"), F.count(F.lit(1)).alias("rows"))
                .where(F.col("frauds") >= 1))
    top = per_dest.orderBy(F.desc("frauds"), F.asc("nameDest")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("frauds"), F.asc("nameDest")))
    return top.select(rank.cast("int").alias("rank"), "nameDest", "frauds", "rows")


def approx_daily_accounts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, HyperLogLog++ estimates of distinct senders and receivers (relative sd ``rsd``)."""
    day = (F.expr("(step - 1) div 24") + 1).cast("int")
    return (df.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("nameOrig", rsd).cast("double").alias("approx_senders"),
                 F.approx_count_distinct("nameDest", rsd).cast("double").alias("approx_receivers")))


def approx_amount_quantiles(df: DataFrame, probs: Sequence[float] = (0.01, 0.5, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Per known type, amounts at the given quantiles from a sketch with rank error n/accuracy."""
    valid = df.where(F.col("type").isin(list(config.KNOWN_TYPES)) & F.col("amount").isNotNull())
    per_type = valid.groupBy("type").agg(
        F.percentile_approx("amount", list(probs), accuracy).alias("_vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_vals").alias("value"))
    return (per_type.select("type", F.explode(pairs).alias("_z"))
            .select("type", F.col("_z.q").alias("q"), F.col("_z.value").alias("value")))


def balance_mask_counts(kept: DataFrame) -> DataFrame:
    """Per kept type: rows, rows each balance feature would mask, and zero-amount rows."""
    amount_nz = not_zero_or_null(F.col("amount"))
    return kept.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("oldbalanceDest") == 0) & (F.col("newbalanceDest") == 0) & amount_nz).alias("masked_dest"),
        F.count_if((F.col("oldbalanceOrg") == 0) & (F.col("newbalanceOrig") == 0) & amount_nz).alias("masked_orig"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"))


def rule_baseline_metrics(kept: DataFrame) -> DataFrame:
    """Confusion counts and scores of two fixed rules, in one pass over the rows.

    Rule A (sender drained): amount equals the sender's old balance.
    Rule B (receiver empty): the receiver's old balance is 0.
    """
    rules = {
        "A": exact_equal(F.col("amount"), F.col("oldbalanceOrg")),
        "B": exact_equal(F.col("oldbalanceDest"), F.lit(0.0)),
    }
    y = F.col("isFraud")
    aggs = []
    for name, pred in rules.items():
        aggs += [F.count_if(pred & (y == 1)).alias(f"{name}_tp"), F.count_if(pred & (y == 0)).alias(f"{name}_fp"),
                 F.count_if(~pred & (y == 1)).alias(f"{name}_fn"), F.count_if(~pred & (y == 0)).alias(f"{name}_tn")]
    wide = kept.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"{n}_tp").alias("tp"), F.col(f"{n}_fp").alias("fp"),
                 F.col(f"{n}_fn").alias("fn"), F.col(f"{n}_tn").alias("tn")) for n in rules])).alias("_r")).select("_r.*")
    return long.select("rule", "tp", "fp", "fn", "tn", M.precision().alias("precision"),
                       M.recall().alias("recall"), M.f1().alias("f1"))


def flag_rule_metrics(df: DataFrame) -> DataFrame:
    """The legacy flag against the label per stored type value (null type is its own group)."""
    flag, y = F.col("isFlaggedFraud"), F.col("isFraud")
    out = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((flag == 1) & (y == 1)).alias("tp"),
        F.count_if((flag == 1) & (y == 0)).alias("fp"),
        F.count_if((flag == 0) & (y == 1)).alias("fn"))
    return out.select("type", "rows", "tp", "fp", "fn", M.precision().alias("precision"), M.recall().alias("recall"))


def profile_amounts(df: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of amount per stored type value, to 2 places."""
    return describe(df, ["type"], "amount")
