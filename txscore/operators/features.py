"""Balance features and the type encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscore.functions.columns import not_zero_or_null


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing: {missing}")


def balance_error_dest(df: DataFrame) -> DataFrame:
    """Receiver balances stuck at zero despite a non-zero amount become -1; add errorBalanceDest.

    The mask is decided once from the original balances (a null amount counts
    as non-zero), then errorBalanceDest = old + amount - new over the masked
    balances, null when any operand is null.
    """
    _require(df, "oldBalanceDest", "newBalanceDest")
    mask = (F.col("oldBalanceDest") == 0) & (F.col("newBalanceDest") == 0) & not_zero_or_null(F.col("amount"))
    masked = df.withColumns({
        "oldBalanceDest": F.when(mask, F.lit(-1.0)).otherwise(F.col("oldBalanceDest")),
        "newBalanceDest": F.when(mask, F.lit(-1.0)).otherwise(F.col("newBalanceDest")),
    })
    return masked.withColumn("errorBalanceDest",
                             F.col("oldBalanceDest") + F.col("amount") - F.col("newBalanceDest"))


def balance_error_orig(df: DataFrame) -> DataFrame:
    """Sender balances stuck at zero despite a non-zero amount become missing; add errorBalanceOrig.

    errorBalanceOrig = new + amount - old over the masked balances.
    """
    _require(df, "oldBalanceOrig", "newBalanceOrig")
    mask = (F.col("oldBalanceOrig") == 0) & (F.col("newBalanceOrig") == 0) & not_zero_or_null(F.col("amount"))
    missing = F.lit(None).cast("double")
    masked = df.withColumns({
        "oldBalanceOrig": F.when(mask, missing).otherwise(F.col("oldBalanceOrig")),
        "newBalanceOrig": F.when(mask, missing).otherwise(F.col("newBalanceOrig")),
    })
    return masked.withColumn("errorBalanceOrig",
                             F.col("newBalanceOrig") + F.col("amount") - F.col("oldBalanceOrig"))


def receiver_velocity(df: DataFrame, hours: int = 24) -> DataFrame:
    """Transactions and money each row's receiver got in the ``hours`` steps before, and hours since the last one.

    Rows of one step don't see each other.  A receiver's rows are first summed per step, so the window over
    a busy receiver holds one row per hour and never its single transactions.  Without a receiver all
    three are null.
    """
    hourly = df.where("nameDest IS NOT NULL").groupBy("nameDest", "step").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("money"))
    by_step = Window.partitionBy("nameDest").orderBy("step")
    before = by_step.rangeBetween(-hours, -1)
    history = hourly.select(
        "nameDest", "step", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("received_count"),
        F.coalesce(F.sum("money").over(before), F.lit(0.0)).alias("received_amount"),
        (F.col("step") - F.lag("step").over(by_step)).cast("int").alias("hours_since_last"))
    return df.select("row_seq", "step", "nameDest").join(history, ["nameDest", "step"], "left").select(
        "row_seq", "step", "nameDest", "received_count", "received_amount", "hours_since_last")
