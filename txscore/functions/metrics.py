"""Confusion counts and the ratios built on them, as single aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscore import config


def predicted(probability: Column, threshold: float = config.THRESHOLD) -> Column:
    """1 when the probability is strictly above the threshold, else 0; a null probability predicts 0."""
    return F.coalesce(probability > F.lit(threshold), F.lit(False)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_aggs(pred: Column, label: Column) -> list[Column]:
    """tp, fp, fn, tn as bigint aggregates of a 0/1 prediction against a 0/1 label."""
    p = pred == 1
    y = label == 1
    return [
        F.count_if(p & y).alias("tp"),
        F.count_if(p & (label == 0)).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & (label == 0)).alias("tn"),
    ]


def precision(tp: str = "tp", fp: str = "fp") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fp))


def recall(tp: str = "tp", fn: str = "fn") -> Column:
    return ratio(F.col(tp), F.col(tp) + F.col(fn))


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    return ratio(2 * F.col(tp), 2 * F.col(tp) + F.col(fp) + F.col(fn))
