"""Descriptive statistics with exact, linearly interpolated percentiles.

Spark's exact ``percentile`` keeps every distinct value of a group in the one
task that finishes the group, which fails for a group holding a third of a
large table.  ``exact_percentiles`` gets the same numbers in bounded memory:

1. a quantile sketch (``percentile_approx``) brackets each wanted order
   statistic between two values L <= x <= U, ten times wider than its error;
2. one aggregate pass counts, exactly and with map-side combining, the rows
   below L;
3. only rows inside [L, U] (a small band) are grouped by distinct value and
   ranked to find the exact order statistics.

Groups too small for the sketch's steps to separate neighbours are their own band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore.functions.columns import nan_to_null, round_half_even
from txscore.operators.joins import join_null_safe
from txscore.sources.state import written

# Sketch accuracy: the band searched exactly is about 10/accuracy of a group's rows on each
# side of a target.  Only the band's distinct values are ranked, and money carries two
# decimals, so even a huge group's band holds few distinct values.
SKETCH_ACCURACY = 10_000


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: Sequence[float], *, accuracy: int = SKETCH_ACCURACY,
                      extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``p0..p{m-1}``, the interpolated percentiles.

    The percentile at p is x_lo + (h - lo) * (x_hi - x_lo) with h = p*(n-1) over
    the sorted non-null values (NaN counts as null), as NumPy and SQL
    ``percentile_cont`` define it.  Groups without values give n = 0 and null
    percentiles.  ``extra`` maps output names to aggregates of ``_v`` (the
    value) computed in the same first pass.
    """
    g = list(group_cols)
    extra = extra or {}
    reach = 10.0 / accuracy
    values = df.select(*g, nan_to_null(F.col(value_col).cast("double")).alias("_v"))
    probes = [min(1.0, max(0.0, p + d)) for p in probs for d in (-reach, reach)]
    # Written, so that the planner knows its size: it is only broadcast when small.
    stats = written(values.groupBy(*g).agg(
        F.count("_v").alias("n"), F.percentile_approx("_v", probes, accuracy).alias("_q"),
        *[agg.alias(name) for name, agg in extra.items()]), "group-statistics")

    def bound(probe: int, otherwise: float) -> Column:
        return F.when(F.col("n") > 4 / reach, F.get("_q", F.lit(probe))).otherwise(F.lit(otherwise))

    targets = stats.where("n > 0").select(*g, F.array(*[
        F.struct(bound(2 * i, float("-inf")).alias("low"), bound(2 * i + 1, float("inf")).alias("high"),
                 (F.lit(float(p)) * (F.col("n") - 1)).alias("at")) for i, p in enumerate(probs)]).alias("_t"))
    joined = join_null_safe(values.where(F.col("_v").isNotNull()), targets, g)
    marks = join_null_safe(joined.groupBy(*g).agg(F.array(*[
        F.count_if(F.col("_v") < F.col("_t")[i]["low"]) for i in range(len(probs))]).alias("_below")), targets, g)

    inside = F.array(*[F.when(F.col("_v").between(F.col("_t")[i]["low"], F.col("_t")[i]["high"]), F.lit(i))
                       for i in range(len(probs))])
    band = (joined.select(*g, "_v", F.explode(F.array_compact(inside)).alias("_i"))
            .groupBy(*g, "_i", "_v").agg(F.count("*").alias("_c")))
    lower = Window.partitionBy(*g, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_null_safe(band, marks, g).select(
        *g, "_i", "_v", "_c", F.get("_t", F.col("_i"))["at"].alias("_at"),
        (F.get("_below", F.col("_i")) + F.coalesce(F.sum("_c").over(lower), F.lit(0))).alias("_start"))

    def percentile(i: int) -> Column:
        def value_at(rank: Column) -> Column:
            held = (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_c"))
            return F.max(F.when((F.col("_i") == i) & held, F.col("_v")))

        at, low = F.max(F.when(F.col("_i") == i, F.col("_at"))), value_at(F.floor("_at"))
        return low + (at - F.floor(at)) * (value_at(F.ceil("_at")) - low)

    names = [f"p{i}" for i in range(len(probs))]
    found = ranked.groupBy(*g).agg(*[percentile(i).alias(name) for i, name in enumerate(names)])
    return join_null_safe(stats.drop("_q"), found, g, "left").select(*g, "n", *names, *extra)


def describe(df: DataFrame, group_cols: Sequence[str], value_col: str, places: int = 2) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max of one column per group.

    Nulls are skipped; std is null under two values; every value but the count
    is rounded half to even at ``places`` decimals.  Groups whose values are
    all null keep a row with count 0.  The moments come from the same pass as
    the percentile sketch.
    """
    g = list(group_cols)
    if not g:
        df = df.withColumn("_all", F.lit(0))
        g = ["_all"]
    v = F.col("_v")
    q = exact_percentiles(df, g, value_col, [0.25, 0.5, 0.75], extra={
        "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)})

    def r(c: str):
        return round_half_even(F.col(c), places)

    out = q.select(*g, F.col("n").alias("count"), r("mean").alias("mean"), r("std").alias("std"),
                   r("min").alias("min"), r("p0").alias("p25"), r("p1").alias("p50"), r("p2").alias("p75"),
                   r("max").alias("max"))
    return out.drop("_all")
