"""Exact ranks and ordered positions without a single-task window.

A plain ``row_number()`` over a window with no partition key, or one keyed by a
two-valued label, runs on one or two tasks.  Here rows are first split into
buckets that are contiguous in the sort order (a prefix of a hash, or an
equal-width slice of an integer key).  Per-bucket counts form a small table
whose running sums give each bucket's starting offset; rows are then ranked
only within their own bucket, in parallel, and the offset is added.  The
result equals the plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore.operators.joins import join_null_safe

# Target number of rows ranked together in one bucket.
ROWS_PER_BUCKET = 1_000_000
# Upper bound on buckets per group; it bounds the offsets table (and its broadcast).
MAX_BUCKET_BITS = 20


def bucket_bits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bits of hash prefix giving buckets of about ``rows_per_bucket`` rows."""
    if n_rows <= rows_per_bucket:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / rows_per_bucket)))


def seeded_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit order key: reproducible for a (seed, salt) pair, independent across salts."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *cols)


def hash_prefix(h: Column, bits: int) -> Column:
    """Bucket of a signed 64-bit hash: its top ``bits`` bits, non-decreasing in ``h``."""
    if bits <= 0:
        return F.lit(0)
    return F.shiftright(h, 64 - bits)


def equal_width(key: str, low: int, high: int,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Bucket of an integer key in [low, high], non-decreasing in the key.

    For unique keys, no bucket holds more than ``rows_per_bucket`` rows while the keys span up to
    2^20 times as many values.  Beyond that, buckets get wider, and hold more rows where keys are dense.
    """
    span = max(1, high - low + 1)
    n_buckets = max(1, min(2 ** MAX_BUCKET_BITS, math.ceil(span / rows_per_bucket)))
    width = max(1, math.ceil(span / n_buckets))
    return F.expr(f"(`{key}` - {low}) div {width}")


def rank_within(df: DataFrame, order_by: Sequence[str], bucket: Column, *,
                partition_by: Sequence[str] = (), rank_col: str = "rank",
                ties: str = "min", small_groups: bool = True,
                counts_from: DataFrame | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based rank of each row by ``order_by`` within ``partition_by``.

    ``bucket`` must be non-decreasing in the first ``order_by`` column and equal
    for equal values of it.  With ``ties='min'`` equal keys share the number of
    rows strictly before them (``rank() - 1``); with ``ties='row'`` every row gets
    its own rank (``row_number() - 1``), so ``order_by`` should then be unique.
    ``small_groups`` says the partition keys take few values (labels, draws), so
    the offsets table, at most groups x 2^20 rows, is broadcast.
    ``counts_from`` may give a cheaper plan holding exactly the same rows (the
    keys are all that is read), so ``df`` itself is computed only once.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    source = b if counts_from is None else counts_from.withColumn("_bucket", bucket)
    counts = source.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, [*parts, "_bucket"])
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_by)
    position = F.rank() if ties == "min" else F.row_number()
    return (joined.withColumn(rank_col, (F.col("_offset") + position.over(inside) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def int_key_range(df: DataFrame, key: str) -> tuple[int, int, int]:
    """(min, max, count) of an integer column, in one aggregate."""
    row = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    low, high, n = row[0], row[1], row[2]
    return (int(low) if low is not None else 0, int(high) if high is not None else 0, int(n))


def dense_positions(df: DataFrame, key: str, out_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                    counts_from: DataFrame | None = None) -> DataFrame:
    """``out_col`` = number of rows whose integer ``key`` is strictly smaller.

    For unique keys these are 0..n-1, contiguous, increasing with the key, and
    independent of how the data is partitioned.  ``counts_from``: see ``rank_within``.
    """
    low, high, n = int_key_range(df if counts_from is None else counts_from, key)
    bucket = equal_width(key, low, high, rows_per_bucket)
    return rank_within(df, [key], bucket, rank_col=out_col, ties="min", counts_from=counts_from)


def cumulative_below(df: DataFrame, value_col: str, weights: Sequence[str], bucket: Column, *,
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """For rows distinct in (partition_by, value_col), add ``<w>_below`` for each weight column:
    the sum of ``w`` over rows of the same group with a strictly smaller value.

    ``bucket`` must be non-decreasing in the value.  Bucket totals (a small
    table) give each bucket's starting sums; running sums then only run inside
    a bucket, so groups are processed by many tasks rather than one each.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*parts, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", *[
        F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights])
    joined = join_null_safe(b, offsets, [*parts, "_bucket"])
    inside = Window.partitionBy(*parts, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        joined = joined.withColumn(f"{w}_below", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return joined.drop("_bucket", *[f"_o_{w}" for w in weights])
