"""Exact, reproducible stratified splits, samples, draws and folds.

Class counts fix how many rows of each label land in each part (the size
rules below); which rows do is decided by a seeded hash of the row key, so a
rerun, a repartitioning or an executor retry gives the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.operators.ranking import ROWS_PER_BUCKET, bucket_bits, hash_prefix, seeded_hash
from txscore.sources.state import written

LABELS = (0, 1)
# Standard deviations by which a draw's hash bound exceeds the expected one.
DRAW_SLACK = 8.0


class StratificationError(ValueError):
    """The labels cannot be stratified as asked (bad label, tiny class, impossible size)."""


def class_counts(df: DataFrame, label_col: str = config.LABEL) -> dict[int, int]:
    """Rows per label, validated: labels must be 0 or 1 and each class needs 2 rows.

    At most a handful of label values reach the driver, however dirty the column.
    """
    rows = df.groupBy(label_col).count().limit(8).collect()
    counts = {r[0]: int(r[1]) for r in rows}
    bad = [lab for lab in counts if lab not in LABELS]
    if bad:
        raise StratificationError(f"labels must be 0 or 1, found {bad!r}")
    for lab in LABELS:
        if counts.get(lab, 0) < 2:
            raise StratificationError(f"class {lab} has {counts.get(lab, 0)} rows; stratifying needs 2")
    return {lab: counts[lab] for lab in LABELS}


def allocate(counts: dict[int, int], k: int) -> dict[int, int]:
    """Keep ``k`` rows across classes: class c gets floor(k*n_c/n), leftovers by largest remainder.

    Remainders are compared exactly in integers; ties go to the lower label.
    """
    n = sum(counts.values())
    labels = sorted(counts)
    base = {c: k * counts[c] // n for c in labels}
    remainder = {c: k * counts[c] % n for c in labels}
    leftover = k - sum(base.values())
    for c in sorted(labels, key=lambda c: (-remainder[c], c))[:leftover]:
        base[c] += 1
    return base


def split_quotas(counts: dict[int, int], test_fraction: float = config.TEST_FRACTION,
                 stream_fraction: float = config.STREAM_FRACTION) -> dict[str, dict[int, int]]:
    """Per-class row counts of train, stream and test.

    Of n rows, k = n - ceil(test_fraction*n) stay out of test; of those k,
    k - ceil(stream_fraction*k) form train and the rest stream.  Fractions are
    multiplied in double precision, as the size rule states.
    """
    n = sum(counts.values())
    k = n - math.ceil(test_fraction * n)
    keep = allocate(counts, k)
    k2 = k - math.ceil(stream_fraction * k)
    if k2 <= 0 or k2 >= k:
        raise StratificationError(f"a train part of {k2} rows out of {k} cannot be stratified")
    train = allocate(keep, k2)
    return {
        "train": train,
        "stream": {c: keep[c] - train[c] for c in counts},
        "test": {c: counts[c] - keep[c] for c in counts},
    }


def sample_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-class rows of a stratified sample keeping floor(fraction*n) rows."""
    n = sum(counts.values())
    k = math.floor(fraction * n)
    if k < 1 or k > n - 1:
        raise StratificationError(f"a sample of {k} rows out of {n} cannot be stratified")
    return allocate(counts, k)


def draw_quotas(n: int, frauds: int, size: int) -> dict[int, int]:
    """Per-class rows of one traffic draw of ``size`` rows from a pool of n rows with f frauds.

    Frauds are floor(s*f/n), plus one when the fractional part exceeds one half.
    """
    if size >= n:
        raise StratificationError(f"a draw of {size} rows needs a pool larger than {n} rows")
    whole, rem = divmod(size * frauds, n)
    positives = whole + (1 if 2 * rem > n else 0)
    return {0: size - positives, 1: positives}


def fold_sizes(n_c: int, n_folds: int = config.N_FOLDS) -> list[int]:
    """Sizes of the folds of one class: floor(n_c/k) each, the first n_c mod k one larger."""
    base, extra = divmod(n_c, n_folds)
    return [base + (1 if i < extra else 0) for i in range(n_folds)]


def _group_match(cols: Sequence[str], key) -> Column:
    key = key if isinstance(key, tuple) else (key,)
    cond = None
    for c, v in zip(cols, key):
        e = F.col(c) == F.lit(v)
        cond = e if cond is None else cond & e
    return cond


def _segment_of(rank: Column, cols: Sequence[str], bounds: dict) -> Column:
    """Index of the segment a rank falls into, given each group's cumulative segment ends."""
    expr = None
    for key, ends in bounds.items():
        idx = sum((rank >= F.lit(e)).cast("int") for e in ends[:-1]) if len(ends) > 1 else F.lit(0)
        m = _group_match(cols, key)
        expr = F.when(m, idx) if expr is None else expr.when(m, idx)
    return expr


def _whole_bucket_segment(low: Column, n: Column, cols: Sequence[str], bounds: dict) -> Column:
    """The segment of every row of a bucket covering ranks [low, low + n), or null when a cut
    falls strictly inside the bucket and its rows must be ranked one by one."""
    expr = None
    for key, ends in bounds.items():
        cuts = ends[:-1]
        inside = None
        for e in cuts:
            c = (low < F.lit(e)) & (F.lit(e) < low + n)
            inside = c if inside is None else inside | c
        seg = sum((low >= F.lit(e)).cast("int") for e in cuts) if cuts else F.lit(0)
        value = seg if inside is None else F.when(~inside, seg)
        m = _group_match(cols, key)
        expr = F.when(m, value) if expr is None else expr.when(m, value)
    return expr


def assign_segments(df: DataFrame, key_cols: Sequence[str], sizes: dict, *,
                    salt: str, seed: int = config.SEED, label_col: str = config.LABEL,
                    segment_col: str = "segment", rows_per_bucket: int = ROWS_PER_BUCKET,
                    group_cols: Sequence[str] | None = None) -> DataFrame:
    """Cut every group into consecutive segments of the given sizes, in seeded hash order.

    Groups are the classes (``label_col``) unless ``group_cols`` names others;
    ``sizes[g]`` lists the rows of group g (a value, or a tuple for several
    group columns) in segment 0, 1, ...; they must add up to the group's rows.
    Rows are ordered by (hash, key) within their group; the group's values
    are hashed too, so groups that share rows order them independently.
    Rows are bucketed by a prefix of the hash; per-bucket counts (a small,
    broadcast table) tell which rank range each bucket covers.  A bucket that
    no cut falls inside takes its segment whole, without a shuffle; only the
    few buckets a cut splits are ranked row by row.  The counts are exact.
    """
    groups = list(group_cols) if group_cols else [label_col]
    total = sum(sum(v) for v in sizes.values())
    extra = [c for c in groups if c != label_col]
    h = seeded_hash(seed, salt, *extra, *key_cols)
    base = df.withColumn("_h", h).withColumn("_b", hash_prefix(F.col("_h"), bucket_bits(total, rows_per_bucket)))
    bounds = {g: [sum(s[: i + 1]) for i in range(len(s))] for g, s in sizes.items()}
    counts = base.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counts.withColumn("_lo", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_whole", _whole_bucket_segment(F.col("_lo"), F.col("_n"), groups, bounds)))
    # At most (number of groups) x 2^20 buckets.
    joined = base.join(F.broadcast(buckets.select(*groups, "_b", "_lo", "_whole")), [*groups, "_b"])
    whole = joined.where(F.col("_whole").isNotNull()).withColumn(segment_col, F.col("_whole"))
    inside = Window.partitionBy(*groups, "_b").orderBy("_h", *key_cols)
    split = (joined.where(F.col("_whole").isNull())
             .withColumn("_rank", F.col("_lo") + F.row_number().over(inside) - 1)
             .withColumn(segment_col, _segment_of(F.col("_rank"), groups, bounds))
             .drop("_rank"))
    return whole.unionByName(split).drop("_h", "_b", "_lo", "_whole")


def stratified_split(df: DataFrame, key_cols: Sequence[str] = ("id",), *,
                     counts: dict[int, int] | None = None,
                     test_fraction: float = config.TEST_FRACTION,
                     stream_fraction: float = config.STREAM_FRACTION,
                     seed: int = config.SEED, label_col: str = config.LABEL,
                     split_col: str = "split") -> DataFrame:
    """Label-stratified, disjoint train / stream / test parts, with exact per-class counts."""
    counts = counts or class_counts(df, label_col)
    q = split_quotas(counts, test_fraction, stream_fraction)
    names = ("train", "stream", "test")
    sizes = {c: [q[name][c] for name in names] for c in counts}
    out = assign_segments(df, key_cols, sizes, salt="split", seed=seed, label_col=label_col,
                          segment_col="_segment")
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_segment") + 1)
    return out.withColumn(split_col, name_of).drop("_segment")


def stratified_holdout(df: DataFrame, fraction: float = config.TEST_FRACTION, key_cols: Sequence[str] = ("id",), *,
                       seed: int = config.SEED, label_col: str = config.LABEL,
                       holdout_col: str = "holdout") -> DataFrame:
    """Mark a label-stratified holdout of ceil(fraction*n) rows, sized per class as the split's test part."""
    counts = class_counts(df, label_col)
    n = sum(counts.values())
    keep = allocate(counts, n - math.ceil(fraction * n))
    out = assign_segments(df, key_cols, {c: [keep[c], counts[c] - keep[c]] for c in counts}, salt="holdout", seed=seed,
                          label_col=label_col, segment_col="_segment")
    return out.withColumn(holdout_col, F.col("_segment") == 1).drop("_segment")


def stratified_sample(df: DataFrame, fraction: float, key_cols: Sequence[str] = ("id",), *,
                      counts: dict[int, int] | None = None, seed: int = config.SEED,
                      salt: str = "tune", label_col: str = config.LABEL) -> DataFrame:
    """The rows of a label-stratified sample of floor(fraction*n) rows."""
    counts = counts or class_counts(df, label_col)
    q = sample_quotas(counts, fraction)
    sizes = {c: [q[c], counts[c] - q[c]] for c in counts}
    out = assign_segments(df, key_cols, sizes, salt=salt, seed=seed, label_col=label_col,
                          segment_col="_segment")
    return out.where(F.col("_segment") == 0).drop("_segment")


def stratified_folds(df: DataFrame, key_cols: Sequence[str] = ("id",), *,
                     n_folds: int = config.N_FOLDS, counts: dict[int, int] | None = None,
                     seed: int = config.SEED, label_col: str = config.LABEL,
                     fold_col: str = "fold") -> DataFrame:
    """Assign every row a fold 0..n_folds-1; each class splits into near-equal thirds."""
    counts = counts or class_counts(df, label_col)
    sizes = {c: fold_sizes(counts[c], n_folds) for c in counts}
    return assign_segments(df, key_cols, sizes, salt="fold", seed=seed, label_col=label_col,
                           segment_col=fold_col)


def stratified_draws(df: DataFrame, sizes: Sequence[int], key_cols: Sequence[str] = ("id",), *,
                     seed: int = config.SEED, label_col: str = config.LABEL,
                     counts: dict[int, int] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Independent label-stratified draws, each of distinct rows from the whole pool.

    A row may be in several draws.  Each (draw, class) keeps its quota of smallest seeded hashes.  The class
    sizes tell below which hash these almost surely lie, so one scan writes little more than the drawn rows, and the
    exact choice is made among them.  Should a draw come out short, its bound is widened and the pool is read again.
    """
    counts = counts or _raw_counts(df, label_col)
    n, frauds = sum(counts.values()), counts.get(1, 0)
    quotas = {(d, lab): draw_quotas(n, frauds, size).get(lab, 0) for d, size in enumerate(sizes) for lab in counts}
    slack = DRAW_SLACK
    while True:
        drawn_by = []
        for d in range(len(sizes)):
            share = {lab: min(1.0, (q + slack * (math.sqrt(q) + 1)) / max(1, counts[lab]))
                     for (draw, lab), q in quotas.items() if draw == d}
            bound = F.coalesce(*[F.when(F.col(label_col) == lab, F.lit(min(2 ** 63 - 1, int((s - 0.5) * 2 ** 64))))
                                 for lab, s in share.items()])
            drawn_by.append(F.when(seeded_hash(seed, "draws", F.lit(d), *key_cols) <= bound, F.lit(d)))
        near = written(df.withColumn("draw", F.explode(F.array_compact(F.array(*drawn_by)))), "near-draws")
        found = {(r["draw"], r[label_col]): r["count"] for r in near.groupBy("draw", label_col).count().collect()}
        if all(found.get(group, 0) >= q for group, q in quotas.items()):
            break
        slack *= 4
    chosen = assign_segments(near, key_cols, {g: [q, found.get(g, 0) - q] for g, q in quotas.items()}, salt="draws",
                             seed=seed, label_col=label_col, segment_col="_seg", rows_per_bucket=rows_per_bucket,
                             group_cols=["draw", label_col])
    return chosen.where(F.col("_seg") == 0).drop("_seg")


def _raw_counts(df: DataFrame, label_col: str) -> dict[int, int]:
    counts = {r[0]: int(r[1]) for r in df.groupBy(label_col).count().limit(8).collect()}
    bad = [lab for lab in counts if lab not in LABELS]
    if bad:
        raise StratificationError(f"labels must be 0 or 1, found {bad!r}")
    return counts
