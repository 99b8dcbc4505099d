"""Preparation jobs: scan the export, keep the fraud-carrying types, number and
rename rows, and cut and store the stratified train / test / stream split."""

from __future__ import annotations

import logging
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore import config
from txscore.functions.columns import is_kept_type
from txscore.operators import prepare, sampling
from txscore.sources import splits as split_store
from txscore.sources import tables
from txscore.sources.export import read_export_parquet
from txscore.sources.state import files_fingerprint, workspace

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- building blocks

def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept types, numbered 0..n-1 in file order, balances renamed."""
    return prepare.prepare_transactions(tables.txn_log(spark, data_dir))


def kept_class_counts(spark: SparkSession, data_dir: str) -> dict[int, int]:
    """Rows per label among kept types, validated for stratification."""
    kept = prepare.filter_types(tables.txn_log(spark, data_dir))
    return sampling.class_counts(kept)


def split_rows(spark: SparkSession, data_dir: str, test_share: float = config.TEST_FRACTION,
               stream_share: float = config.STREAM_FRACTION) -> DataFrame:
    """Prepared rows with their split, computed (not read from the store).

    The split hashes each line's position, not its id, so it runs straight
    off the scan (only rows of buckets a cut falls inside are shuffled); the
    id numbering, the one full shuffle, runs once on its result.
    """
    counts = kept_class_counts(spark, data_dir)
    kept = prepare.filter_types(tables.txn_log(spark, data_dir))
    split = sampling.stratified_split(kept, ["row_seq"], counts=counts, test_fraction=test_share, stream_fraction=stream_share)
    numbered = prepare.normalize_columns(prepare.assign_ids(split, same_rows=kept.select("row_seq")))
    return numbered.select(*prepare.PREPARED_COLUMNS, "split")


def store_root(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir)


def cut_key(spark: SparkSession, data_dir: str, test_share: float, stream_share: float) -> str:
    """What a stored split follows from: the export's files and the shares."""
    export = files_fingerprint(spark, tables.table_path(data_dir, "txn_log"))
    default = (test_share, stream_share) == (config.TEST_FRACTION, config.STREAM_FRACTION)
    return export if default else f"{export}-{test_share}-{stream_share}"


def stored_splits(spark: SparkSession, data_dir: str, test_share: float = config.TEST_FRACTION,
                  stream_share: float = config.STREAM_FRACTION) -> str:
    """Path of this dataset's stored split with these shares, prepared on first use and when the export changed."""
    root, export = store_root(spark, data_dir), cut_key(spark, data_dir, test_share, stream_share)
    path = split_store.current_splits_path(spark, root, export)
    if path is None:
        prepare_splits(spark, data_dir, test_share, stream_share)
        path = split_store.current_splits_path(spark, root, export)
    return path


def load_split(spark: SparkSession, data_dir: str, name: str, test_share: float = config.TEST_FRACTION,
               stream_share: float = config.STREAM_FRACTION) -> DataFrame:
    """One stored split (train, test or stream) of this dataset."""
    return split_store.read_split(spark, stored_splits(spark, data_dir, test_share, stream_share), name)


def tuning_sample(train: DataFrame, fraction: float, key_cols=("id",)) -> DataFrame:
    return sampling.stratified_sample(train, fraction, key_cols)


def default_draw_sizes(seed: int = config.SEED, n_draws: int = config.N_DRAWS) -> list[int]:
    """Draw sizes chosen at random from the allowed sizes, reproducibly from the seed."""
    rng = random.Random(seed)
    return [rng.choice(config.DRAW_SIZES) for _ in range(n_draws)]


# ---------------------------------------------------------------- jobs

def prepare_splits(spark: SparkSession, data_dir: str, test_share: float = config.TEST_FRACTION,
                   stream_share: float = config.STREAM_FRACTION) -> DataFrame:
    """Read the export, keep TRANSFER and CASH_OUT, number rows in file order,
    rename balances, cut the stratified split and store it partitioned by split.

    ``test_share`` of the rows become the holdout, ``stream_share`` of the others the stream pool, the rest train.

    The stored version replaces the previous one for every later reader.  Rows
    per split and frauds are logged.  Returns the stored rows.
    """
    export = cut_key(spark, data_dir, test_share, stream_share)
    path = split_store.write_splits(split_rows(spark, data_dir, test_share, stream_share), store_root(spark, data_dir), export)
    stored = split_store.read_splits(spark, path)
    summary = split_store.log_summary(stored)
    train_frauds = [f for name, _, f in summary if name == "train"]
    log.info("frauds in train: %s", train_frauds[0] if train_frauds else 0)
    return stored.select(*split_store.SPLIT_SCHEMA.fieldNames())


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export read with its declared names and types, every line with its position."""
    return read_export_parquet(spark, tables.table_path(data_dir, "txn_log"))


def filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose type is exactly TRANSFER or CASH_OUT."""
    kept = prepare.filter_types(tables.txn_log(spark, data_dir))
    return kept.select("row_seq", "step", "type", "amount", "isFraud")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines numbered 0..n-1 in file order."""
    kept = prepare.filter_types(tables.txn_log(spark, data_dir)).select("row_seq")
    return prepare.assign_ids(kept).select("row_seq", "id")


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the balance columns renamed to the model's names."""
    out = prepare.normalize_columns(tables.txn_log(spark, data_dir))
    return out.select("row_seq", "step", "type", "amount", "nameOrig", "oldBalanceOrig",
                      "newBalanceOrig", "nameDest", "oldBalanceDest", "newBalanceDest",
                      "isFraud", "isFlaggedFraud")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows without the legacy flag."""
    return prepare.drop_columns(prepared_rows(spark, data_dir))


def keep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model inputs in order, between the row id and the label."""
    return prepare.keep_features(prepared_rows(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels stored apart joined back onto their feature rows by id."""
    rows = prepared_rows(spark, data_dir)
    features = rows.drop("isFraud")
    labels = rows.select("id", "isFraud")
    return prepare.attach_labels(features, labels).select("id", "type", "amount", "isFraud")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared row's split: 2.1% train, 67.9% stream, 30% test per class."""
    return split_rows(spark, data_dir).select("id", "isFraud", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds in each stored split."""
    stored = split_store.read_splits(spark, stored_splits(spark, data_dir))
    return (stored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("frauds")))


def split_store_roundtrip(spark: SparkSession, data_dir: str, name: str = "train") -> DataFrame:
    """Write the split table as a new version, then read split ``name`` back."""
    prepare_splits(spark, data_dir)
    return load_split(spark, data_dir, name)


def stratified_sample(spark: SparkSession, data_dir: str, fraction: float = config.TUNE_FRACTION_INITIAL) -> DataFrame:
    """The label-stratified tuning sample of the train split."""
    train = load_split(spark, data_dir, "train")
    return sampling.stratified_sample(train, fraction).select("id", "isFraud")


def label_rate(spark: SparkSession, data_dir: str, fraction: float = config.TUNE_FRACTION_INITIAL) -> DataFrame:
    """Fraud rate of the train split against its tuning sample, in one aggregate pass."""
    train = load_split(spark, data_dir, "train")
    counts = sampling.class_counts(train)
    q = sampling.sample_quotas(counts, fraction)
    sizes = {c: [q[c], counts[c] - q[c]] for c in counts}
    marked = sampling.assign_segments(train, ["id"], sizes, salt="tune", segment_col="_seg")
    in_sample = F.col("_seg") == 0
    return marked.agg(
        F.count(F.lit(1)).alias("population_rows"),
        F.avg(F.col("isFraud").cast("double")).alias("population_rate"),
        F.count_if(in_sample).alias("sample_rows"),
        F.avg(F.when(in_sample, F.col("isFraud").cast("double"))).alias("sample_rate"),
    )


def stratified_folds(spark: SparkSession, data_dir: str, fraction: float = config.TUNE_FRACTION_INITIAL) -> DataFrame:
    """Three label-stratified validation folds over the tuning sample."""
    sample = stratified_sample(spark, data_dir, fraction)
    counts = {r[0]: int(r[1]) for r in sample.groupBy("isFraud").count().collect()}
    return sampling.stratified_folds(sample, counts=counts).select("id", "isFraud", "fold")


def stratified_draws(spark: SparkSession, data_dir: str, sizes: list[int] | None = None) -> DataFrame:
    """Independent stratified draws from the stream pool, as publishing traffic."""
    stream = load_split(spark, data_dir, "stream")
    sizes = sizes or default_draw_sizes()
    return sampling.stratified_draws(stream, sizes).select(F.col("draw").cast("int"), "id", "isFraud")


# ---------------------------------------------------------------- expected results as DuckDB SQL

KEPT_TYPES_SQL = "type IN ('TRANSFER', 'CASH_OUT')"

FILTER_TYPES_SQL = f"""
SELECT row_seq, step, type, amount, isFraud FROM txn_log WHERE {KEPT_TYPES_SQL}
"""

ASSIGN_IDS_SQL = f"""
SELECT row_seq, CAST(rank() OVER (ORDER BY row_seq) - 1 AS BIGINT) AS id
FROM txn_log WHERE {KEPT_TYPES_SQL}
"""

PREPARED_SQL = f"""
SELECT CAST(rank() OVER (ORDER BY row_seq) - 1 AS BIGINT) AS id, step, type, amount, nameOrig,
       oldbalanceOrg AS oldBalanceOrig, newbalanceOrig AS newBalanceOrig, nameDest,
       oldbalanceDest AS oldBalanceDest, newbalanceDest AS newBalanceDest, isFlaggedFraud, isFraud
FROM txn_log WHERE {KEPT_TYPES_SQL}
"""

NORMALIZE_COLUMNS_SQL = """
SELECT row_seq, step, type, amount, nameOrig, oldbalanceOrg AS oldBalanceOrig,
       newbalanceOrig AS newBalanceOrig, nameDest, oldbalanceDest AS oldBalanceDest,
       newbalanceDest AS newBalanceDest, isFraud, isFlaggedFraud
FROM txn_log
"""

DROP_COLUMNS_SQL = f"""
SELECT id, step, type, amount, nameOrig, oldBalanceOrig, newBalanceOrig, nameDest,
       oldBalanceDest, newBalanceDest, isFraud FROM ({PREPARED_SQL})
"""

KEEP_FEATURES_SQL = f"""
SELECT id, step, type, amount, oldBalanceOrig, newBalanceOrig, oldBalanceDest, newBalanceDest, isFraud
FROM ({PREPARED_SQL})
"""

ATTACH_LABELS_SQL = f"SELECT id, type, amount, isFraud FROM ({PREPARED_SQL})"

SCAN_CSV_SQL = """
SELECT row_seq, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud FROM txn_log
"""

# Per-split row and fraud counts fixed by the size rule: k = n - ceil(0.3n) rows stay
# out of test, class c keeping floor(k*n_c/n) plus leftovers by largest remainder
# (ties to label 0); train keeps k - ceil(0.97k) of those k by the same rule.
SPLIT_SUMMARY_SQL = f"""
WITH c AS (
  SELECT isFraud AS label, count(*) AS n_c FROM txn_log WHERE {KEPT_TYPES_SQL} GROUP BY 1
), k1 AS (
  SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(CAST(0.3 AS DOUBLE) * sum(n_c)) AS BIGINT) AS k FROM c
), a1 AS (
  SELECT label, n_c, (k * n_c) // n AS base, (k * n_c) % n AS rem, k FROM c, k1
), r1 AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rr, k - sum(base) OVER () AS leftover FROM a1
), keep AS (
  SELECT label, n_c, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS keep_c, k FROM r1
), k2 AS (
  SELECT DISTINCT k, k - CAST(ceil(CAST(0.97 AS DOUBLE) * k) AS BIGINT) AS k2 FROM keep
), a2 AS (
  SELECT label, n_c, keep_c, (k2 * keep_c) // keep.k AS base, (k2 * keep_c) % keep.k AS rem, k2
  FROM keep, k2
), r2 AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rr, k2 - sum(base) OVER () AS leftover FROM a2
), q AS (
  SELECT label, n_c, keep_c, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS train_c FROM r2
)
SELECT 'train' AS split, CAST(sum(train_c) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN label = 1 THEN train_c ELSE 0 END) AS BIGINT) AS frauds FROM q
UNION ALL
SELECT 'stream', CAST(sum(keep_c - train_c) AS BIGINT),
       CAST(sum(CASE WHEN label = 1 THEN keep_c - train_c ELSE 0 END) AS BIGINT) FROM q
UNION ALL
SELECT 'test', CAST(sum(n_c - keep_c) AS BIGINT),
       CAST(sum(CASE WHEN label = 1 THEN n_c - keep_c ELSE 0 END) AS BIGINT) FROM q
"""

# Train rows and rate against its 20% sample, both fixed by the size rules: the sample keeps
# k = floor(0.2 n) rows, class c floor(k n_c / n), the one leftover place to the larger remainder.
LABEL_RATE_SQL = f"""
WITH s AS ({SPLIT_SUMMARY_SQL}),
t AS (SELECT rows AS n, frauds AS f FROM s WHERE split = 'train'),
k AS (SELECT n, f, CAST(floor(CAST(0.2 AS DOUBLE) * n) AS BIGINT) AS k FROM t),
q AS (SELECT n, f, k, (k * (n - f)) // n AS b0, (k * f) // n AS b1, (k * (n - f)) % n AS r0, (k * f) % n AS r1 FROM k)
SELECT n AS population_rows, CAST(f AS DOUBLE) / n AS population_rate, k AS sample_rows,
       CAST(b1 + CASE WHEN k - b0 - b1 >= 1 AND r1 > r0 THEN 1 ELSE 0 END AS DOUBLE) / k AS sample_rate
FROM q
"""
