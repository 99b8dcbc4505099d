"""The stored train / test / stream split table.

Each write goes to a fresh, immutable version folder partitioned by ``split``;
only after it completes is a one-row pointer appended to the version log.
Readers resolve the newest pointer, so a rewrite replaces the table at once
and a reader never sees a mix of two versions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscore.sources.state import new_id, read_or_none

log = logging.getLogger(__name__)

SPLIT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldBalanceOrig", T.DoubleType()),
    T.StructField("newBalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldBalanceDest", T.DoubleType()),
    T.StructField("newBalanceDest", T.DoubleType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("export", T.StringType()),
])


def _versions_path(root: str) -> str:
    return f"{root}/split_versions"


def write_splits(df: DataFrame, root: str, export: str = "") -> str:
    """Write the split rows as a new version under ``root`` and make it current; return its path.

    ``export`` identifies the files that the rows were cut from, and the shares of the cut.
    """
    spark = df.sparkSession
    version = new_id("v")
    path = f"{root}/splits/{version}"
    df.select(*SPLIT_SCHEMA.fieldNames()).write.mode("errorifexists").partitionBy("split").parquet(path)
    pointer = spark.createDataFrame([(version, path)], "version string, path string") \
        .withColumns({"written_at": F.current_timestamp(), "export": F.lit(export)})
    pointer.coalesce(1).write.mode("append").parquet(_versions_path(root))
    return path


def current_splits_path(spark: SparkSession, root: str, export: str = "") -> str | None:
    """Path of the newest complete split version cut from ``export``, or None if there is none."""
    versions = read_or_none(spark, _versions_path(root), VERSION_SCHEMA)
    if versions is None:
        return None
    row = versions.where(F.col("export") == export).orderBy(F.desc("written_at"), F.desc("version")).select("path").first()
    return row.path if row else None


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a split version, with the ``split`` partition column."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(path)


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One split's rows; the predicate prunes the other partitions' files."""
    return read_splits(spark, path).where(F.col("split") == name).drop("split")


def log_summary(splits: DataFrame) -> list[tuple[str, int, int]]:
    """Log rows per split and frauds, reading only the partition column and the label."""
    rows = (splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("isFraud").alias("frauds"))
            .collect())
    summary = sorted((r["split"], int(r["rows"]), int(r["frauds"] or 0)) for r in rows)
    for name, n, f in summary:
        log.info("split %s: %d rows, %d frauds", name, n, f)
    return summary
