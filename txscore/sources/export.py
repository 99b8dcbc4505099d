"""Reading the raw transaction export.

The export arrives either as Parquet that already carries each line's
position (``row_seq``) or as a headed CSV file.  Both are read with the
declared schema; values are not trimmed, case-folded or filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscore.sources.tables import EXPORT_CSV_SCHEMA, TXN_LOG_SCHEMA


def read_export_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The export as Parquet, with its line positions, read with the declared schema."""
    return spark.read.schema(TXN_LOG_SCHEMA).parquet(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export with declared types, numbering lines 0..n-1 in file order.

    Lines keep their order inside each file chunk a task reads, so a line's
    position is the number of lines in earlier chunks (files by path, chunks
    by byte offset) plus its place inside its own chunk.  Only the per-chunk
    counts, one row per chunk, are ranked together; no row leaves its task.
    Empty cells read as null; nothing is trimmed.
    """
    raw = (spark.read.schema(EXPORT_CSV_SCHEMA)
           .option("header", True)
           .option("mode", "PERMISSIVE")
           .csv(path)
           .select("*",
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_chunk"),
                   F.monotonically_increasing_id().alias("_seq")))
    chunks = raw.groupBy("_file", "_chunk").agg(F.min("_seq").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("_file", "_chunk", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = raw.join(F.broadcast(offsets), ["_file", "_chunk"])
    row_seq = (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("row_seq")
    return numbered.select(row_seq, *EXPORT_CSV_SCHEMA.fieldNames())
