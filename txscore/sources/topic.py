"""The message topic: a Kafka topic, or a folder of Parquet files that behaves like one.

The folder form keeps the topic columns (msg_id, topic, msg_partition,
msg_offset, published_at, msg_key, value) and is what runs without a broker;
``read_topic`` and ``read_topic_stream`` give both forms the same columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscore.operators.ranking import equal_width, int_key_range, rank_within
from txscore.sources.state import read_or_none
from txscore.sources.tables import TOPIC_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from: ``fmt='parquet'`` for a topic folder, ``'kafka'`` for a broker.

    ``file_glob`` limits a folder to matching file names, so one table file
    among others can be read, or followed as a stream, on its own.
    """
    path: str = ""
    fmt: str = "parquet"
    topic: str = ""
    options: dict = field(default_factory=dict)
    file_glob: str | None = None


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.lit(None).cast("long").alias("msg_id"), F.col("topic"),
                     F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("published_at"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Every retained message from the earliest offset to the current end (a bounded read)."""
    if source.fmt == "kafka":
        df = (spark.read.format("kafka").option("subscribe", source.topic)
              .option("startingOffsets", "earliest").option("endingOffsets", "latest")
              .options(**source.options).load())
        return _from_kafka(df)
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    return reader.parquet(source.path)


def read_topic_stream(spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset."""
    if source.fmt == "kafka":
        df = (spark.readStream.format("kafka").option("subscribe", source.topic)
              .option("startingOffsets", "earliest").options(**source.options).load())
        return _from_kafka(df)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.path)


def topic_end(spark: SparkSession, path: str) -> int:
    """One past the highest offset in a topic folder (0 when empty)."""
    existing = read_or_none(spark, path, TOPIC_SCHEMA)
    if existing is None:
        return 0
    top = existing.agg(F.max("msg_offset")).first()[0]
    return 0 if top is None else int(top) + 1


def append_values(values: DataFrame, path: str, topic: str, order_cols: list[str], partition: int = 0) -> DataFrame:
    """Append ``value`` rows to a single-partition topic folder in the order of ``order_cols``.

    Offsets continue from the folder's end, contiguous in that order: the
    position of each row is an exact bucketed rank, so no task sees the whole
    input.  Returns the appended records as written.
    """
    spark = values.sparkSession
    start = topic_end(spark, path)
    if len(order_cols) == 1:
        low, high, _ = int_key_range(values, order_cols[0])
        ranked = rank_within(values, order_cols, equal_width(order_cols[0], low, high), rank_col="_pos", ties="row")
    else:
        ranked = _rank_partition_major(values, order_cols)
    records = ranked.select(
        (F.col("_pos") + F.lit(start)).alias("msg_offset"), F.lit(topic).alias("topic"),
        F.lit(partition).alias("msg_partition"), F.current_timestamp().alias("published_at"),
        F.lit(None).cast("string").alias("msg_key"), F.col("value"))
    records = records.withColumn("msg_id", F.col("msg_offset"))
    records.select(*TOPIC_SCHEMA.fieldNames()).write.mode("append").parquet(path)
    return spark.read.schema(TOPIC_SCHEMA).parquet(path).where(F.col("msg_offset") >= start)


def _rank_partition_major(values: DataFrame, order_cols: list[str]) -> DataFrame:
    """Rank rows by (major, minor) integer keys: the rows of lower majors, plus the rank within the major."""
    major, minor = order_cols[0], order_cols[1]
    low, high, _ = int_key_range(values, minor)
    within = rank_within(values, [minor], equal_width(minor, low, high), partition_by=[major],
                         rank_col="_in", ties="row")
    sizes = values.groupBy(major).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(major, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return within.join(F.broadcast(bases), major).withColumn("_pos", F.col("_base") + F.col("_in"))
