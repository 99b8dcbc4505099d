"""Streaming ingest, scoring and totals over a topic folder or table folder."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.operators import messages as msg
from txscore.operators import requests as req
from txscore.plans import scoring, training
from txscore.sources import landing, tables
from txscore.sources.state import append_new, read_or_none, workspace
from txscore.sources.topic import TopicSource, read_topic_stream

SCORES_SCHEMA = "request_id long, probability double, response string, model_id string, batch_id long"
TOTALS_SCHEMA = "topic string, n_messages long, n_rejected long, n_rows long, n_frauds long"


def _run(writer, available_now: bool = True) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def table_feed(spark: SparkSession, data_dir: str, name: str, keys: list[str], root: str) -> str:
    """A folder to stream the rows of a table from, each once, however the table's files are laid out.

    File streams remember paths, so they miss rows added to a known file and repeat rows that move to
    another.  Rows whose key the feed does not hold yet are appended to it before a stream starts.  A topic
    that only ever gains files needs no feed: give its folder to the ``start_`` functions.
    """
    feed = f"{root}/feed"
    rows = tables.read_table(spark, data_dir, name)
    known = read_or_none(spark, feed, rows.schema)
    if known is not None:
        rows = rows.join(known.select(*keys).distinct(), keys, "left_anti")
    if known is None or not rows.isEmpty():
        rows.write.mode("append").parquet(feed)
    return feed


TOPIC_KEYS = ["topic", "msg_partition", "msg_offset"]


# ---------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, source: TopicSource, root: str, *, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Land every micro-batch of the topic as its own batch (batch id = micro-batch id + 1)."""
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def land(batch: DataFrame, epoch_id: int) -> None:
        parsed = msg.parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            when = dt.datetime.now(dt.timezone.utc)
            _land_idempotent(msg.rows_of(parsed), msg.rejects_of(parsed), root, epoch_id + 1, when)
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_checkpoint")
    return _run(writer, available_now)


def _land_idempotent(rows: DataFrame, rejects: DataFrame, root: str, batch_id: int, when: dt.datetime) -> None:
    spark = rows.sparkSession
    p = landing.paths(root)
    tag = landing.minute_tag(when)
    tagged = rows.select(*msg.LANDED_COLUMNS).withColumns({
        "landed_at": F.lit(when).cast("timestamp"), "batch_tag": F.lit(tag),
        "batch_id": F.lit(batch_id).cast("long")})
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(p["landed"]))
    (rejects.select("msg_partition", "msg_offset", "reason", "value")
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(p["rejects"]))
    ledger = spark.createDataFrame([(batch_id, when, tag, "stream")], landing.LEDGER_SCHEMA)
    append_new(ledger, p["ledger"], ["batch_id"])


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a checkpointed stream; return everything landed so far.

    Rerunning resumes from the checkpoint: messages already landed are not
    landed again.
    """
    root = f"{workspace(spark, data_dir)}/stream_ingest"
    source = TopicSource(path=table_feed(spark, data_dir, "topic_messages", TOPIC_KEYS, root))
    q = start_ingest(spark, source, root)
    q.awaitTermination()
    return landing.read_landed(spark, root).select(*msg.LANDED_COLUMNS)


# ---------------------------------------------------------------- scoring

def start_scoring(spark: SparkSession, requests_path: str, root: str, resolve_model, *,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Score request files as they arrive; the current model is resolved at the start of each micro-batch.

    ``resolve_model()`` returns (model_id, PipelineModel).  Answers go to
    ``root/scores`` under the micro-batch id, so a replay overwrites itself.
    """
    reader = spark.readStream.schema(tables.SCORE_REQUESTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(requests_path)

    def answer(batch: DataFrame, epoch_id: int) -> None:
        model_id, model = resolve_model()
        out = scoring.score_with(model, batch).withColumns({
            "model_id": F.lit(model_id), "batch_id": F.lit(epoch_id).cast("long")})
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/scores"))

    writer = stream.writeStream.foreachBatch(answer).option("checkpointLocation", f"{root}/_checkpoint")
    return _run(writer, available_now)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    df = read_or_none(spark, f"{root}/scores", spark.createDataFrame([], SCORES_SCHEMA).schema)
    return df if df is not None else spark.createDataFrame([], SCORES_SCHEMA)


def streaming_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table as a stream with the model current at each micro-batch."""
    root = f"{workspace(spark, data_dir)}/stream_scoring"
    training.current_model(spark, data_dir)

    def resolve():
        return training.current_model(spark, data_dir, train_if_missing=False)

    q = start_scoring(spark, table_feed(spark, data_dir, "score_requests", ["request_id"], root), root, resolve)
    q.awaitTermination()
    return read_scores(spark, root).select("request_id", "probability", "response")


# ---------------------------------------------------------------- running totals

def topic_totals(stream: DataFrame) -> DataFrame:
    """Running totals per topic: messages, rejects, rows and frauds of valid messages."""
    parsed = msg.parse_messages(stream)
    valid = F.col("reason").isNull()
    rows = F.when(valid, F.size("_rows")).otherwise(F.lit(0))
    frauds = F.when(valid, F.size(F.filter("_labels", lambda y: F.try_variant_get(y, "$", "int") == 1))) \
        .otherwise(F.lit(0))
    return parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(~valid).alias("n_rejected"),
        F.sum(rows).cast("long").alias("n_rows"), F.sum(frauds).cast("long").alias("n_frauds"))


def start_totals(spark: SparkSession, source: TopicSource, root: str, *, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the totals in the stream's checkpointed state; each micro-batch rewrites the totals table."""
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/totals")

    writer = (topic_totals(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    return _run(writer, available_now)


def streaming_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the topic read as a stream."""
    root = f"{workspace(spark, data_dir)}/stream_totals"
    source = TopicSource(path=table_feed(spark, data_dir, "topic_messages", TOPIC_KEYS, root))
    q = start_totals(spark, source, root)
    q.awaitTermination()
    df = read_or_none(spark, f"{root}/totals", spark.createDataFrame([], TOTALS_SCHEMA).schema)
    return df if df is not None else spark.createDataFrame([], TOTALS_SCHEMA)


# ---------------------------------------------------------------- request sessions

SLOTS_SCHEMA = ("client_ref string, slot long, first timestamp, last timestamp, requests long, invalid_requests long, "
                "batch_id long")
SESSION_GAP_SECONDS = 60


def start_sessions(spark: SparkSession, requests_path: str, root: str, gap_seconds: int = SESSION_GAP_SECONDS, *,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Sum up arriving requests per client and slot of time; every micro-batch writes its own part.

    A replayed micro-batch overwrites its part.  Requests may arrive in any order and however late.
    """
    reader = spark.readStream.schema(tables.SCORE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sum_up(batch: DataFrame, epoch_id: int) -> None:
        (req.session_slots(batch, gap_seconds).withColumn("batch_id", F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/slots"))

    writer = reader.parquet(requests_path).writeStream.foreachBatch(sum_up).option("checkpointLocation", f"{root}/_checkpoint")
    return _run(writer, available_now)


def read_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of all requests streamed so far, open ones included."""
    schema = spark.createDataFrame([], SLOTS_SCHEMA).schema
    slots = read_or_none(spark, f"{root}/slots", schema)
    return req.sessions_of(slots if slots is not None else spark.createDataFrame([], schema), gap_seconds)


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of scoring requests per client, from the request table read as a stream."""
    root = f"{workspace(spark, data_dir)}/stream_sessions"
    start_sessions(spark, table_feed(spark, data_dir, "score_requests", ["request_id"], root), root).awaitTermination()
    return read_sessions(spark, root)
