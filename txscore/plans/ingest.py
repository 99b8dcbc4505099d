"""Topic jobs: publish drawn traffic, drain and decode the topic, land batches,
quarantine bad messages, and track consumer positions and pending work."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.operators import messages as msg
from txscore.operators import offsets, prepare, sampling
from txscore.operators.stats import describe, exact_percentiles
from txscore.plans import preparation
from txscore.sources import landing, tables
from txscore.sources.state import ensure_checkpoint_dir, new_id, read_or_none, workspace
from txscore.sources.tables import OFFSET_COMMITS_SCHEMA
from txscore.sources.topic import TopicSource, append_values, read_topic

log = logging.getLogger(__name__)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, TopicSource(path=tables.table_path(data_dir, "topic_messages")))


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.offset_commits(spark, data_dir)


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the ingest decodes from the topic, keyed by partition, offset and position."""
    return msg.decode_rows(_topic(spark, data_dir))


def landed_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded money columns, checkpointed: statistics scan them several times and
    decoding is the expensive part, so it runs once."""
    ensure_checkpoint_dir(spark)
    return landed_rows(spark, data_dir).select(*config.MONEY_COLUMNS).checkpoint(eager=True)


# ---------------------------------------------------------------- drain, decode, land

def topic_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained message from the earliest offset, metadata and value unchanged."""
    return _topic(spark, data_dir).select("topic", "msg_partition", "msg_offset", "published_at", "msg_key", "value")


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded, each with the first reason it fails."""
    return msg.rejected_messages(_topic(spark, data_dir))


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and frauds carried by each valid message."""
    return msg.message_totals(_topic(spark, data_dir))


def ingest(spark: SparkSession, data_dir: str, messages: DataFrame | None = None) -> tuple[int, str]:
    """Drain, decode and land the topic as one batch with its rejects; return (batch id, root)."""
    messages = messages if messages is not None else _topic(spark, data_dir)
    root = workspace(spark, data_dir)
    # Rows and rejects come from one parse, kept for the two writes of this landing.
    parsed = msg.parse_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch_id, _ = landing.land_batch(msg.rows_of(parsed), msg.rejects_of(parsed), root)
    finally:
        parsed.unpersist()
    received = landing.read_landed(spark, root, batch_id).count()
    log.info("%d new samples landed as batch %d", received, batch_id)
    return batch_id, root


def ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic, land its decoded rows as one batch, quarantine bad messages."""
    batch_id, root = ingest(spark, data_dir)
    return landing.read_landed(spark, root, batch_id).select(*msg.LANDED_COLUMNS)


def land_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of one landing with their batch id, landing time and minute tag."""
    batch_id, root = ingest(spark, data_dir)
    return landing.read_landed(spark, root, batch_id).select(*msg.LANDED_COLUMNS, "batch_id", "landed_at", "batch_tag")


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain every topic in strict mode: one bad message aborts its topic's drain and nothing of it lands.

    Topics without a bad message land as one batch.
    """
    ensure_checkpoint_dir(spark)
    parsed = msg.parse_messages(_topic(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = msg.strict_totals(parsed).checkpoint()
        whole = totals.groupBy("topic").agg(F.count("stop_offset").alias("stops")).where("stops = 0")
        if whole.isEmpty():
            log.warning("strict drain aborted: every topic holds a bad message")
        else:
            landing.land_batch(msg.rows_of(parsed.join(whole, "topic", "left_semi")), None, workspace(spark, data_dir))
    finally:
        parsed.unpersist()
    return totals


def landed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that land with contradicting features or labels."""
    return msg.landed_conflicts(landed_rows(spark, data_dir))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's non-null values, in partition and offset order, to a new topic folder."""
    values = _topic(spark, data_dir).where(F.col("value").isNotNull()).select("msg_partition", "msg_offset", "value")
    target = f"{workspace(spark, data_dir)}/replay/{new_id('topic')}"
    written = append_values(values, target, "replay", ["msg_partition", "msg_offset"])
    return written.select(F.col("msg_offset").alias("new_offset"), "value")


def publish_batches(spark: SparkSession, data_dir: str, sizes: list[int] | None = None) -> DataFrame:
    """Draw stratified batches from the stream split and publish each as one message.

    Messages are appended to the dataset's topic folder in draw order;
    transactions and frauds sent are logged.
    """
    stream = preparation.load_split(spark, data_dir, "stream")
    sizes = sizes or preparation.default_draw_sizes()
    drawn = sampling.stratified_draws(stream, sizes)
    # A handful of messages, drawn and packed once for the write, the log line and the result.
    ensure_checkpoint_dir(spark)
    packed = msg.pack_messages(drawn.withColumnRenamed("draw", "message_no")).checkpoint()
    topic_path = f"{workspace(spark, data_dir)}/topic"
    append_values(packed.select("message_no", "value"), topic_path, "txn-labelled", ["message_no"])
    sent = packed.agg(F.sum("n_rows"), F.sum("n_frauds")).first()
    log.info("%s transactions and %s frauds sent", sent[0], sent[1])
    return packed.select(F.col("message_no").cast("int"), "n_rows", "n_frauds", "value")


# ---------------------------------------------------------------- positions and pending work

def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries collapsed to the first offset of each distinct value per partition."""
    return offsets.dedup_messages(_topic(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, end offset and unread messages per consumer group and partition."""
    return offsets.consumer_lag(_topic(spark, data_dir), _commits(spark, data_dir))


def message_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which commits of every consumer group read each message: how many, the first and the last."""
    return offsets.message_reads(_topic(spark, data_dir), _commits(spark, data_dir))


def resume_drain(spark: SparkSession, data_dir: str, group: str = config.MODEL_UPDATE_GROUP) -> DataFrame:
    """The messages the group has not committed: where a restarted drain resumes."""
    return offsets.resume_drain(_topic(spark, data_dir), _commits(spark, data_dir), group)


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.unread_messages(_topic(spark, data_dir), _commits(spark, data_dir))


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows of valid messages not yet consumed by a retrain."""
    return msg.decode_rows(pending_messages(spark, data_dir))


def retrain_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a retrain has work: pending messages, rows of the valid ones, and the decision.

    One pass over the pending messages: each contributes 1 to the message
    count and, when valid, its row count.
    """
    parsed = msg.parse_messages(pending_messages(spark, data_dir))
    rows = F.when(F.col("reason").isNull(), F.size("_rows")).otherwise(F.lit(0))
    agg = parsed.agg(F.count(F.lit(1)).alias("pending_messages"),
                     F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("pending_rows"))
    return agg.select("pending_messages", "pending_rows", (F.col("pending_rows") > 0).alias("run"))


def commit_log_path(spark: SparkSession, data_dir: str) -> str:
    return f"{workspace(spark, data_dir)}/commit_log"


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The input commits plus every commit the jobs of this dataset appended since."""
    appended = read_or_none(spark, commit_log_path(spark, data_dir), OFFSET_COMMITS_SCHEMA)
    commits = _commits(spark, data_dir)
    return commits if appended is None else commits.unionByName(appended)


def commit_consumed(spark: SparkSession, data_dir: str, group: str = config.MODEL_UPDATE_GROUP) -> DataFrame:
    """Commit the model-update group's new position on every partition with pending messages.

    The commits are appended to the dataset's commit log unless the group already stands there, so a
    rerun appends nothing; nothing pending writes nothing.
    """
    commits = offsets.new_commits(_topic(spark, data_dir), _commits(spark, data_dir), group)
    append_commits(spark, commit_log_path(spark, data_dir), commits, commit_history(spark, data_dir))
    return commits


def append_commits(spark: SparkSession, path: str, commits: DataFrame, history: DataFrame) -> int:
    """Append commits to a commit log, except where they equal the group's current position in ``history``.

    A group that was reset to an older offset stands there until it commits again, so positions it held
    earlier are appended anew.  New commits are dated after all others, whatever clock wrote those.
    """
    fresh = commits.select("consumer_group", "topic", "msg_partition", "committed_offset").collect()
    if not fresh:
        return 0
    now = {tuple(r) for r in offsets.group_positions(history)
           .select("consumer_group", "topic", "msg_partition", "position").collect()}
    top, latest = history.agg(F.max("commit_id"), F.max("committed_at")).first()
    new = [r for r in sorted(fresh, key=lambda r: (r.topic, r.msg_partition)) if tuple(r) not in now]
    if not new:
        return 0
    rows = [((top or 0) + i, *r, latest, "consumed by retrain") for i, r in enumerate(new, 1)]
    out = spark.createDataFrame(rows, OFFSET_COMMITS_SCHEMA).withColumn(
        "committed_at", F.greatest(F.current_timestamp(), F.col("committed_at") + F.expr("INTERVAL 1 MICROSECOND")))
    out.coalesce(1).write.mode("append").parquet(path)
    return len(rows)


def union_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train split plus every landed row, repeated rows and ids kept, each with its own key."""
    train = preparation.load_split(spark, data_dir, "train")
    return prepare.union_training(train, landed_rows(spark, data_dir))


# ---------------------------------------------------------------- drift and profiles

_MONEY = list(config.MONEY_COLUMNS)


def _prepared_money(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = prepare.filter_types(tables.txn_log(spark, data_dir))
    return prepare.normalize_columns(kept).select(*_MONEY)


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of amount, bin by bin, between prepared and newly landed rows.

    Bins are cut at the prepared amounts' deciles (linearly interpolated);
    psi = (a - e) * ln(a / e) per bin, shares floored at 1e-6.
    """
    expected = _prepared_money(spark, data_dir).select("amount").where(F.col("amount").isNotNull())
    actual = landed_money(spark, data_dir).select("amount").where(F.col("amount").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    edges_row = exact_percentiles(expected.withColumn("_g", F.lit(0)), ["_g"], "amount", probs).first()
    edges = [float(edges_row[f"p{i}"]) for i in range(9)]
    edge_arr = F.array(*[F.lit(e) for e in edges])

    bin_of = F.size(F.filter(edge_arr, lambda e: e < F.col("amount"))).cast("int")
    both = (expected.select(F.lit("e").alias("set"), "amount")
            .unionByName(actual.select(F.lit("a").alias("set"), "amount")))
    counts = both.groupBy("set", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # At most 20 rows: shares within each set.
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("set")))
    wide = shares.groupBy("bin").agg(F.max(F.when(F.col("set") == "e", F.col("share"))).alias("_e"),
                                     F.max(F.when(F.col("set") == "a", F.col("share"))).alias("_a"))
    bins = spark.range(10).select(F.col("id").cast("int").alias("bin"))
    out = bins.join(wide, "bin", "left").select(
        "bin", F.coalesce("_e", F.lit(0.0)).alias("expected_share"), F.coalesce("_a", F.lit(0.0)).alias("actual_share"))
    floor_e = F.greatest(F.col("expected_share"), F.lit(1e-6))
    floor_a = F.greatest(F.col("actual_share"), F.lit(1e-6))
    return out.withColumn("psi", (floor_a - floor_e) * F.log(floor_a / floor_e))


def eda_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five money columns of prepared rows against newly landed rows: count, mean, std, min,
    quartiles and max, to two places."""
    prepared = _prepared_money(spark, data_dir).withColumn("dataset", F.lit("prepared"))
    landed = landed_money(spark, data_dir).withColumn("dataset", F.lit("landed"))
    both = prepared.unionByName(landed)
    long = both.unpivot(["dataset"], _MONEY, "column_name", "value")
    return describe(long, ["dataset", "column_name"], "value")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_POSITIONS = """
  SELECT consumer_group, topic, msg_partition, committed_offset AS position FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, msg_partition
                             ORDER BY committed_at DESC, commit_id DESC) = 1"""

_UNREAD = f"""
  SELECT m.* FROM topic_messages m
  LEFT JOIN ({_POSITIONS}) p ON p.consumer_group = 'model-update' AND p.topic = m.topic
                             AND p.msg_partition = m.msg_partition
  WHERE p.position IS NULL OR m.msg_offset >= p.position"""

TOPIC_DRAIN_SQL = "SELECT topic, msg_partition, msg_offset, published_at, msg_key, value FROM topic_messages"

DEDUP_MESSAGES_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS first_offset, count(*) AS copies, md5(value) AS value_md5
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, msg_partition, value
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({_POSITIONS}),
g AS (SELECT DISTINCT consumer_group FROM offset_commits),
p AS (SELECT topic, msg_partition, max(msg_offset) + 1 AS end_offset FROM topic_messages GROUP BY ALL)
SELECT g.consumer_group, p.topic, p.msg_partition, pos.position, p.end_offset,
       (SELECT count(*) FROM topic_messages m WHERE m.topic = p.topic AND m.msg_partition = p.msg_partition
          AND (pos.position IS NULL OR m.msg_offset >= pos.position)) AS lag
FROM g CROSS JOIN p
LEFT JOIN pos ON pos.consumer_group = g.consumer_group AND pos.topic = p.topic AND pos.msg_partition = p.msg_partition
"""

MESSAGE_READS_SQL = """
WITH low AS (SELECT topic, msg_partition, min(msg_offset) AS lowest FROM topic_messages GROUP BY ALL),
c AS (
  SELECT o.*, coalesce(lag(committed_offset) OVER w, lowest) AS position, row_number() OVER w AS place
  FROM offset_commits o JOIN low USING (topic, msg_partition)
  WINDOW w AS (PARTITION BY consumer_group, topic, msg_partition ORDER BY committed_at, commit_id)
), g AS (SELECT DISTINCT consumer_group FROM offset_commits)
SELECT g.consumer_group, m.topic, m.msg_partition, m.msg_offset, m.msg_id, count(c.commit_id) AS times_read,
       arg_min(c.commit_id, c.place) AS first_commit_id, arg_max(c.commit_id, c.place) AS last_commit_id
FROM topic_messages m CROSS JOIN g
LEFT JOIN c ON c.consumer_group = g.consumer_group AND c.topic = m.topic AND c.msg_partition = m.msg_partition
           AND m.msg_offset >= c.position AND m.msg_offset < c.committed_offset
GROUP BY ALL
"""

RESUME_DRAIN_SQL = f"SELECT topic, msg_partition, msg_offset, msg_id FROM ({_UNREAD})"

COMMIT_CONSUMED_SQL = f"""
SELECT 'model-update' AS consumer_group, topic, msg_partition, max(msg_offset) + 1 AS committed_offset,
       count(*) AS n_messages
FROM ({_UNREAD}) GROUP BY topic, msg_partition
"""

TOPIC_PUBLISH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY msg_partition, msg_offset) - 1 AS BIGINT) AS new_offset, value
FROM topic_messages WHERE value IS NOT NULL
"""
