"""Declared schemas and readers of the input tables.

Every input is read with a declared schema, never an inferred one, so a
changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_LOG_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
])

# The export as a headed CSV has the same columns without the line position.
EXPORT_CSV_SCHEMA = T.StructType(TXN_LOG_SCHEMA.fields[1:])

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

OFFSET_COMMITS_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("commit_note", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_ref", T.StringType()),
    T.StructField("body", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("candidate", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("pos_weight", T.DoubleType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCHEMAS = {
    "txn_log": TXN_LOG_SCHEMA,
    "txn_cases": TXN_LOG_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_log")


def txn_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_cases")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")
