"""Request jobs: judge scoring requests, find client retries, and score requests
with the current model, answering as the scoring endpoint does."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import metrics as M
from txscore.functions.formatting import percent_text, response_json
from txscore.operators import messages as msg
from txscore.operators import model as mdl
from txscore.operators import requests as req
from txscore.plans import training
from txscore.sources import tables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request judged scoreable or not, with the first reason it fails."""
    return req.validate_requests(tables.score_requests(spark, data_dir))


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies sent more than once under different request ids."""
    return req.request_retries(tables.score_requests(spark, data_dir))


def score_with(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """request_id, probability and the endpoint's JSON response for every scoreable request.

    Scoreable means a valid body whose type is one the model was fitted on.
    """
    known = [t for t in mdl.type_labels(model)]
    inputs = req.request_inputs(requests).where(F.col("type").isin(known))
    scored = mdl.fraud_probability(model, inputs)
    text = percent_text(F.col("probability"))
    return scored.select("request_id", "probability", response_json(text).alias("response"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scoreable request with the current model; a retried body is scored again."""
    _, model = training.current_model(spark, data_dir)
    return score_with(model, tables.score_requests(spark, data_dir))


def monitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the current model does on landed transactions, per UTC day of their message.

    Rows of types that the model doesn't know are counted as unscored; all others by their prediction and label.
    """
    _, model = training.current_model(spark, data_dir)
    known = mdl.type_labels(model)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("published_at") / 86_400).cast("int"))
    topic = tables.topic_messages(spark, data_dir)
    rows = msg.decode_rows(topic, ("published_at",)).withColumns({"day": day, "known": F.col("type").isin(known)})
    # Rows of other types take any known one through the model, so that all are decoded and read once.
    rows = rows.withColumn("type", F.when(F.col("known"), F.col("type")).otherwise(known[0]))
    scored = mdl.fraud_probability(mdl.carrying(model, ["day", "known"]), rows)
    fraud, predicted = F.col(config.LABEL) == 1, F.col("probability") > config.THRESHOLD
    counts = scored.groupBy("day").agg(
        F.count("*").alias("rows"), F.count_if(fraud).alias("frauds"), F.count_if(~F.col("known")).alias("unscored"),
        *[F.count_if(F.col("known") & case).alias(name) for name, case in (
            ("tp", predicted & fraud), ("fp", predicted & ~fraud), ("fn", ~predicted & fraud), ("tn", ~predicted & ~fraud))])
    return counts.select("*", M.precision().alias("precision"), M.recall().alias("recall"), M.f1().alias("f1"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

VALIDATE_REQUESTS_SQL = """
WITH j AS (
  SELECT request_id, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS b
  FROM score_requests
), t AS (
  SELECT request_id, body, b,
         json_type(b, '$.step') AS t_step, json_type(b, '$.type') AS t_type,
         json_type(b, '$.amount') AS t_amount, json_type(b, '$.oldBalanceOrig') AS t_oo,
         json_type(b, '$.newBalanceOrig') AS t_no, json_type(b, '$.oldBalanceDest') AS t_od,
         json_type(b, '$.newBalanceDest') AS t_nd
  FROM j
), r AS (
  SELECT request_id, CASE
    WHEN body IS NULL THEN 'null_body'
    WHEN b IS NULL THEN 'bad_json'
    WHEN t_step IS NULL OR t_type IS NULL OR t_amount IS NULL OR t_oo IS NULL OR t_no IS NULL
         OR t_od IS NULL OR t_nd IS NULL THEN 'missing_key'
    WHEN t_type = 'NULL'
         OR t_amount NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_oo NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR t_no NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR t_od NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR t_nd NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR NOT (t_step IN ('BIGINT', 'UBIGINT')
                 OR (t_step = 'DOUBLE' AND CAST(json_extract(b, '$.step') AS DOUBLE)
                                           = floor(CAST(json_extract(b, '$.step') AS DOUBLE)))) THEN 'bad_value'
    WHEN t_type <> 'VARCHAR' OR json_extract_string(b, '$.type') NOT IN ('TRANSFER', 'CASH_OUT') THEN 'unknown_type'
  END AS reason
  FROM t
)
SELECT request_id, reason IS NULL AS valid, reason FROM r
"""

REQUEST_RETRIES_SQL = """
SELECT min(request_id) AS first_request_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM score_requests WHERE body IS NOT NULL GROUP BY body HAVING count(*) >= 2
"""

REQUEST_SESSIONS_SQL = f"""
WITH judged AS ({VALIDATE_REQUESTS_SQL}),
r AS (
  SELECT client_ref, received_at, NOT valid AS invalid,
         received_at > lag(received_at) OVER (PARTITION BY client_ref ORDER BY received_at) + INTERVAL 1 MINUTE AS opens
  FROM score_requests JOIN judged USING (request_id) WHERE client_ref IS NOT NULL
), s AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY client_ref ORDER BY received_at) AS session FROM r
)
SELECT client_ref, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE invalid) AS invalid_requests
FROM s GROUP BY client_ref, session
"""
