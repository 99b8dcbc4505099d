"""Scoring requests: JSON bodies holding the seven model inputs.

A body is judged before any model runs; only scoreable bodies reach the
model.  Keys may come in any order, with any spacing and extra keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import json as J

MONEY_KEYS = ("amount", "oldBalanceOrig", "newBalanceOrig", "oldBalanceDest", "newBalanceDest")


def judge_requests(requests: DataFrame, types=config.KEPT_TYPES) -> DataFrame:
    """Add ``reason`` (null when scoreable) and the parsed body ``_body``.

    Checks in order: 'null_body'; 'bad_json' (not a JSON object);
    'missing_key' (an input key absent); 'bad_value' (an input null, a money
    value not a JSON number, a quoted number included, or a step that is not
    integral); 'unknown_type' (type not exactly one of ``types``).
    """
    body = F.col("body")
    v = J.parse_strict(body)
    parsed = requests.withColumn("_body", v)
    b = F.col("_body")
    fields = {k: J.field(b, k) for k in config.FEATURES}
    missing = None
    bad = None
    for k, f in fields.items():
        absent = f.isNull()
        missing = absent if missing is None else missing | absent
    for k in MONEY_KEYS:
        f = fields[k]
        wrong = J.is_json_null(f) | ~J.is_number(f)
        bad = wrong if bad is None else bad | wrong
    step = fields["step"]
    bad = bad | J.is_json_null(step) | ~J.is_integral(step, "bigint") | J.is_json_null(fields["type"])
    type_ok = J.is_string(fields["type"]) & F.try_variant_get(fields["type"], "$", "string").isin(list(types))
    is_object = J.is_object(b) & J.is_one_value(body)
    reason = (F.when(body.isNull(), "null_body")
              .when(~is_object, "bad_json")
              .when(missing, "missing_key")
              .when(bad, "bad_value")
              .when(~type_ok, "unknown_type"))
    return parsed.withColumn("reason", reason)


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid and the first reason a body fails (null when valid)."""
    judged = judge_requests(requests)
    return judged.select("request_id", F.col("reason").isNull().alias("valid"), "reason")


def request_inputs(requests: DataFrame) -> DataFrame:
    """request_id and the seven typed model inputs of every scoreable request."""
    judged = judge_requests(requests).where(F.col("reason").isNull())
    b = F.col("_body")
    cols = [F.try_variant_get(b, "$.step", "bigint").alias("step"),
            F.try_variant_get(b, "$.type", "string").alias("type")]
    cols += [F.try_variant_get(b, f"$.{k}", "double").alias(k) for k in MONEY_KEYS]
    out = judged.select("request_id", *cols)
    return out.select("request_id", *config.FEATURES)


def request_retries(requests: DataFrame) -> DataFrame:
    """Bodies sent more than once, compared byte for byte: first id, copies and time span."""
    return (requests.where(F.col("body").isNotNull())
            .groupBy("body")
            .agg(F.min("request_id").alias("first_request_id"), F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") >= 2)
            .drop("body"))


def session_slots(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Requests summed up per client and slot of time as long as the gap; those of one slot share a session.

    A busy client's requests are so combined before they are shuffled.  Requests without a client are left out.
    """
    judged = judge_requests(requests.where(F.col("client_ref").isNotNull()))
    slot = F.floor(F.unix_micros("received_at") / (gap_seconds * 1_000_000))
    return judged.groupBy("client_ref", slot.alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count("*").alias("requests"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_requests"))


def sessions_of(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions from the slots of any number of batches: a request at most the gap after another continues its session."""
    whole = slots.groupBy("client_ref", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
        F.sum("invalid_requests").alias("invalid_requests"))
    order = Window.partitionBy("client_ref").orderBy("slot")
    opens = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap_seconds * 1_000_000
    marked = whole.withColumn("opens", F.coalesce(opens, F.lit(True)))
    numbered = marked.withColumn("session", F.count_if("opens").over(order))
    return numbered.groupBy("client_ref", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.sum("invalid_requests").alias("invalid_requests")).drop("session")
