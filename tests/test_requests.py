import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from txscore.operators import messages as msg
from txscore.operators import model as mdl
from txscore.operators import requests as req
from txscore.plans import scoring, training
from txscore.sources import tables

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("job, sql", [
    (scoring.validate_requests, scoring.VALIDATE_REQUESTS_SQL),
    (scoring.request_retries, scoring.REQUEST_RETRIES_SQL),
])
def test_jobs_match_expected_sql(spark, data_root, sf, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_request_reasons_in_order(spark):
    # Made-up request bodies, one per rule.
    ok = '"step": 1, "type": "TRANSFER", "amount": 250.0, "oldBalanceOrig": 250.0, "newBalanceOrig": 0.0, ' \
         '"oldBalanceDest": 0.0, "newBalanceDest": 0.0'
    bodies = {
        1: "{" + ok + "}",
        2: None,
        3: "[1, 2]",
        4: "{" + ok.replace('"step": 1, ', "") + "}",
        5: "{" + ok.replace('"amount": 250.0', '"amount": "250.0"') + "}",
        6: "{" + ok.replace('"amount": 250.0', '"amount": null') + "}",
        7: "{" + ok.replace('"type": "TRANSFER"', '"type": "transfer"') + "}",
        8: "{" + ok + ', "extra": "x"}',
        9: "{" + ok.replace('"step": 1', '"step": 1.5') + "}",
        10: '{"step": 1, "type": "TRANS',
        11: "{" + ok.replace('"type": "TRANSFER"', '"type": 5') + "}",
    }
    df = spark.createDataFrame(list(bodies.items()), "request_id long, body string")
    got = {r.request_id: r.reason for r in req.validate_requests(df).collect()}
    assert got == {1: None, 2: "null_body", 3: "bad_json", 4: "missing_key", 5: "bad_value", 6: "bad_value",
                   7: "unknown_type", 8: None, 9: "bad_value", 10: "bad_json", 11: "unknown_type"}
    inputs = {r.request_id: r for r in req.request_inputs(df).collect()}
    assert sorted(inputs) == [1, 8]
    assert inputs[8].amount == 250.0 and inputs[8].type == "TRANSFER" and inputs[8].step == 1


def test_bodies_hold_exactly_one_object(spark):
    # Made-up request bodies: white space may surround the object, nothing else may.
    ok = ('{"step": 1, "type": "TRANSFER", "amount": 250.0, "oldBalanceOrig": 250.0, "newBalanceOrig": 0.0, '
          '"oldBalanceDest": 0.0, "newBalanceDest": 0.0}')
    good = [ok, ok + "\n", "\t" + ok, f" \r\n{ok} "]
    bad = [ok + " {}", ok + " x}", ok + ", " + ok, ok + "] [{}", ok + "} {}", "[" + ok + "]", ok[:-1]]
    df = spark.createDataFrame(list(enumerate(good + bad)), "request_id long, body string")
    got = {r.request_id: r.reason for r in req.validate_requests(df).collect()}
    assert got == {i: None if i < len(good) else "bad_json" for i in range(len(good + bad))}


def test_monitoring_counts_every_landed_row_once(spark, data_root):
    data = f"{data_root}/sf0.01"
    training.initial_training(spark, data, 3)
    found = scoring.monitor_model(spark, data).collect()
    rows = msg.decode_rows(tables.topic_messages(spark, data), ("published_at",)).toPandas()
    days = rows.groupby(rows.published_at.dt.date)
    assert {r.day: (r.rows, r.frauds) for r in found} == {d: (len(g), g.isFraud.sum()) for d, g in days}
    _, model = training.current_model(spark, data)
    known = msg.decode_rows(tables.topic_messages(spark, data)).where(F.col("type").isin("TRANSFER", "CASH_OUT"))
    scored = mdl.fraud_probability(model, known).select("probability", "isFraud").toPandas()
    caught = ((scored.probability > 0.5) & (scored.isFraud == 1)).sum()
    assert sum(r.tp for r in found) == caught
    for r in found:
        assert r.tp + r.fp + r.fn + r.tn + r.unscored == r.rows
        assert r.f1 == (2 * r.tp / (2 * r.tp + r.fp + r.fn) if r.tp + r.fp + r.fn else 0)
