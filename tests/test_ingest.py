import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import plain_decoder
from tests.helpers import assert_matches_sql, duck, rows_of
from txscore.operators import messages as msg
from txscore.plans import ingest
from txscore.sources.tables import TOPIC_SCHEMA

SCALES = ("sf0.001", "sf0.01", "sf0.1", "odd")


def _messages(data_dir):
    return duck(data_dir).execute(
        "SELECT msg_partition, msg_offset, value FROM topic_messages").fetchall()


@pytest.mark.parametrize("sf", SCALES)
def test_decoder_matches_plain_python(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    want_rejects, want_rows = plain_decoder.decode(_messages(data_dir))
    got_rejects = [tuple(r) for r in ingest.reject_messages(spark, data_dir).collect()]
    assert sorted(got_rejects) == sorted(want_rejects)
    got_rows = ingest.landed_rows(spark, data_dir).toPandas()
    assert rows_of(got_rows) == sorted(rows_of(__import__("pandas").DataFrame(want_rows, columns=got_rows.columns)))


@pytest.mark.parametrize("sf", SCALES)
def test_batch_totals_match_plain_python(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    _, rows = plain_decoder.decode(_messages(data_dir))
    valid = {(p, o) for p, o, v in _messages(data_dir) if plain_decoder.reason(v)[0] is None}
    want = {k: [0, 0] for k in valid}
    for r in rows:
        want[(r[0], r[1])][0] += 1
        want[(r[0], r[1])][1] += r[-1]
    got = {(r.msg_partition, r.msg_offset): [r.n_rows, r.n_frauds] for r in ingest.batch_totals(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ("sf0.001", "sf0.01", "odd"))
@pytest.mark.parametrize("job, sql", [
    (ingest.topic_drain, ingest.TOPIC_DRAIN_SQL),
    (ingest.dedup_messages, ingest.DEDUP_MESSAGES_SQL),
    (ingest.consumer_lag, ingest.CONSUMER_LAG_SQL),
    (ingest.message_reads, ingest.MESSAGE_READS_SQL),
    (ingest.resume_drain, ingest.RESUME_DRAIN_SQL),
    (ingest.commit_consumed, ingest.COMMIT_CONSUMED_SQL),
    (ingest.topic_publish, ingest.TOPIC_PUBLISH_SQL),
])
def test_jobs_match_expected_sql(spark, data_root, sf, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_reject_edge_cases(spark):
    # Made-up message values, one per rule.
    good_row = '[0, 1, "TRANSFER", 250.0, "C1", 250.0, 0.0, "C2", NaN, null, 0]'
    values = {
        0: json.dumps([f"[{good_row}]", "[1]"]),
        1: "not json",
        2: json.dumps([f"[{good_row}]", "[1, 0]"]),
        3: json.dumps(['[[0, 1, "TRANSFER", 250.0, "C1", 250.0, 0.0, "C2", 0.0, 0.0]]', "[1]"]),
        4: json.dumps(['[[0, 1, "TRANSFER", "250.0", "C1", 250.0, 0.0, "C2", 0.0, 0.0, 0]]', "[1]"]),
        5: json.dumps(["[]", "[]"]),
        6: None,
        7: json.dumps([f"[{good_row}]", "[2]"]),
        8: json.dumps([f"[{good_row}]", "[1]"]) + " trailing",
        9: json.dumps([f"[{good_row}]"]),
        10: json.dumps(['[[0, 1.5, "TRANSFER", 250.0, "C1", 250.0, 0.0, "C2", 0.0, 0.0, 0]]', "[1]"]),
        11: json.dumps([f"[{good_row}]", "[1]"]) + " " + json.dumps(["[]", "[]"]),
    }
    df = spark.createDataFrame([(0, k, v) for k, v in values.items()], "msg_partition int, msg_offset long, value string")
    got = {r.msg_offset: r.reason for r in msg.rejected_messages(df).collect()}
    assert got == {1: "bad_json", 2: "count_mismatch", 3: "bad_width", 4: "bad_cell", 6: "null_value",
                   7: "bad_cell", 8: "bad_json", 9: "bad_json", 10: "bad_cell", 11: "bad_json"}
    rows = msg.decode_rows(df).collect()
    assert len(rows) == 1 and rows[0].oldBalanceDest is None and rows[0].newBalanceDest is None
    assert rows[0].isFraud == 1 and rows[0].type == "TRANSFER"


def test_pack_then_decode_round_trip(spark):
    # Made-up rows, including missing money, a long amount and a quote in a name.
    rows = [(0, 1, "TRANSFER", 250.0, "C1", 250.0, 0.0, "C2", 0.0, 0.0, 0, 1),
            (1, 1, "CASH_OUT", 12345678.91, 'C"3', None, 59.5, "C4", 10.0, 50.5, 0, 0),
            (2, 7, "CASH_OUT", None, "C5", 1.0, 2.0, "M6", None, None, 1, 0)]
    cols = ("id long, step int, type string, amount double, nameOrig string, oldBalanceOrig double, "
            "newBalanceOrig double, nameDest string, oldBalanceDest double, newBalanceDest double, "
            "isFlaggedFraud int, isFraud int")
    df = spark.createDataFrame(rows, cols).withColumn("message_no", F.lit(0))
    packed = msg.pack_messages(df)
    value = packed.first().value
    outer = json.loads(value)
    assert len(outer) == 2 and json.loads(outer[1]) == [1, 0, 0]
    topic = packed.select(F.lit(0).alias("msg_partition"), F.lit(5).cast("long").alias("msg_offset"), "value")
    back = msg.decode_rows(topic).drop("msg_partition", "msg_offset", "position").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    # A missing receiver name travels as an empty string.
    nulled = df.withColumn("nameDest", F.lit(None).cast("string"))
    topic2 = msg.pack_messages(nulled).select(F.lit(0).alias("msg_partition"), F.lit(6).cast("long").alias("msg_offset"),
                                              "value")
    assert [r.nameDest for r in msg.decode_rows(topic2).collect()] == ["", "", ""]


def test_landings_get_distinct_batch_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    a = ingest.land_batch(spark, data_dir)
    b = ingest.land_batch(spark, data_dir)
    ia = {r.batch_id for r in a.select("batch_id").distinct().collect()}
    ib = {r.batch_id for r in b.select("batch_id").distinct().collect()}
    assert len(ia) == 1 and len(ib) == 1 and ia != ib
    first = a.first()
    assert first.batch_tag == first.landed_at.strftime("%Y%m%d_%H%M")
    assert a.count() == b.count() == ingest.landed_rows(spark, data_dir).count()


def test_publish_batches_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sizes = [1000, 2000]
    out = ingest.publish_batches(spark, data_dir, sizes)
    got = out.orderBy("message_no").collect()
    assert [r.n_rows for r in got] == sizes
    stream = ingest.preparation.load_split(spark, data_dir, "stream")
    n, f = stream.count(), stream.where("isFraud = 1").count()
    for r, s in zip(got, sizes):
        whole, rem = divmod(s * f, n)
        assert r.n_frauds == whole + (1 if 2 * rem > n else 0)
    topic = out.select(F.lit(0).alias("msg_partition"), F.col("message_no").cast("long").alias("msg_offset"), "value")
    assert msg.rejected_messages(topic).count() == 0
    decoded = msg.decode_rows(topic)
    assert decoded.count() == sum(r.n_rows for r in got)
    stream = stream.fillna("", ["nameDest"])      # sent as an empty string
    joined = decoded.join(stream, ["id"])
    assert joined.count() == decoded.count()
    for c in ("amount", "oldBalanceOrig", "nameDest", "isFraud"):
        assert joined.where(~decoded[c].eqNullSafe(stream[c])).count() == 0


@pytest.mark.parametrize("sf", ("sf0.01", "odd"))
def test_pending_rows_and_gate(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    con = duck(data_dir)
    unread = con.execute(f"SELECT msg_partition, msg_offset, value FROM ({ingest._UNREAD})").fetchall()
    _, want_rows = plain_decoder.decode(unread)
    got = ingest.pending_batches(spark, data_dir)
    assert got.count() == len(want_rows)
    gate = ingest.retrain_gate(spark, data_dir).first()
    assert (gate.pending_messages, gate.pending_rows, gate.run) == (len(unread), len(want_rows), len(want_rows) > 0)


def test_union_keeps_every_row_with_unique_keys(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    u = ingest.union_training(spark, data_dir)
    n_train = ingest.preparation.load_split(spark, data_dir, "train").count()
    n_landed = ingest.landed_rows(spark, data_dir).count()
    assert u.count() == n_train + n_landed
    assert u.select("row_key").distinct().count() == u.count()
    assert u.columns == ["origin", "row_key", "id", "step", "type", "amount", "oldBalanceOrig", "newBalanceOrig",
                         "oldBalanceDest", "newBalanceDest", "isFraud"]


@pytest.mark.parametrize("sf", ("sf0.01", "odd"))
def test_amount_drift_against_numpy(spark, data_root, sf):
    import numpy as np
    data_dir = f"{data_root}/{sf}"
    expected = np.array([r[0] for r in duck(data_dir).execute(
        "SELECT amount FROM txn_log WHERE type IN ('TRANSFER','CASH_OUT') AND amount IS NOT NULL").fetchall()])
    actual = np.array([r.amount for r in ingest.landed_rows(spark, data_dir).collect() if r.amount is not None])
    edges = np.percentile(expected, [10, 20, 30, 40, 50, 60, 70, 80, 90])
    e_bins = np.searchsorted(edges, expected, side="left")
    a_bins = np.searchsorted(edges, actual, side="left")
    got = {r.bin: r for r in ingest.amount_drift(spark, data_dir).collect()}
    assert sorted(got) == list(range(10))
    for b in range(10):
        e = float(np.mean(e_bins == b))
        a = float(np.mean(a_bins == b))
        assert got[b].expected_share == pytest.approx(e)
        assert got[b].actual_share == pytest.approx(a)
        fe, fa = max(e, 1e-6), max(a, 1e-6)
        assert got[b].psi == pytest.approx((fa - fe) * np.log(fa / fe))


@pytest.mark.parametrize("sf", ("sf0.01", "odd"))
def test_eda_profile_against_pandas(spark, data_root, sf):
    import numpy as np
    data_dir = f"{data_root}/{sf}"
    got = {(r.dataset, r.column_name): r for r in ingest.eda_profile(spark, data_dir).collect()}
    assert len(got) == 10
    landed = ingest.landed_rows(spark, data_dir).toPandas()
    prepared = duck(data_dir).execute(
        "SELECT amount, oldbalanceDest AS oldBalanceDest FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT')").df()
    for dataset, frame in (("landed", landed), ("prepared", prepared)):
        for c in ("amount", "oldBalanceDest"):
            s = frame[c].dropna().to_numpy()
            r = got[(dataset, c)]
            assert r["count"] == len(s)
            assert r.p25 == pytest.approx(np.rint(np.percentile(s, 25) * 100) / 100)
            assert r.p75 == pytest.approx(np.rint(np.percentile(s, 75) * 100) / 100)
            assert r.std == pytest.approx(np.rint(np.std(s, ddof=1) * 100) / 100)
            assert r["max"] == pytest.approx(np.rint(s.max() * 100) / 100)


def test_fast_and_exact_cell_checks_agree_with_plain_python(spark):
    # Made-up rows exercising the row-shape fast path and the exact per-cell path.
    cells = {
        "plain": '[1, 2, "TRANSFER", 5.5, "C1", 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "nan_money": '[1, 2, "TRANSFER", 5.5, "C1", NaN, 0.0, "M2", NaN, 0.0, 0]',
        "nan_named": '[1, 2, "TRANSFER", 5.5, "NaN", 1.0, 0.0, "Infinity", 0.0, 0.0, 0]',
        "quoted_nan_money": '[1, 2, "TRANSFER", "NaN", "C1", 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "nan_in_name": '[1, 2, "TRANSFER", 5.5, NaN, 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "id_19_digits": '[9223372036854775807, 2, "TRANSFER", 5.5, "C1", 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "id_20_digits": '[92233720368547758070, 2, "TRANSFER", 5.5, "C1", 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "step_too_big": '[1, 21474836470, "TRANSFER", 5.5, "C1", 1.0, 0.0, "M2", 0.0, 0.0, 0]',
        "odd_name": '[1, 2, "TRANSFER", 5.5, "C\\"1, ]x\\\\", 1.0, 0.0, "M2", 1e3, -2.5E-3, 1]',
        "integral_float": '[1.0, 2.00, "TRANSFER", 5, "C1", 1, 0, "M2", 0, 0, 0.0]',
        "bool_flag": '[1, 2, "TRANSFER", 5.5, "C1", 1.0, 0.0, "M2", 0.0, 0.0, true]',
    }
    values = [(0, i, json.dumps([f"[{row}]", "[1]"])) for i, row in enumerate(cells.values())]
    df = spark.createDataFrame(values, "msg_partition int, msg_offset long, value string")
    want_rejects, want_rows = plain_decoder.decode(values)
    got_rejects = sorted(tuple(r) for r in msg.rejected_messages(df).collect())
    assert got_rejects == sorted(want_rejects)
    got_rows = msg.decode_rows(df).toPandas()
    import pandas as pd
    assert rows_of(got_rows) == rows_of(pd.DataFrame(want_rows, columns=got_rows.columns))
    rejected = {names for names, v in zip(cells, values) if v[1] in {r[1] for r in want_rejects}}
    assert rejected == {"quoted_nan_money", "nan_in_name", "id_20_digits", "step_too_big", "bool_flag"}


def test_inner_texts_hold_exactly_one_array(spark):
    # Made-up messages: white space may surround the arrays, nothing else may.
    row = '[[1, 5, "TRANSFER", 10.0, "C1", 10.0, NaN, "C2", 0.0, 0.0, 0]]'
    texts = [(row, "[1]"), (row + "\n", "\t[1]"), (row + " [1]", "[1]"), (row + " x]", "[1]"), (row, "[1] [1]"),
             (row.replace("NaN", "Infinity"), "[1]")]
    topic = spark.createDataFrame([(i, "t", 0, i, None, None, json.dumps(t)) for i, t in enumerate(texts)], TOPIC_SCHEMA)
    assert {r.msg_offset: r.reason for r in msg.rejected_messages(topic).collect()} == dict.fromkeys(range(2, 6), "bad_json")


def _topic_of(spark, values):
    """A made-up topic of (topic, partition, offset, value)."""
    return spark.createDataFrame([(i, t, p, o, None, None, v) for i, (t, p, o, v) in enumerate(values)], TOPIC_SCHEMA)


def _value(*rows):
    """A message of made-up transactions (id, amount, label)."""
    cells = [[i, 1, "TRANSFER", amount, "a", 1.0, 0.0, "b", 0.0, None, 0] for i, amount, _ in rows]
    return json.dumps([json.dumps(cells), json.dumps([y for *_, y in rows])])


def test_one_bad_message_aborts_its_topic(spark):
    good, bad = _value((1, 2.0, 0), (2, 3.0, 1)), "{}"
    topic = _topic_of(spark, [("x", 0, 5, good), ("x", 0, 4, good), ("x", 0, 6, bad), ("x", 0, 7, None), ("x", 0, 8, good),
                              ("x", 1, 0, good), ("y", 0, 0, good), ("y", 0, 1, _value())])
    found = sorted(tuple(r) for r in msg.strict_totals(msg.parse_messages(topic)).collect())
    assert found == [("x", 0, 2, 6, "bad_json", 0), ("x", 1, 1, None, None, 0), ("y", 0, 2, None, None, 2)]


def test_conflicts_are_ids_with_different_rows(spark):
    topic = _topic_of(spark, [("x", 0, 0, _value((1, 2, 0), (2, 3.0, 0), (3, None, 0), (4, 0.0, 1))),
                              ("x", 0, 1, _value((1, 2.0, 0), (2, 3.5, 0), (3, None, 1), (4, -0.0, 1), (2, 3.5, 0)))])
    found = sorted(tuple(r) for r in msg.landed_conflicts(msg.decode_rows(topic)).collect())
    assert found == [(2, 3, 2, 0, False), (3, 2, 2, 1, True)]
