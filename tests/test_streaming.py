import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from tests.test_model import synthetic
from txscore.operators import messages as msg
from txscore.operators import requests as req
from txscore.plans import scoring, training
from txscore.sources import tables
from txscore.sources.topic import TopicSource
from txscore.streaming import jobs


def _split_into_files(df, folder, key, cuts):
    """Write df as one file per key range, in order, to make a folder that grows between runs."""
    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) < edges[i + 1])
        yield i, part.coalesce(1), folder


def test_running_totals_equal_batch_totals(spark, data_root):
    topic = tables.topic_messages(spark, f"{data_root}/sf0.01")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    offsets = sorted(r.msg_offset for r in topic.select("msg_offset").collect())
    parts = list(_split_into_files(topic, folder, "msg_offset", [offsets[6]]))
    parts[0][1].write.parquet(f"{folder}/t/part0")
    source = TopicSource(path=f"{folder}/t/*")
    jobs.start_totals(spark, source, root).awaitTermination()
    parts[1][1].write.parquet(f"{folder}/t/part1")
    jobs.start_totals(spark, source, root).awaitTermination()
    got = spark.read.parquet(f"{root}/totals").first()
    parsed = msg.parse_messages(topic)
    assert got.n_messages == topic.count()
    assert got.n_rejected == parsed.where(F.col("reason").isNotNull()).count()
    assert got.n_rows == msg.decode_rows(topic).count()
    assert got.n_frauds == msg.decode_rows(topic).where("isFraud = 1").count()


def test_streamed_scores_equal_batch_scores(spark, data_root):
    requests = tables.score_requests(spark, f"{data_root}/sf0.01")
    model = training.fit_final(synthetic(spark), 3, 9.0, n_rounds=4)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = sorted(r.request_id for r in requests.select("request_id").collect())
    parts = list(_split_into_files(requests, folder, "request_id", [ids[len(ids) // 2]]))
    parts[0][1].write.parquet(f"{folder}/r/part0")
    calls = []

    def resolve():
        calls.append(1)
        return "mdl-test", model

    jobs.start_scoring(spark, f"{folder}/r/*", root, resolve).awaitTermination()
    parts[1][1].write.parquet(f"{folder}/r/part1")
    jobs.start_scoring(spark, f"{folder}/r/*", root, resolve).awaitTermination()
    jobs.start_scoring(spark, f"{folder}/r/*", root, resolve).awaitTermination()
    got = jobs.read_scores(spark, root)
    want = scoring.score_with(model, requests)
    assert got.count() == want.count() == got.select("request_id").distinct().count()
    assert got.select("request_id", "probability", "response").exceptAll(want).count() == 0
    assert len(calls) >= 2


def test_registered_streams_follow_growing_tables(spark, data_root):
    """One file, the same file with more rows, then a folder of parts: every message lands once."""
    topic = tables.topic_messages(spark, f"{data_root}/sf0.01").persist()
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{data}/topic_messages.parquet"
    middle = topic.approxQuantile("msg_offset", [0.5], 0.0)[0]
    for rows, as_file in ((topic.where(F.col("msg_offset") < middle), True), (topic, True), (topic, False)):
        if as_file:
            pq.write_table(rows.toArrow(), table)
        else:
            data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            topic.repartition(3).write.parquet(f"{data}/topic_messages.parquet")
        for _ in range(2):
            landed = jobs.streaming_ingest(spark, data)
            want = msg.decode_rows(rows)
            assert landed.count() == want.count() > 0 and landed.exceptAll(want).count() == 0
        totals = jobs.streaming_topic_totals(spark, data).first()
        assert (totals.n_messages, totals.n_rows) == (rows.count(), want.count())


def test_sessions_are_those_of_the_whole_table_across_restarts(spark, data_root):
    data = f"{data_root}/sf0.01"
    assert_matches_sql(jobs.request_sessions(spark, data), scoring.REQUEST_SESSIONS_SQL, data)
    assert_matches_sql(jobs.request_sessions(spark, data), scoring.REQUEST_SESSIONS_SQL, data)
    # The same requests in three files, cut inside sessions, late ones included, read by three runs.
    requests = tables.score_requests(spark, data)
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for part in (1, 0, 2):
        requests.where(F.col("request_id") % 3 == part).coalesce(1).write.mode("append").parquet(folder)
        jobs.start_sessions(spark, folder, root).awaitTermination()
    assert_matches_sql(jobs.read_sessions(spark, root), scoring.REQUEST_SESSIONS_SQL, data)


def test_a_request_exactly_the_gap_later_continues_the_session(spark):
    times = ["2026-03-01 00:00:10", "2026-03-01 00:01:10", "2026-03-01 00:02:10.000001", "2026-03-01 00:02:11"]
    requests = spark.createDataFrame([(i, t, "c", None) for i, t in enumerate(times)],
                                     "request_id long, received_at string, client_ref string, body string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    rows = req.sessions_of(req.session_slots(requests, 60), 60).orderBy("session_start").collect()
    assert [(r.requests, r.invalid_requests) for r in rows] == [(2, 2), (2, 2)]
