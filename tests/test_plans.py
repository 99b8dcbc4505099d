"""Physical-plan properties the jobs rely on to scale: pushed filters, pruned columns,
partial aggregation, per-partition top-k and shuffle-free scoring."""

from pyspark.sql import functions as F

from tests.test_model import synthetic
from txscore.operators import messages
from txscore.plans import preparation, scoring, training, transactions
from txscore.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_and_projection_reach_the_scan(spark, data_root):
    plan = _plan(preparation.filter_types(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [In(type," in plan
    assert "ReadSchema: struct<row_seq:bigint,step:int,type:string,amount:double,isFraud:int>" in plan


def test_hourly_rates_aggregate_partially_on_three_columns(spark, data_root):
    plan = _plan(transactions.fraud_rate_by_step(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in plan
    assert "ReadSchema: struct<step:int,type:string,isFraud:int>" in plan


def test_top_destinations_use_a_bounded_top_k(spark, data_root):
    plan = _plan(transactions.top_fraud_destinations(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("HashAggregate")[0]


def test_scoring_requests_needs_no_shuffle(spark, data_root):
    model = training.fit_final(synthetic(spark), 3, 9.0, n_rounds=2)
    scored = scoring.score_with(model, tables.score_requests(spark, f"{data_root}/sf0.01"))
    plan = _plan(scored)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_messages_are_dealt_out_before_they_are_parsed(spark, data_root):
    plan = _plan(messages.decode_rows(tables.topic_messages(spark, f"{data_root}/sf0.01")))
    parsing, source = plan.split("REPARTITION_BY_NUM")
    assert "parseJson" in parsing and "parseJson" not in source


def test_split_assignment_shuffles_only_boundary_buckets(spark):
    from txscore.operators import sampling
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(2000)]
    df = spark.createDataFrame(rows, "row_seq long, isFraud int")
    out = sampling.assign_segments(df, ["row_seq"], {0: [100, 1677], 1: [20, 203]}, salt="t", rows_per_bucket=50)
    whole = out.where(F.col("segment").isNotNull())
    assert whole.count() == 2000
    plan = _plan(out)
    # The row-by-row window only ever sees rows of buckets a cut falls inside: the filter on
    # the small bucket table sits below the window's join.
    below_window = plan.split("row_number()")[1]
    assert "Filter isnull(CASE WHEN" in below_window
