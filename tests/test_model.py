import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txscore.operators import features as feat
from txscore.operators import model as mdl
from txscore.operators import sampling
from txscore.plans import training

ROW = ("id long, step int, type string, amount double, oldBalanceOrig double, newBalanceOrig double, "
       "oldBalanceDest double, newBalanceDest double, isFraud int")


def synthetic(spark, n=600, seed=3):
    # Made-up transactions: frauds drain the sender exactly, others keep a balance.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = i % 12 == 0
        amount = round(rng.uniform(100, 5000), 2)
        old = amount if fraud else round(amount + rng.uniform(1, 5000), 2)
        new = 0.0 if fraud else round(old - amount, 2)
        od = 0.0 if fraud and i % 24 == 0 else round(rng.uniform(0, 9000), 2)
        rows.append((i, rng.randint(1, 700), "TRANSFER" if i % 3 else "CASH_OUT", amount, old, new, od,
                     od + amount if od else 0.0, int(fraud)))
    rows.append((n, 5, "CASH_OUT", None, None, 0.0, None, 1.0, 0))
    return spark.createDataFrame(rows, ROW)


@pytest.mark.parametrize("amount, orig, dest, want_orig, want_dest", [
    (100.0, (500.0, 400.0), (50.0, 150.0), (500.0, 400.0, 0.0), (50.0, 150.0, 0.0)),
    (100.0, (0.0, 0.0), (0.0, 0.0), (None, None, None), (-1.0, -1.0, 100.0)),
    (0.0, (0.0, 0.0), (0.0, 0.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)),
    (100.0, (100.0, 0.0), (0.0, 40.0), (100.0, 0.0, 0.0), (0.0, 40.0, 60.0)),
    (300.0, (100.0, 0.0), (20.0, 0.0), (100.0, 0.0, 200.0), (20.0, 0.0, 320.0)),
    (None, (0.0, 0.0), (0.0, 0.0), (None, None, None), (-1.0, -1.0, None)),
])
def test_balance_errors_worked_cases(spark, amount, orig, dest, want_orig, want_dest):
    df = spark.createDataFrame([(amount, *orig, *dest)],
                               "amount double, oldBalanceOrig double, newBalanceOrig double, "
                               "oldBalanceDest double, newBalanceDest double")
    o = feat.balance_error_orig(df).first()
    d = feat.balance_error_dest(df).first()
    assert (o.oldBalanceOrig, o.newBalanceOrig, o.errorBalanceOrig) == want_orig
    assert (d.oldBalanceDest, d.newBalanceDest, d.errorBalanceDest) == want_dest


def test_keep_features_requires_every_input(spark):
    df = synthetic(spark, 20).drop("newBalanceDest")
    with pytest.raises(ValueError):
        mdl.KeepFeatures().transform(df)


def test_evaluator_worked_example(spark):
    from pyspark.ml.linalg import Vectors
    rows = [(y, Vectors.dense([1 - p, p])) for y, p in zip([1, 1, 1, 1, 0, 0], [.9, .6, .5, .1, .7, .2])]
    df = spark.createDataFrame(rows, ["isFraud", "probability"])
    assert mdl.PositiveF1Evaluator().evaluate(df) == pytest.approx(4 / 7)


@pytest.fixture(scope="module")
def fitted(spark):
    df = synthetic(spark).cache()
    model = training.fit_final(df, 3, 9.0, n_rounds=8)
    return df, model


def test_scores_are_probabilities_and_row_independent(spark, fitted):
    df, model = fitted
    scored = mdl.fraud_probability(model, df).select("id", "probability")
    probs = {r.id: r.probability for r in scored.collect()}
    assert all(0.0 <= p <= 1.0 for p in probs.values())
    for i in (0, 1, 600):
        alone = mdl.fraud_probability(model, df.where(F.col("id") == i)).first().probability
        assert alone == probs[i]
    again = {r.id: r.probability for r in mdl.fraud_probability(model, df.repartition(5)).collect()}
    assert again == probs
    assert training.holdout_metrics(model, df)["F1 score"] > 0.8


def test_saved_model_scores_identically_and_rejects_unseen_types(spark, fitted, scratch):
    df, model = fitted
    path = f"{scratch}/model-roundtrip"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    a = {r.id: r.probability for r in mdl.fraud_probability(model, df).collect()}
    b = {r.id: r.probability for r in mdl.fraud_probability(loaded, df).collect()}
    assert a == b
    assert mdl.type_labels(loaded) == ["CASH_OUT", "TRANSFER"]
    odd = df.limit(1).withColumn("type", F.lit("PAYMENT"))
    for m in (model, loaded):
        with pytest.raises(Exception):
            mdl.fraud_probability(m, odd).collect()


def test_search_reports_four_candidates_and_one_choice(spark):
    df = synthetic(spark, 900)
    sample, quotas = training.tuning_set(df, 0.2, ["id"])
    assert sample.count() == sum(quotas.values()) == math.floor(0.2 * 901)
    assert {r.fold for r in sample.select("fold").distinct().collect()} == {0, 1, 2}
    means = training.search(sample, n_rounds=3)
    report = training.grid_report(means)
    assert [r[:3] for r in report] == [(0, 1, 1.0), (1, 1, 9.0), (2, 3, 1.0), (3, 3, 9.0)]
    assert sum(r[5] for r in report) == 1
    assert all(0.0 <= m <= 1.0 for m in means)


def test_grid_report_ties_go_to_the_first_candidate():
    report = training.grid_report([0.5, 0.7, 0.7, 0.1])
    assert [r[4] for r in report] == [3, 1, 1, 4]
    assert [r[5] for r in report] == [False, True, False, False]


def test_a_tuning_sample_without_frauds_scores_zero(spark):
    rows = synthetic(spark, 100).where("isFraud = 0")
    train = rows.unionByName(rows.limit(2).withColumns({"isFraud": F.lit(1), "id": F.col("id") + 100_000}))
    sample, quotas = training.tuning_set(train, 0.2, ["id"])
    assert quotas[1] == 0 and sample.count() == quotas[0]
    assert training.search(sample, n_rounds=2) == [0.0] * 4


def test_one_fraud_in_training_fails(spark):
    rows = synthetic(spark, 100).where("isFraud = 0")
    train = rows.unionByName(rows.limit(1).withColumn("isFraud", F.lit(1)))
    with pytest.raises(sampling.StratificationError):
        training.tuning_set(train, 0.2, ["id"])


def test_label_encode_and_feature_vectors(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    codes = {r.type: r.type_index for r in training.label_encode(spark, data_dir).select("type", "type_index")
             .distinct().collect()}
    assert codes["CASH_OUT"] == 0 and codes["TRANSFER"] == 1
    assert all(v is None for k, v in codes.items() if k not in ("CASH_OUT", "TRANSFER"))
    vecs = training.feature_vectors(spark, data_dir)
    assert vecs.columns == ["id", "features", "isFraud"]
    rows = vecs.collect()
    assert len(rows) == 884 and all(len(r.features) == 7 for r in rows)
    assert {r.features[1] for r in rows} == {0.0, 1.0}
    assert any(math.isnan(x) for r in rows for x in r.features)


@pytest.mark.parametrize("sf", ("sf0.001", "sf0.01", "odd"))
def test_balance_error_jobs_match_expected_sql(spark, data_root, sf):
    from tests.helpers import assert_matches_sql
    from txscore.plans import features as jobs
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(jobs.receiver_velocity(spark, data_dir), jobs.RECEIVER_VELOCITY_SQL, data_dir)
    assert_matches_sql(jobs.balance_error_dest(spark, data_dir), jobs.BALANCE_ERROR_DEST_SQL, data_dir)
    assert_matches_sql(jobs.balance_error_orig(spark, data_dir), jobs.BALANCE_ERROR_ORIG_SQL, data_dir)


@pytest.mark.parametrize("sf", ("sf0.001", "sf0.01", "odd"))
def test_encoding_jobs_match_expected_sql(spark, data_root, sf):
    from tests.helpers import assert_matches_sql
    from txscore.plans import preparation
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(training.label_encode(spark, data_dir), training.LABEL_ENCODE_SQL, data_dir)
    assert_matches_sql(training.feature_vectors(spark, data_dir), training.FEATURE_VECTORS_SQL, data_dir)
    if sf == "sf0.001":
        # The train split holds no fraud there, so its stratified sample cannot be drawn.
        from txscore.operators.sampling import StratificationError
        with pytest.raises(StratificationError):
            preparation.label_rate(spark, data_dir)
    else:
        assert_matches_sql(preparation.label_rate(spark, data_dir), preparation.LABEL_RATE_SQL, data_dir)


def test_chained_scoring_keeps_raw_inputs(spark, fitted):
    df, model = fitted
    inputs = list(mdl.config.FEATURES)
    kept = [f"_in_{c}" for c in inputs]
    tagged = df.select("id", "isFraud", *inputs, *[F.col(c).alias(k) for c, k in zip(inputs, kept)])
    first = mdl.fraud_probability(mdl.carrying(model, kept), tagged)
    restored = first.select("id", "isFraud", F.col("probability").alias("p1"),
                            *[F.col(k).alias(c) for c, k in zip(inputs, kept)])
    second = mdl.fraud_probability(mdl.carrying(model, ["p1"]), restored)
    assert second.where(F.col("p1") != F.col("probability")).count() == 0
