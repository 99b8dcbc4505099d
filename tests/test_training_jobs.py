"""The training jobs end to end on the largest dataset, with few boosting rounds to keep it quick."""

import math

import pytest
from pyspark.sql import functions as F

from txscore.operators import evaluation as ev
from txscore.operators import model as mdl
from txscore.plans import preparation, scoring, training

ROUNDS = 4


@pytest.fixture(scope="module")
def trained(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    out = training.initial_training(spark, data_dir, n_rounds=ROUNDS)
    return data_dir, {r.metric: r.value for r in out.collect()}


def test_initial_training_records_holdout_metrics(spark, trained):
    data_dir, metrics = trained
    assert set(metrics) == {"F1 score", "Precision score", "Recall score", "Train size"}
    assert metrics["Train size"] == preparation.load_split(spark, data_dir, "train").count()
    model_id, model = training.current_model(spark, data_dir, train_if_missing=False)
    test = preparation.load_split(spark, data_dir, "test")
    again = training.holdout_metrics(model, test)
    assert again["F1 score"] == pytest.approx(metrics["F1 score"])
    scores = training.read_scores(spark, training.scores_path(spark, data_dir))
    roles = {r.role: r["count"] for r in scores.groupBy("role").count().collect()}
    assert roles["current"] == test.count()
    folds = ev.cv_fold_metrics(scores)
    assert {(r.candidate, r.fold) for r in folds.select("candidate", "fold").collect()} == \
        {(c, f) for c in range(4) for f in range(3)}
    assert ev.best_candidate(folds).count() == 1


def test_scoring_jobs_use_the_current_model(spark, trained):
    data_dir, _ = trained
    table = training.score_table(spark, data_dir)
    assert table.count() == preparation.load_split(spark, data_dir, "test").count()
    assert table.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    trip = training.model_roundtrip(spark, data_dir)
    assert trip.where(F.col("probability_before") != F.col("probability_after")).count() == 0
    answers = scoring.score_requests(spark, data_dir)
    valid = scoring.validate_requests(spark, data_dir).where("valid").count()
    assert answers.count() == valid
    assert answers.where(~F.col("response").startswith('{"Probability of fraud":"% ')).count() == 0


def test_retraining_decodes_messages_once(spark, trained, monkeypatch):
    """Sampling, folds and fits read rows that were decoded before, not the messages."""
    data_dir, _ = trained
    given = []

    def stop(train, *args, **kwargs):
        given.append(train)
        raise InterruptedError

    monkeypatch.setattr(training, "tune_and_fit", stop)
    with pytest.raises(InterruptedError):
        training.retrain_cycle(spark, data_dir, n_rounds=ROUNDS)
    assert given[0].where("origin = 'landed'").count() > 0
    assert not [f for f in given[0].inputFiles() if "topic_messages" in f]


def test_retrain_cycle_runs_once_per_pending_batch(spark, trained):
    data_dir, _ = trained
    first = training.retrain_cycle(spark, data_dir, n_rounds=ROUNDS).collect()
    assert {r.model_role for r in first} == {"current", "challenger"}
    statuses = {r.status for r in first}
    assert len(statuses) == 1
    registry = training.read_registry(spark, data_dir)
    assert registry.count() == 2
    promoted = registry.orderBy(F.desc("run_seq")).first().promoted
    assert (statuses.pop() == "the model from this run replaced the current version ") == promoted
    assert training.retrain_cycle(spark, data_dir, n_rounds=ROUNDS).count() == 0
    assert training.read_registry(spark, data_dir).count() == 2


def test_search_and_refit_jobs(spark, trained):
    data_dir, _ = trained
    report = training.grid_search(spark, data_dir, n_rounds=ROUNDS).collect()
    assert [(r.candidate, r.max_depth, r.pos_weight) for r in report] == [(0, 1, 1.0), (1, 1, 9.0), (2, 3, 1.0),
                                                                        (3, 3, 9.0)]
    assert sum(r.chosen for r in report) == 1
    assert all(0.0 <= r.mean_f1 <= 1.0 for r in report)
    chosen = next(r for r in report if r.chosen)
    fit = training.train_boosted(spark, data_dir, n_rounds=ROUNDS).collect()
    assert {(r.max_depth, r.pos_weight) for r in fit} == {(chosen.max_depth, chosen.pos_weight)}
    assert [r.feature for r in fit][:7] == ["step", "type_index", "amount", "oldBalanceOrig", "newBalanceOrig",
                                            "oldBalanceDest", "newBalanceDest"]
    assert sum(r.importance for r in fit) == pytest.approx(1.0)


def test_search_summaries_recompute_the_stored_search(spark, trained):
    data_dir, _ = trained
    audit = {(r.run_id, r.candidate): r for r in training.search_summaries(spark, data_dir).collect()}
    stored = spark.read.parquet(f"{training.models_root(spark, data_dir)}/tuning").collect()
    assert stored
    for r in stored:
        a = audit[(r.run_id, r.candidate)]
        assert a.mean_f1 == pytest.approx(r.mean_f1)
        assert a.rank_f1 == r.rank_f1


def test_settings_of_a_training_run(spark, data_root):
    """Two features, one grid point and another holdout: the model is trained, saved and used that way."""
    data_dir = f"{data_root}/sf0.01"
    settings = {"features": ("amount", "oldBalanceOrig"), "grid": ((1, 9.0),), "sample_share": 0.5}
    shares = {"test_share": 0.5, "stream_share": 0.5}
    metrics = {r.metric: r.value for r in training.initial_training(spark, data_dir, 2, **settings, **shares).collect()}
    rows = preparation.prepared_rows(spark, data_dir).count()
    assert metrics["Train size"] == pytest.approx(rows / 4, abs=1)
    model_id, path = training.current_model_entry(spark, data_dir)
    assert training.model_settings(spark, path) == training.TrainingSettings(**settings, n_rounds=2)
    assert mdl.feature_names(training.load_model(path)) == ["amount", "oldBalanceOrig"]
    assert preparation.load_split(spark, data_dir, "test").count() == math.ceil(0.3 * rows)
    assert scoring.score_requests(spark, data_dir).count() == scoring.validate_requests(spark, data_dir).where("valid").count()
    again = training.grid_search(spark, data_dir, 2, features=("type",), grid=((1, 1.0), (2, 1.0)))
    assert [(r.candidate, r.max_depth) for r in again.collect()] == [(0, 1), (1, 2)]
