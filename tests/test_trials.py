"""Trials on labelled cases, with few boosting rounds to keep them quick."""

import math
import threading

import pytest
from pyspark.sql import functions as F

from txscore.operators import prepare
from txscore.plans import trials, training
from txscore.plans.training import TrainingSettings
from txscore.sources import tables

ROUNDS = 8


@pytest.fixture(scope="module")
def cases(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    return data_dir, prepare.filter_types(tables.txn_cases(spark, data_dir)).toPandas()


def test_backtest_trains_on_earlier_weeks_only(spark, cases):
    data_dir, rows = cases
    week = (rows.step - 1) // 168
    found = trials.time_backtest(spark, data_dir, n_rounds=ROUNDS).collect()
    assert [r.week for r in found] == sorted(set(week))[1:]
    for r in found:
        assert (r.train_rows, r.train_frauds) == ((week < r.week).sum(), rows.isFraud[week < r.week].sum())
        assert (r.test_rows, r.test_frauds) == ((week == r.week).sum(), rows.isFraud[week == r.week].sum())
        assert r.f1 >= 0.5


def test_backtest_with_one_label_or_a_new_type(spark, tmp_path):
    # Made-up cases: no fraud in the first week, one type in the second, both later.
    rows = [(i, 1 + i * 4, "TRANSFER" if i < 84 or i % 2 else "CASH_OUT", float(i), "a", 1.0, 0.0, "b", 0.0, 1.0,
             int(i > 42 and i % 3 == 0), 0) for i in range(150)]
    spark.createDataFrame(rows, tables.TXN_LOG_SCHEMA).write.parquet(f"{tmp_path}/txn_cases.parquet")
    found = trials.time_backtest(spark, str(tmp_path), n_rounds=2).collect()
    assert [r.week for r in found] == [1, 2, 3]
    assert found[0].train_frauds == 0 and found[0].test_frauds > 0 and found[0].f1 == 0.0


def test_feature_sets_share_rows_and_one_is_chosen(spark, cases):
    data_dir, rows = cases
    base, balance = trials.feature_set_trial(spark, data_dir, n_rounds=ROUNDS).collect()
    assert (base.feature_set, base.n_features, balance.feature_set, balance.n_features) == ("base", 7, "balance", 9)
    assert base[2:5] == balance[2:5]
    assert base.test_rows == math.ceil(0.3 * len(rows)) and base.train_rows + base.test_rows == len(rows)
    assert (base.chosen, balance.chosen) == (balance.f1 <= base.f1, balance.f1 > base.f1)


def test_tuning_audit_covers_the_sample_once_per_candidate(spark, cases):
    data_dir, rows = cases
    audit = trials.tuning_audit(spark, data_dir, n_rounds=2)
    sizes = audit.groupBy("candidate").agg(F.sum("rows").alias("n"), F.sum("frauds").alias("f"), F.count("*").alias("folds"))
    assert {tuple(r)[1:] for r in sizes.collect()} == {(math.floor(0.2 * len(rows)), round(0.2 * rows.isFraud.sum()), 3)}
    assert audit.select("run_id").distinct().count() == 1


def test_experiments_differ_in_settings_and_share_the_holdout(spark, cases):
    data_dir, rows = cases
    tiny = TrainingSettings(("amount", "oldBalanceOrig"), ((1, 1.0),), n_rounds=2)
    found = {r.experiment: r for r in trials.training_experiments(spark, data_dir, [
        trials.Experiment("one", TrainingSettings(grid=((3, 9.0),), sample_share=1, n_rounds=ROUNDS)),
        trials.Experiment("half", tiny, 0.5)]).collect()}
    test_rows = math.ceil(0.3 * len(rows))
    others = len(rows) - test_rows
    assert [(r.n_features, r.grid_points, r.train_rows, r.sample_rows, r.test_rows, r.max_depth, r.pos_weight)
            for r in (found["one"], found["half"])] == [
        (7, 1, others, others, test_rows, 3, 9.0), (2, 1, others // 2, math.floor(0.2 * (others // 2)), test_rows, 1, 1.0)]
    assert found["one"].f1 >= 0.5 and found["one"].test_frauds == found["half"].test_frauds
    root = training.models_root(spark, data_dir)
    saved = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/mdl-half-*/settings")
    assert saved.where("size(features) = 2 AND rounds = 2").count() == 1
    logged = spark.read.parquet(f"{root}/run_log").where("model_role = 'half'")
    assert {r.metric: r.value for r in logged.collect()}["F1 score"] == found["half"].f1


def test_experiments_run_side_by_side(spark, cases, monkeypatch):
    both, fit = threading.Barrier(2), training.tune_and_fit

    def fit_together(*args, **kwargs):
        both.wait(timeout=60)
        return fit(*args, **kwargs)

    monkeypatch.setattr(training, "tune_and_fit", fit_together)
    quick = TrainingSettings(("amount",), ((1, 1.0),), n_rounds=1)
    found = trials.training_experiments(spark, cases[0], [trials.Experiment("a", quick), trials.Experiment("b", quick)])
    assert [r.experiment for r in found.collect()] == ["a", "b"]


def test_unknown_features_fail_at_once():
    with pytest.raises(ValueError, match="colour"):
        trials.Experiment("bad", TrainingSettings(("amount", "colour")))
