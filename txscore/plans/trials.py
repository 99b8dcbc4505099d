"""Trials of the fraud classifier on labelled cases: a tuning audit, a weekly backtest, a feature comparison.

They read ``txn_cases``, an export around closed fraud cases that holds many more frauds than the daily log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import metrics as M
from txscore.operators import evaluation as ev
from txscore.operators import model as mdl
from txscore.operators import prepare, sampling
from txscore.plans import training
from txscore.sources import tables
from txscore.sources.state import ensure_checkpoint_dir, new_id

HOURS_PER_WEEK = 168
# Depth and positive-row weight of the classifiers that a trial compares.
TRIAL_DEPTH, TRIAL_WEIGHT = 3, 1.0
SEARCHED_FRACTION = config.TUNE_FRACTION_INITIAL


def case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs and labels of the cases of the kept types; ``id`` is the line's position."""
    kept = prepare.normalize_columns(prepare.filter_types(tables.txn_cases(spark, data_dir)))
    return kept.select(F.col("row_seq").alias("id"), *config.FEATURES, config.LABEL)


def fitted_cases(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """The rows spread for training and checkpointed, since every boosting round of every fit reads them."""
    ensure_checkpoint_dir(spark)
    return rows.repartition(training.training_partitions(rows.count())).checkpoint()


def outcome(model: PipelineModel | None, train: DataFrame, test: DataFrame) -> Row:
    """Rows, frauds, precision, recall and F1 on ``test``; without a model, the only label of ``train`` is predicted."""
    if model is None:
        scored = test.withColumn("probability", F.lit(float(train.first()[config.LABEL])))
    else:
        scored = mdl.fraud_probability(model, test)
    counts = scored.agg(F.count("*").alias("test_rows"), F.count_if(F.col(config.LABEL) == 1).alias("test_frauds"),
                        *M.confusion_aggs(M.predicted(F.col("probability")), F.col(config.LABEL)))
    return counts.select("test_rows", "test_frauds", M.precision().alias("precision"), M.recall().alias("recall"),
                         M.f1().alias("f1")).first()


def tuning_audit(spark: SparkSession, data_dir: str, *, fraction: float = SEARCHED_FRACTION, grid=config.GRID,
                 n_rounds: int = config.N_ROUNDS) -> DataFrame:
    """Search the grid on a sample of the cases, then recompute every fold's metrics from the records it wrote."""
    sample, _ = training.tuning_set(case_rows(spark, data_dir), fraction, ["id"])
    run_id = new_id("run")
    out = training.run_scores_path(spark, data_dir, run_id)
    training.search(sample, n_rounds, grid, run_id=run_id, out_path=out)
    return ev.fold_metrics(training.read_scores(spark, out)).select("run_id", "candidate", "fold", "max_depth", "pos_weight", "rows", "frauds",
                                            "precision", "recall", "f1")


def time_backtest(spark: SparkSession, data_dir: str, *, n_rounds: int = config.N_ROUNDS) -> DataFrame:
    """For each week with earlier cases: fit on all earlier weeks, score the week."""
    week = F.floor((F.col("step") - 1) / HOURS_PER_WEEK).cast("int")
    rows = fitted_cases(spark, case_rows(spark, data_dir).withColumn("week", week))
    weeks = [r.week for r in rows.groupBy("week").count().orderBy("week").collect()]

    def backtest(of: int) -> tuple:
        earlier, now = rows.where(F.col("week") < of), rows.where(F.col("week") == of)
        n, frauds = earlier.agg(F.count("*"), F.count_if(F.col(config.LABEL) == 1)).first()
        model = None
        if 0 < frauds < n:
            # A week may hold a type that no earlier one did; it gets a code of its own.
            model = mdl.build_pipeline(TRIAL_DEPTH, TRIAL_WEIGHT, n_rounds, unseen_types="keep")[0].fit(earlier)
        return of, n, frauds, *outcome(model, earlier, now)

    with ThreadPool(min(training.search_parallelism(spark), max(1, len(weeks)))) as pool:
        results = pool.map(backtest, weeks[1:])
    return spark.createDataFrame(results, "week int, train_rows long, train_frauds long, test_rows long, "
                                          "test_frauds long, precision double, recall double, f1 double")


def feature_set_trial(spark: SparkSession, data_dir: str, *, n_rounds: int = config.N_ROUNDS) -> DataFrame:
    """Fit with and without the balance features on the same rows and compare both on one holdout.

    The balance features are chosen only if their F1 is strictly higher.
    """
    rows = fitted_cases(spark, sampling.stratified_holdout(case_rows(spark, data_dir)))
    train, test = rows.where(~F.col("holdout")), rows.where("holdout")
    n = train.count()

    def trial(balance: bool) -> tuple:
        pipeline, _, _ = mdl.build_pipeline(TRIAL_DEPTH, TRIAL_WEIGHT, n_rounds, balance_features=balance,
                                            unseen_types="keep")
        model = pipeline.fit(train)
        return "balance" if balance else "base", len(mdl.feature_names(model)), n, *outcome(model, train, test)

    with ThreadPool(2) as pool:
        base, balance = pool.map(trial, [False, True])
    better = balance[-1] > base[-1]
    return spark.createDataFrame([(*base, not better), (*balance, better)],
                                 "feature_set string, n_features int, train_rows long, test_rows long, "
                                 "test_frauds long, precision double, recall double, f1 double, chosen boolean")


@dataclass(frozen=True)
class Experiment:
    """A named training run: its settings, and the share of the rows outside the holdout that it learns from."""

    name: str
    settings: training.TrainingSettings = field(default_factory=training.TrainingSettings)
    train_share: float = 1


EXPERIMENTS = (
    Experiment("full"),
    Experiment("quarter", train_share=0.25),
    Experiment("two_inputs", training.TrainingSettings(features=("amount", "oldBalanceOrig"), grid=((3, 1.0),))),
)


def training_experiments(spark: SparkSession, data_dir: str, experiments: Sequence[Experiment] = EXPERIMENTS, *,
                         test_share: float = config.TEST_FRACTION) -> DataFrame:
    """Train under several settings and compare all models on one holdout of the cases.

    Every model is saved with its settings, and its metrics are appended to the run log under its name.
    Unknown features fail when the settings are made, before anything is trained.  The experiments run side by side,
    since a single fit leaves cores idle between the levels of its trees.
    """
    rows = fitted_cases(spark, sampling.stratified_holdout(case_rows(spark, data_dir), test_share))
    others, test = rows.where(~F.col("holdout")), rows.where("holdout")

    def run(experiment: Experiment) -> tuple[str, tuple]:
        settings, train = experiment.settings, others
        if experiment.train_share != 1:
            train = sampling.stratified_sample(others, experiment.train_share, salt="experiment")
        run_id = new_id("run")
        model, report, sample_rows = training.tune_and_fit(train, ["id"], settings, run_id=run_id,
                                                           out_path=training.run_scores_path(spark, data_dir, run_id),
                                                           pool=fits)
        training.save_model(model, spark, data_dir, new_id(f"mdl-{experiment.name}"), settings)
        found, chosen = outcome(model, train, test), next(r for r in report if r[5])
        return run_id, (experiment.name, len(settings.features), len(settings.grid), train.count(), sample_rows, found.test_rows,
                        found.test_frauds, chosen[1], chosen[2], found.precision, found.recall, found.f1)

    results = []
    with ThreadPool(training.search_parallelism(spark)) as fits, ThreadPool(max(1, len(experiments))) as runs:
        # Only this thread appends to the run log: appends to one table at the same time would undo each other.
        for run_id, result in runs.imap(run, experiments):
            metrics = zip((config.METRIC_PRECISION, config.METRIC_RECALL, config.METRIC_F1), result[-3:])
            training.append_run_log(spark, data_dir, [(run_id, result[0], metric, float(value), config.STATUS_TRIAL)
                                                      for metric, value in metrics])
            results.append(result)
    return spark.createDataFrame(results,
                                 "experiment string, n_features int, grid_points int, train_rows long, sample_rows long, "
                                 "test_rows long, test_frauds long, max_depth int, pos_weight double, precision double, "
                                 "recall double, f1 double")
