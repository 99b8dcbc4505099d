"""Training jobs: tune, fit, save, register and evaluate the fraud classifier,
score tables with the current model, and the periodic retrain cycle.

Models are saved once to their own new folder and never changed; the
registry (an append-only table) says which one is current.  Scoring jobs
resolve the current model from the registry before they start.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscore import config
from txscore.functions import metrics as M
from txscore.operators import evaluation as ev
from txscore.operators import model as mdl
from txscore.operators import prepare, sampling
from txscore.plans import preparation
from txscore.sources import tables
from txscore.sources.state import ensure_checkpoint_dir, new_id, read_or_none, state_root, workspace, written

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = T.StructType([
    T.StructField("run_seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("promoted", T.BooleanType()),
    T.StructField("registered_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_role", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

GRID_REPORT_SCHEMA = T.StructType([
    T.StructField("candidate", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("pos_weight", T.DoubleType()),
    T.StructField("mean_f1", T.DoubleType()),
    T.StructField("rank_f1", T.IntegerType()),
    T.StructField("chosen", T.BooleanType()),
])

TUNING_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), *GRID_REPORT_SCHEMA.fields,
                              T.StructField("tuned_at", T.TimestampType())])

# Training rows per partition of a fit and of the checkpointed tuning sample.
ROWS_PER_TRAINING_PARTITION = 100_000
# Fits of the search run concurrently, each as its own Spark jobs; every fit caches its
# training folds, so a session may lower this with spark.txscore.searchParallelism.
SEARCH_PARALLELISM = 12
SEARCH_PARALLELISM_CONF = "spark.txscore.searchParallelism"

_loaded: dict[str, PipelineModel] = {}

SETTINGS_SCHEMA = "features array<string>, grid array<struct<max_depth: int, pos_weight: double>>, sample_share double, rounds int"


@dataclass(frozen=True)
class TrainingSettings:
    """What a training run may vary: the model's inputs, the grid of (max_depth, pos_weight) to search, the share of
    the training rows to search it on, and the boosting rounds.  An unknown input fails at once."""

    features: Sequence[str] = config.FEATURES
    grid: Sequence[tuple[int, float]] = config.GRID
    sample_share: float = config.TUNE_FRACTION_INITIAL
    n_rounds: int = config.N_ROUNDS

    def __post_init__(self) -> None:
        mdl.vector_inputs(self.features)
        if not self.grid:
            raise ValueError("the grid is empty")

    def as_row(self) -> tuple:
        return list(self.features), [(int(d), float(w)) for d, w in self.grid], float(self.sample_share), self.n_rounds


def models_root(spark: SparkSession, data_dir: str) -> str:
    return f"{workspace(spark, data_dir)}/models"


# ---------------------------------------------------------------- registry and model store

def read_registry(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_or_none(spark, f"{models_root(spark, data_dir)}/registry", REGISTRY_SCHEMA)


def current_model_entry(spark: SparkSession, data_dir: str) -> tuple[str, str] | None:
    """(model_id, path) of the current model: the last promoted registry row."""
    reg = read_registry(spark, data_dir)
    if reg is None:
        return None
    last = reg.where(F.col("promoted")).agg(F.max_by(F.struct("model_id", "path"), "run_seq").alias("m")).first()
    return None if last is None or last["m"] is None else (last["m"]["model_id"], last["m"]["path"])


def register(spark: SparkSession, data_dir: str, run_id: str, model_id: str, path: str | None,
             promoted: bool) -> None:
    """Append one registry row; a run already registered is not registered twice."""
    reg_path = f"{models_root(spark, data_dir)}/registry"
    reg = read_or_none(spark, reg_path, REGISTRY_SCHEMA)
    seq = 1
    if reg is not None:
        if reg.where(F.col("run_id") == run_id).limit(1).count():
            return
        top = reg.agg(F.max("run_seq")).first()[0]
        seq = 1 if top is None else int(top) + 1
    row = spark.createDataFrame([(seq, run_id, model_id, path, promoted, dt.datetime.now(dt.timezone.utc))],
                                REGISTRY_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(reg_path)


def save_model(model: PipelineModel, spark: SparkSession, data_dir: str, model_id: str,
               settings: TrainingSettings | None = None) -> str:
    """Save a fitted model to its own new, immutable folder, with the settings of its training beside it."""
    path = f"{models_root(spark, data_dir)}/{model_id}"
    model.write().save(path)
    if settings is not None:
        spark.createDataFrame([settings.as_row()], SETTINGS_SCHEMA).coalesce(1).write.parquet(f"{path}/settings")
    return path


def model_settings(spark: SparkSession, path: str) -> TrainingSettings:
    """The settings that a saved model was trained with."""
    row = spark.read.parquet(f"{path}/settings").first()
    return TrainingSettings(tuple(row.features), tuple((p.max_depth, p.pos_weight) for p in row.grid), row.sample_share,
                            row.rounds)


def load_model(path: str) -> PipelineModel:
    """Load a saved model once per process; saved models never change."""
    if path not in _loaded:
        _loaded[path] = PipelineModel.load(path)
    return _loaded[path]


def current_model(spark: SparkSession, data_dir: str, train_if_missing: bool = True) -> tuple[str, PipelineModel]:
    """The current model of this dataset, training the first one when none is registered yet."""
    entry = current_model_entry(spark, data_dir)
    if entry is None:
        if not train_if_missing:
            raise LookupError("no current model is registered")
        initial_training(spark, data_dir)
        entry = current_model_entry(spark, data_dir)
    model_id, path = entry
    return model_id, load_model(path)


def append_run_log(spark: SparkSession, data_dir: str, rows: list[tuple]) -> DataFrame:
    path = f"{models_root(spark, data_dir)}/run_log"
    df = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(path)
    return df


# ---------------------------------------------------------------- tuning and fitting

def training_partitions(n_rows: int) -> int:
    return max(1, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION))


def search_parallelism(spark: SparkSession) -> int:
    """How many fits may run at the same time."""
    return max(1, int(spark.conf.get(SEARCH_PARALLELISM_CONF, str(SEARCH_PARALLELISM))))


def tuning_set(train: DataFrame, fraction: float, key_cols: list[str]) -> tuple[DataFrame, dict[int, int]]:
    """The stratified tuning sample with its stratified folds, checkpointed for the many fits.

    ``train`` needs two rows of each class.  The sample or a fold may still hold no fraud; candidates
    then score F1 0 there.
    """
    counts = sampling.class_counts(train)
    quotas, sample = counts, train
    if fraction != 1:
        quotas = sampling.sample_quotas(counts, fraction)
        # The folds read the sample several times, and choosing it reads all of the training rows as often.
        sample = written(sampling.stratified_sample(train, fraction, key_cols, counts=counts), "tuning-sample")
    folded = sampling.stratified_folds(sample, key_cols, counts=quotas)
    ensure_checkpoint_dir(train.sparkSession)
    n = sum(quotas.values())
    folded = folded.repartition(training_partitions(n)).checkpoint(eager=True)
    return folded, quotas


def scores_path(spark: SparkSession, data_dir: str) -> str:
    """Where runs write their tuning and holdout probabilities, in the model_scores layout."""
    return f"{models_root(spark, data_dir)}/scores"


def run_scores_path(spark: SparkSession, data_dir: str, run_id: str) -> str:
    """The folder of one run's scores, so that a run reads only its own."""
    return f"{scores_path(spark, data_dir)}/{run_id}"


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """All scores below a folder: those of one run, or of every run."""
    return (spark.read.schema(tables.MODEL_SCORES_SCHEMA).option("recursiveFileLookup", "true")
            .parquet(path))


def score_rows(model: PipelineModel, rows: DataFrame, run_id: str, role: str, *, model_id: str | None = None,
               candidate: int | None = None, max_depth: int | None = None, pos_weight: float | None = None,
               fold: int | None = None, key_col: str = "id") -> DataFrame:
    """A model's probabilities for ``rows`` in the model_scores layout.

    score_id hashes the run, role, model, candidate, fold and row key, so a
    rewritten score keeps its id and copies are recognisable.
    """
    scored = mdl.fraud_probability(model, rows)
    score_id = F.xxhash64(F.lit(run_id), F.lit(role), F.lit(model_id or ""), F.lit(-1 if candidate is None else candidate),
                          F.lit(-1 if fold is None else fold), F.col(key_col).cast("string"))
    return scored.select(
        score_id.alias("score_id"), F.lit(run_id).alias("run_id"), F.lit(model_id).cast("string").alias("model_id"),
        F.lit(role).alias("role"), F.lit(candidate).cast("int").alias("candidate"),
        F.lit(max_depth).cast("int").alias("max_depth"), F.lit(pos_weight).cast("double").alias("pos_weight"),
        F.lit(fold).cast("int").alias("fold"), F.col("id").cast("long").alias("txn_id"),
        F.col(config.LABEL).cast("int").alias(config.LABEL), F.col("probability"),
        F.current_timestamp().alias("scored_at"))


def search(sample: DataFrame, n_rounds: int = config.N_ROUNDS, grid=config.GRID, *, run_id: str | None = None,
           out_path: str | None = None, key_col: str = "id", features: Sequence[str] = config.FEATURES,
           pool: ThreadPool | None = None) -> list[float]:
    """Mean positive-class F1 of every grid point over the folds of ``sample``.

    Every (fold, grid point) pair is fitted on the other folds and scores its
    own fold; the fits run concurrently, in ``pool`` if several searches share
    one.  Each writes its probabilities in the model_scores layout under ``out_path``, a folder of this run, and the means come from the same
    fold-metric and grid-summary operators that report on stored scores.
    """
    run_id = run_id or new_id("run")
    spark = sample.sparkSession
    if out_path is None:
        out_path = f"{state_root(spark)}/search/{run_id}"
    n_folds = config.N_FOLDS
    tasks = [(f, c) for f in range(n_folds) for c in range(len(grid))]

    def fit_one(task: tuple[int, int]) -> None:
        f, c = task
        depth, weight = grid[c]
        pipeline, _, _ = mdl.build_pipeline(max_depth=int(depth), pos_weight=float(weight), n_rounds=n_rounds,
                                              features=features)
        model = pipeline.fit(sample.where(F.col("fold") != f))
        rows = score_rows(model, sample.where(F.col("fold") == f), run_id, "candidate", candidate=c,
                          max_depth=int(depth), pos_weight=float(weight), fold=f, key_col=key_col)
        rows.write.mode("errorifexists").parquet(f"{out_path}/fold{f}-candidate{c}")

    with nullcontext(pool) if pool else ThreadPool(min(search_parallelism(spark), len(tasks))) as fits:
        fits.map(fit_one, tasks, chunksize=1)
    scores = read_scores(spark, out_path)
    summary = {r.candidate: r.mean_f1 for r in ev.grid_summary(ev.cv_fold_metrics(scores)).collect()}
    return [float(summary.get(c, 0.0)) for c in range(len(grid))]


def grid_report(mean_f1: list[float], grid=config.GRID) -> list[tuple]:
    """(candidate, max_depth, pos_weight, mean_f1, rank_f1, chosen) per grid point."""
    best = max(range(len(mean_f1)), key=lambda i: (mean_f1[i], -i))
    out = []
    for i, ((d, w), m) in enumerate(zip(grid, mean_f1)):
        rank = 1 + sum(1 for x in mean_f1 if x > m)
        out.append((i, int(d), float(w), m, rank, i == best))
    return out


def fit_final(train: DataFrame, max_depth: int, pos_weight: float, n_rounds: int = config.N_ROUNDS,
              n_rows: int | None = None, features: Sequence[str] = config.FEATURES) -> PipelineModel:
    """Refit the chosen grid point on every training row.

    The input is spread over partitions of about a hundred thousand rows each: enough
    tasks at scale, and no per-task overhead on every boosting round when small.
    """
    pipeline, _, _ = mdl.build_pipeline(max_depth=max_depth, pos_weight=pos_weight, n_rounds=n_rounds, features=features)
    n_rows = train.count() if n_rows is None else n_rows
    return pipeline.fit(train.repartition(training_partitions(n_rows)))


def holdout_metrics(model: PipelineModel, holdout: DataFrame) -> dict[str, float]:
    """Positive-class precision, recall and F1 at probability > 0.5 on a labelled holdout."""
    scored = mdl.fraud_probability(model, holdout)
    pred = M.predicted(F.col("probability"))
    c = scored.agg(*M.confusion_aggs(pred, F.col(config.LABEL))).first()

    def ratio(a, b):
        return 0.0 if b == 0 else a / b

    return {
        config.METRIC_F1: ratio(2 * c.tp, 2 * c.tp + c.fp + c.fn),
        config.METRIC_PRECISION: ratio(c.tp, c.tp + c.fp),
        config.METRIC_RECALL: ratio(c.tp, c.tp + c.fn),
    }


def tune_and_fit(train: DataFrame, key_cols: list[str], settings: TrainingSettings, *, run_id: str,
                 out_path: str, pool: ThreadPool | None = None) -> tuple[PipelineModel, list[tuple], int]:
    """Search the grid on a stratified sample, then refit the winner on all of ``train``.

    Runs that go on at the same time share a ``pool``, which bounds their fits.  Returns the model, the grid's
    report and the number of rows it was searched on.
    """
    sample, quotas = tuning_set(train, settings.sample_share, key_cols)
    means = search(sample, settings.n_rounds, settings.grid, run_id=run_id, out_path=out_path, key_col=key_cols[0],
                   features=settings.features, pool=pool)
    report = grid_report(means, settings.grid)
    chosen = next(r for r in report if r[5])
    log.info("grid means %s; chosen depth %s, weight %s", means, chosen[1], chosen[2])
    refit = partial(fit_final, train, chosen[1], chosen[2], settings.n_rounds, features=settings.features)
    model = pool.apply(refit) if pool else refit()
    return model, report, sum(quotas.values())


def _save_tuning(spark: SparkSession, data_dir: str, run_id: str, report: list[tuple]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run_id, *r, now) for r in report]
    spark.createDataFrame(rows, TUNING_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{models_root(spark, data_dir)}/tuning")


# ---------------------------------------------------------------- jobs

def initial_training(spark: SparkSession, data_dir: str, n_rounds: int = config.N_ROUNDS, *,
                     features: Sequence[str] = config.FEATURES, grid: Sequence[tuple[int, float]] = config.GRID,
                     sample_share: float = config.TUNE_FRACTION_INITIAL, test_share: float = config.TEST_FRACTION,
                     stream_share: float = config.STREAM_FRACTION) -> DataFrame:
    """Tune and fit the class-weighted boosted-tree classifier on the train split, make it the
    current model unconditionally, and record its holdout precision, recall and F1.

    The saved model is reloaded to score the test split, so the recorded
    values are those any later job scoring with it will see.  Tuning and
    holdout probabilities are kept in the model_scores layout.  ``features``, ``grid`` and ``sample_share`` are
    those of ``TrainingSettings``; ``test_share`` and ``stream_share`` size the holdout and the stream pool.
    """
    settings = TrainingSettings(features, grid, sample_share, n_rounds)
    train = preparation.load_split(spark, data_dir, "train", test_share, stream_share)
    test = preparation.load_split(spark, data_dir, "test", test_share, stream_share)
    run_id = new_id("run")
    out = run_scores_path(spark, data_dir, run_id)
    model, report, _ = tune_and_fit(train, ["id"], settings, run_id=run_id, out_path=out)
    _save_tuning(spark, data_dir, run_id, report)
    model_id = new_id("mdl")
    path = save_model(model, spark, data_dir, model_id, settings)
    register(spark, data_dir, run_id, model_id, path, promoted=True)
    score_rows(load_model(path), test, run_id, "current", model_id=model_id).write.parquet(
        f"{out}/holdout-{model_id}")
    held = read_scores(spark, out)
    m = ev.binary_metrics(held).first()
    scores = {config.METRIC_F1: m.f1, config.METRIC_PRECISION: m.precision, config.METRIC_RECALL: m.recall,
              config.METRIC_TRAIN_SIZE: float(train.count())}
    rows = [(run_id, "current", k, float(v), config.STATUS_REPLACED) for k, v in scores.items()]
    append_run_log(spark, data_dir, rows)
    for k, v in scores.items():
        log.info("%s: %s", k, v)
    return spark.createDataFrame([(run_id, k, float(v)) for k, v in scores.items()],
                                 "run_id string, metric string, value double")


def grid_search(spark: SparkSession, data_dir: str, n_rounds: int = config.N_ROUNDS, *,
                features: Sequence[str] = config.FEATURES, grid: Sequence[tuple[int, float]] = config.GRID,
                sample_share: float = config.TUNE_FRACTION_INITIAL) -> DataFrame:
    """3-fold search of depth and positive-row weight on a sample of the training rows, then a refit of the
    chosen grid point on all of them (saved, not registered)."""
    settings = TrainingSettings(features, grid, sample_share, n_rounds)
    train = preparation.load_split(spark, data_dir, "train")
    run_id = new_id("run")
    model, report, _ = tune_and_fit(train, ["id"], settings, run_id=run_id, out_path=run_scores_path(spark, data_dir, run_id))
    _save_tuning(spark, data_dir, run_id, report)
    save_model(model, spark, data_dir, new_id("mdl"), settings)
    return spark.createDataFrame(report, GRID_REPORT_SCHEMA)


def search_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and grid point of this dataset's own searches: mean and spread of fold F1 and the
    rank, recomputed from the fold probabilities the searches wrote (not from their summaries)."""
    scores = read_scores(spark, scores_path(spark, data_dir))
    return ev.grid_summary(ev.cv_fold_metrics(scores))


def chosen_grid_point(spark: SparkSession, data_dir: str) -> tuple[int, float]:
    """(max_depth, pos_weight) chosen by the latest search of this dataset, searching if none ran."""
    tuning = read_or_none(spark, f"{models_root(spark, data_dir)}/tuning", TUNING_SCHEMA)
    if tuning is not None:
        row = tuning.where(F.col("chosen")).orderBy(F.desc("tuned_at"), F.desc("run_id")).first()
        if row is not None:
            return int(row.max_depth), float(row.pos_weight)
    report = grid_search(spark, data_dir).where(F.col("chosen")).first()
    return int(report.max_depth), float(report.pos_weight)


def train_boosted(spark: SparkSession, data_dir: str, n_rounds: int = config.N_ROUNDS) -> DataFrame:
    """Fit the boosted trees on all training rows at the chosen depth and positive-row weight.

    Returns the fit's description: one row per input feature with its
    importance in the fitted ensemble.
    """
    depth, weight = chosen_grid_point(spark, data_dir)
    train = preparation.load_split(spark, data_dir, "train")
    model = fit_final(train, depth, weight, n_rounds)
    model_id = new_id("mdl")
    save_model(model, spark, data_dir, model_id)
    trees = model.stages[-1]
    importances = trees.featureImportances.toArray().tolist()
    names = mdl.feature_names(model)
    n = train.count()
    rows = [(model_id, depth, weight, trees.getNumTrees, n, name, float(imp))
            for name, imp in zip(names, importances)]
    return spark.createDataFrame(rows, "model_id string, max_depth int, pos_weight double, rounds int, "
                                       "train_rows long, feature string, importance double")


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row's fraud probability from the current model."""
    _, model = current_model(spark, data_dir)
    test = preparation.load_split(spark, data_dir, "test")
    return mdl.fraud_probability(model, test).select("id", "probability", config.LABEL)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current model to a new location, load it back, and score the test rows with both.

    Both scores come from one narrow pass, no join: the raw inputs ride along
    under other names through the first model (whose stages rewrite some of
    them), are restored, and the loaded copy scores them carrying the first
    probability along.
    """
    model_id, model = current_model(spark, data_dir)
    path = f"{models_root(spark, data_dir)}/copies/{new_id(model_id)}"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    test = preparation.load_split(spark, data_dir, "test")
    inputs = list(config.FEATURES)
    kept = [f"_in_{c}" for c in inputs]
    tagged = test.select("id", config.LABEL, *inputs, *[F.col(c).alias(k) for c, k in zip(inputs, kept)])
    first = mdl.fraud_probability(mdl.carrying(model, kept), tagged)
    restored = first.select("id", config.LABEL, F.col("probability").alias("probability_before"),
                            *[F.col(k).alias(c) for c, k in zip(inputs, kept)])
    after = mdl.fraud_probability(mdl.carrying(loaded, ["probability_before"]), restored)
    return after.select("id", "probability_before", F.col("probability").alias("probability_after"))


def feature_encoder(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The feature stages fitted on the train split (type encoding included), saved to a new folder."""
    encoder = mdl.build_encoder().fit(preparation.load_split(spark, data_dir, "train"))
    encoder.write().save(f"{models_root(spark, data_dir)}/encoders/{new_id('enc')}")
    return encoder


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared row's ordered feature vector; a missing input is NaN."""
    encoder = feature_encoder(spark, data_dir)
    rows = preparation.prepared_rows(spark, data_dir)
    out = encoder.transform(rows)
    return out.select("id", vector_to_array(F.col("features")).alias("features"), config.LABEL)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line's type code from the mapping fitted on kept rows; unseen or null gives null."""
    raw = tables.txn_log(spark, data_dir)
    indexer = StringIndexer(inputCol="type", outputCol="_code", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(prepare.filter_types(raw))
    indexer.write().save(f"{models_root(spark, data_dir)}/type_encodings/{new_id('enc')}")
    n_seen = len(indexer.labelsArray[0])
    coded = indexer.transform(raw.select("row_seq", "type"))
    code = F.when(F.col("_code") < n_seen, F.col("_code").cast("int"))
    return coded.select("row_seq", "type", code.alias("type_index"))


def retrain_cycle(spark: SparkSession, data_dir: str, n_rounds: int = config.N_ROUNDS, *,
                  features: Sequence[str] = config.FEATURES, grid: Sequence[tuple[int, float]] = config.GRID,
                  sample_share: float = config.TUNE_FRACTION_RETRAIN, test_share: float = config.TEST_FRACTION,
                  stream_share: float = config.STREAM_FRACTION) -> DataFrame:
    """Retune and retrain from scratch on the train split plus every landed row, compare with the
    current model on the test split, promote only on a strict F1 gain, and mark the pending
    messages consumed.

    The cycle runs only when messages past the model-update group's committed
    position (the input commits plus the commits earlier cycles appended)
    carry rows; otherwise nothing is written, so a replayed cycle is a no-op.
    Both models score the same test rows into the model_scores layout and the
    promotion is decided from those scores.  A losing challenger is registered
    as not promoted and its model is not saved.  Returns the cycle's run-log rows.  The settings are those of
    ``initial_training``, and its holdout is used if the shares are the same.
    """
    from txscore.operators import messages as msg
    from txscore.operators import offsets
    from txscore.plans import ingest

    settings = TrainingSettings(features, grid, sample_share, n_rounds)
    topic = ingest._topic(spark, data_dir)
    history = ingest.commit_history(spark, data_dir)
    pending = offsets.unread_messages(topic, history)
    if msg.decode_rows(pending).limit(1).count() == 0:
        log.info("no pending rows: retrain skipped")
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    current_id, current = current_model(spark, data_dir)
    train = preparation.load_split(spark, data_dir, "train", test_share, stream_share)
    test = preparation.load_split(spark, data_dir, "test", test_share, stream_share)
    # Sampling, folds and fits all read these rows; decoding the messages is the expensive part, so it runs once.
    union = written(prepare.union_training(train, ingest.landed_rows(spark, data_dir)), "retraining-rows")
    run_id = new_id("run")
    out = run_scores_path(spark, data_dir, run_id)
    challenger, report, _ = tune_and_fit(union, ["row_key"], settings, run_id=run_id, out_path=out)
    _save_tuning(spark, data_dir, run_id, report)
    challenger_id = new_id("mdl")
    score_rows(current, test, run_id, "current", model_id=current_id).write.parquet(
        f"{out}/holdout-{current_id}")
    score_rows(challenger, test, run_id, "challenger", model_id=challenger_id).write.parquet(
        f"{out}/holdout-{challenger_id}")
    held = read_scores(spark, out)
    decision = ev.champion_challenger(held).first()
    promoted = bool(decision.promoted)
    path = save_model(challenger, spark, data_dir, challenger_id, settings) if promoted else None
    register(spark, data_dir, run_id, challenger_id, path, promoted)
    status = config.STATUS_REPLACED if promoted else config.STATUS_KEPT
    rows = []
    for m in ev.binary_metrics(held).collect():
        rows += [(run_id, m.role, config.METRIC_F1, float(m.f1), status),
                 (run_id, m.role, config.METRIC_PRECISION, float(m.precision), status),
                 (run_id, m.role, config.METRIC_RECALL, float(m.recall), status)]
    rows += [(run_id, "challenger", config.METRIC_BASE_ROWS, float(train.count()), status),
             (run_id, "challenger", config.METRIC_NEW_ROWS, float(union.where("origin = 'landed'").count()), status)]
    logged = append_run_log(spark, data_dir, rows)
    ingest.append_commits(spark, ingest.commit_log_path(spark, data_dir), offsets.new_commits(topic, history),
                          history)
    log.info("retrain %s: current %s F1 %.4f, challenger F1 %.4f, promoted %s", run_id, current_id,
             decision.f1_current, decision.f1_challenger, promoted)
    return logged


# ---------------------------------------------------------------- expected results as DuckDB SQL

_TYPE_CODES = """
  SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT type FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT'))"""

LABEL_ENCODE_SQL = f"""
WITH m AS ({_TYPE_CODES})
SELECT t.row_seq, t.type, m.code AS type_index FROM txn_log t LEFT JOIN m ON t.type = m.type
"""

FEATURE_VECTORS_SQL = f"""
WITH m AS ({_TYPE_CODES}),
p AS (
  SELECT CAST(rank() OVER (ORDER BY row_seq) - 1 AS BIGINT) AS id, step, type, amount,
         oldbalanceOrg AS o1, newbalanceOrig AS n1, oldbalanceDest AS o2, newbalanceDest AS n2, isFraud
  FROM txn_log WHERE type IN ('TRANSFER', 'CASH_OUT')
)
SELECT p.id,
       [coalesce(CAST(p.step AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(m.code AS DOUBLE), 'NaN'::DOUBLE),
        coalesce(p.amount, 'NaN'::DOUBLE), coalesce(p.o1, 'NaN'::DOUBLE), coalesce(p.n1, 'NaN'::DOUBLE),
        coalesce(p.o2, 'NaN'::DOUBLE), coalesce(p.n2, 'NaN'::DOUBLE)] AS features,
       p.isFraud
FROM p LEFT JOIN m ON p.type = m.type
"""
