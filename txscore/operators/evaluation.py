"""Evaluation of stored model scores: thresholds, confusion metrics, ranking
quality, calibration, tuning-grid summaries and promotion decisions.

Inputs follow the ``model_scores`` layout: one row per scored transaction
with run_id, model_id, role ('current', 'challenger' or 'candidate'),
candidate, fold, isFraud and probability.  Replayed writes repeat rows whole,
so every operator first keeps one row per score_id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import metrics as M
from txscore.functions.formatting import percent_text, response_json
from txscore.operators.joins import join_null_safe
from txscore.operators.ranking import cumulative_below

MODEL_KEYS = ["run_id", "role", "model_id"]
HOLDOUT_ROLES = ("current", "challenger")
# Equal-width probability buckets for the running sums behind AUC and AP.
PROBABILITY_BUCKETS = 1024
# Slices of probability that are calibrated in parallel.
CALIBRATED_SLICES = 1 << 16


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per score_id: replayed writes are whole-row copies."""
    return scores.dropDuplicates(["score_id"])


def holdout_scores(scores: DataFrame) -> DataFrame:
    """Rows of the holdout roles, once each; copies agree on the role, so it is filtered first, in the scan."""
    return distinct_scores(scores.where(F.col("role").isin(*HOLDOUT_ROLES)))


def threshold_predictions(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """score_id, probability and the 0/1 prediction (probability > threshold, null gives 0)."""
    s = distinct_scores(scores)
    return s.select("score_id", "probability", M.predicted(F.col("probability"), threshold).alias("prediction"))


def confusion(scores: DataFrame, keys: list[str], threshold: float = config.THRESHOLD) -> DataFrame:
    """tp, fp, fn, tn per key at the threshold, plus the row count."""
    pred = M.predicted(F.col("probability"), threshold)
    return scores.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *M.confusion_aggs(pred, F.col("isFraud")))


def binary_metrics(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """Positive-class precision, recall and F1 with confusion counts per holdout-scored model."""
    c = confusion(holdout_scores(scores), MODEL_KEYS, threshold)
    return c.select(*MODEL_KEYS, "tp", "fp", "fn", "tn", M.precision().alias("precision"),
                    M.recall().alias("recall"), M.f1().alias("f1"))


def fold_metrics(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """Rows, frauds, precision, recall and F1 of every tuning candidate on every validation fold."""
    cand = distinct_scores(scores.where(F.col("role") == "candidate"))
    pred = M.predicted(F.col("probability"), threshold)
    c = cand.groupBy("run_id", "candidate", "fold").agg(
        F.max("max_depth").alias("max_depth"), F.max("pos_weight").alias("pos_weight"),
        F.count(F.lit(1)).alias("rows"), *M.confusion_aggs(pred, F.col("isFraud")))
    return c.select("run_id", "candidate", "fold", "max_depth", "pos_weight", "rows",
                    (F.col("tp") + F.col("fn")).alias("frauds"),
                    M.precision().alias("precision"), M.recall().alias("recall"), M.f1().alias("f1"))


def cv_fold_metrics(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """Precision, recall and F1 of every tuning candidate on every validation fold."""
    return fold_metrics(scores, threshold).drop("frauds")


def grid_summary(fold_metrics: DataFrame) -> DataFrame:
    """Per run and candidate: mean and population spread of fold F1, and its rank (ties share)."""
    per = fold_metrics.groupBy("run_id", "candidate").agg(
        F.max("max_depth").alias("max_depth"), F.max("pos_weight").alias("pos_weight"),
        F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1"))
    rank = F.rank().over(Window.partitionBy("run_id").orderBy(F.desc("mean_f1")))
    return per.withColumn("rank_f1", rank.cast("int"))


def best_candidate(fold_metrics: DataFrame) -> DataFrame:
    """Per run, the candidate with the highest mean fold F1; the lowest candidate wins a tie."""
    per = grid_summary(fold_metrics)
    first = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("mean_f1"), F.asc("candidate")))
    return (per.withColumn("_pick", first).where(F.col("_pick") == 1)
            .select("run_id", "candidate", "max_depth", "pos_weight", "mean_f1"))


def champion_challenger(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """Per run and (current, challenger) pair: both F1 values and whether the challenger wins.

    The challenger is promoted only when its F1 exceeds the current model's;
    a tie keeps the current model.  Runs lacking either role give no row.
    Holdout rows without a model id belong to no model that could be kept or
    promoted, so they take no part in decisions.
    """
    m = binary_metrics(scores, threshold).where(F.col("model_id").isNotNull())
    cur = m.where(F.col("role") == "current").select("run_id", F.col("model_id").alias("current_model"),
                                                      F.col("f1").alias("f1_current"))
    ch = m.where(F.col("role") == "challenger").select("run_id", F.col("model_id").alias("challenger_model"),
                                                        F.col("f1").alias("f1_challenger"))
    pairs = cur.join(ch, "run_id")
    promoted = (F.col("f1_challenger") - F.col("f1_current")) > 0
    return pairs.select("run_id", "current_model", "challenger_model", "f1_current", "f1_challenger",
                        promoted.alias("promoted"),
                        F.when(promoted, F.col("challenger_model")).otherwise(F.col("current_model"))
                        .alias("model_after"))


def run_records(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """Long-format run log rows: per run, role and metric, the holdout value and the run's status."""
    m = binary_metrics(scores, threshold)
    decisions = champion_challenger(scores, threshold)
    status = F.when(F.col("promoted"), F.lit(config.STATUS_REPLACED)).otherwise(F.lit(config.STATUS_KEPT))
    per_role = (m.join(decisions.select("run_id", "current_model", "challenger_model", "promoted"), "run_id")
                .where(((F.col("role") == "current") & (F.col("model_id") == F.col("current_model")))
                       | ((F.col("role") == "challenger") & (F.col("model_id") == F.col("challenger_model")))))
    metrics = F.array(
        F.struct(F.lit(config.METRIC_F1).alias("metric"), F.col("f1").alias("value")),
        F.struct(F.lit(config.METRIC_PRECISION).alias("metric"), F.col("precision").alias("value")),
        F.struct(F.lit(config.METRIC_RECALL).alias("metric"), F.col("recall").alias("value")))
    return (per_role.select("run_id", F.col("role").alias("model_role"), status.alias("status"),
                            F.explode(metrics).alias("_m"))
            .select("run_id", "model_role", "_m.metric", "_m.value", "status"))


def run_order(scores: DataFrame) -> DataFrame:
    """run_id and its first scored_at, the order runs happened in."""
    return scores.groupBy("run_id").agg(F.min("scored_at").alias("first_scored_at"))


def registry_rows(scores: DataFrame, threshold: float = config.THRESHOLD) -> DataFrame:
    """One registry row per decided run, numbered by first scored_at (ties by run_id)."""
    decisions = champion_challenger(scores, threshold)
    ordered = decisions.join(run_order(distinct_scores(scores)), "run_id")
    seq = F.dense_rank().over(Window.orderBy("first_scored_at", "run_id"))
    return ordered.select(seq.cast("long").alias("run_seq"), "run_id", "current_model", "challenger_model",
                          "promoted", F.col("model_after").alias("current_after"))


def current_from_registry(registry: DataFrame) -> DataFrame:
    """The current model after every recorded run: current_after of the last run; no run, no row."""
    last = registry.agg(F.max_by(F.struct("current_after", "run_id"), "run_seq").alias("_last"))
    return last.where(F.col("_last").isNotNull()).select(F.col("_last.current_after").alias("model_id"),
                                                         F.col("_last.run_id").alias("resolved_from"))


def _score_counts(scores: DataFrame) -> DataFrame:
    """Per model and distinct probability: positives, negatives and rows."""
    h = holdout_scores(scores).where(F.col("probability").isNotNull())
    return h.groupBy(*MODEL_KEYS, "probability").agg(
        F.count_if(F.col("isFraud") == 1).alias("pos"),
        F.count_if(F.col("isFraud") == 0).alias("neg"),
        F.count(F.lit(1)).alias("all"))


def _probability_bucket() -> F.Column:
    """Bucket of a probability by its log-odds, clipped to [-20, 20]: monotone in the
    probability, and it spreads the crowd of scores near 0 (or 1) over many buckets."""
    b = PROBABILITY_BUCKETS
    p = F.col("probability")
    logit = F.log(F.try_divide(p, F.lit(1.0) - p))
    z = F.coalesce(logit, F.when(p >= 0.5, F.lit(20.0)).otherwise(F.lit(-20.0)))
    z = F.least(F.greatest(z, F.lit(-20.0)), F.lit(20.0))
    return F.floor((z + 20.0) / 40.0 * (b - 1)).cast("int")


def holdout_auc(scores: DataFrame) -> DataFrame:
    """Area under the ROC curve per holdout-scored model, ties counting one half.

    Computed from the rank-sum identity: each distinct probability contributes
    its positives times the negatives strictly below it plus half those equal,
    so no (positive, negative) pair is ever formed.
    """
    counts = _score_counts(scores)
    cum = cumulative_below(counts, "probability", ["neg"], _probability_bucket(), partition_by=MODEL_KEYS)
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)
    agg = cum.groupBy(*MODEL_KEYS).agg(F.sum("pos").cast("long").alias("positives"),
                                       F.sum("neg").cast("long").alias("negatives"),
                                       F.sum(wins).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*MODEL_KEYS, "positives", "negatives", auc.alias("auc"))


def average_precision(scores: DataFrame) -> DataFrame:
    """Average precision per holdout-scored model: sum over distinct thresholds t, high to low,
    of the recall gained at t times the precision of predicting fraud at probability >= t."""
    counts = _score_counts(scores)
    cum = cumulative_below(counts, "probability", ["pos", "all"], _probability_bucket(), partition_by=MODEL_KEYS)
    totals = counts.groupBy(*MODEL_KEYS).agg(F.sum("pos").alias("_P"), F.sum("all").alias("_N"))
    j = join_null_safe(cum, totals, MODEL_KEYS)
    tp = F.col("_P") - F.col("pos_below")
    predicted_pos = F.col("_N") - F.col("all_below")
    term = F.when(F.col("pos") > 0, (F.col("pos") / F.col("_P")) * (tp / predicted_pos)).otherwise(F.lit(0.0))
    agg = j.groupBy(*MODEL_KEYS).agg(F.max("_P").cast("long").alias("positives"), F.sum(term).alias("_ap"))
    return agg.select(*MODEL_KEYS, "positives",
                      F.when(F.col("positives") > 0, F.col("_ap")).alias("ap"))


def best_threshold(scores: DataFrame, fixed: float = config.THRESHOLD) -> DataFrame:
    """Per holdout-scored model, the threshold with the highest F1, its metrics there, and F1 at ``fixed``.

    Every distinct probability and ``fixed`` are tried; the highest threshold wins a tie.  Rows without a
    probability are never predicted fraud but count as missed if they are.
    """
    counts = holdout_scores(scores).groupBy(*MODEL_KEYS, "probability").agg(
        F.count_if(F.col("isFraud") == 1).alias("pos"), F.count("*").alias("all"))
    frauds = counts.groupBy(*MODEL_KEYS).agg(F.sum("pos").alias("frauds"), F.sum(
        F.when(F.col("probability").isNotNull(), F.col("pos")).otherwise(0)).alias("_p"), F.sum(
        F.when(F.col("probability").isNotNull(), F.col("all")).otherwise(0)).alias("_n"))
    tried = counts.where("probability IS NOT NULL").unionByName(
        frauds.select(*MODEL_KEYS, F.lit(fixed).alias("probability"), F.lit(0).cast("long").alias("pos"),
                      F.lit(0).cast("long").alias("all"))).groupBy(*MODEL_KEYS, "probability").agg(
        F.sum("pos").alias("pos"), F.sum("all").alias("all"))
    below = cumulative_below(tried, "probability", ["pos", "all"], _probability_bucket(), partition_by=MODEL_KEYS)
    at = (join_null_safe(below, frauds, MODEL_KEYS)
          .withColumn("tp", F.col("_p") - F.col("pos_below") - F.col("pos"))
          .withColumn("fp", F.col("_n") - F.col("all_below") - F.col("all") - F.col("tp"))
          .withColumn("fn", F.col("frauds") - F.col("tp")))
    best = F.max(F.struct(M.f1().alias("f1"), F.col("probability").alias("threshold"), M.precision().alias("precision"),
                          M.recall().alias("recall")))
    return at.groupBy(*MODEL_KEYS).agg(
        best.alias("best"), F.max(F.when(F.col("probability") == fixed, M.f1())).alias("f1_fixed")).select(
        *MODEL_KEYS, "best.threshold", "best.precision", "best.recall", "best.f1", "f1_fixed")


def calibration_table(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Rows, mean probability and observed fraud rate per model and equal-width probability bin."""
    h = holdout_scores(scores).where(F.col("probability").isNotNull())
    b = F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast("int")
    return h.groupBy(*MODEL_KEYS, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg(F.col("isFraud").cast("double")).alias("fraud_rate"))


def format_probability(scores: DataFrame) -> DataFrame:
    """The scoring endpoint's response text for every stored probability."""
    s = distinct_scores(scores).where(F.col("probability").isNotNull())
    text = percent_text(F.col("probability"))
    return s.select("score_id", text.alias("text"), response_json(text).alias("response"))


def pool_adjacent(points: Iterable[tuple]) -> Iterator[tuple]:
    """Isotonic means of points (owner, x, weight, total) that come by owner and x.

    Neighbours whose means fall are pooled until none does.  Yields per point its owner and x, and the first x, total and
    weight of its pool.
    """
    owner, xs, pools = None, [], []

    def settled() -> Iterator[tuple]:
        for at, (first, weight, total) in enumerate(pools):
            end = pools[at + 1][0] if at + 1 < len(pools) else len(xs)
            for x in xs[first:end]:
                yield owner, x, xs[first], total, weight

    for own, x, weight, total in points:
        if own != owner:
            yield from settled()
            owner, xs, pools = own, [], []
        first = len(xs)
        xs.append(x)
        while pools and pools[-1][2] * weight >= total * pools[-1][1]:
            first, more, rest = pools.pop()
            weight, total = weight + more, total + rest
        pools.append((first, weight, total))
    yield from settled()


def calibrate_scores(scores: DataFrame) -> DataFrame:
    """Every model's distinct probabilities with the fraud share that the holdout shows for them.

    The corrected probabilities never fall as the model's rise, and are the closest such ones by squared error.  Narrow
    slices of probability are pooled in parallel, and then the slices' pools per model, which gives the same pools as
    all points at once.
    """
    counted = holdout_scores(scores).where(F.col("probability").isNotNull()).groupBy(*MODEL_KEYS, "probability").agg(
        F.count("*").alias("rows"), F.count_if(F.col(config.LABEL) == 1).alias("frauds"))
    keys = ", ".join(f"{k} string" for k in MODEL_KEYS)

    def pooled(rows: DataFrame, x: str, owner: list[str]) -> DataFrame:
        def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            points = ((row[:-3], *row[-3:]) for batch in batches
                      for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            found = pool_adjacent(points)
            while part := list(islice(found, 10_000)):
                owners, at, first, total, weight = zip(*part, strict=True)
                names = [pa.array([o[i] for o in owners], pa.string()) for i in range(len(MODEL_KEYS))]
                yield pa.RecordBatch.from_arrays(
                    [*names, pa.array(at, pa.float64()), pa.array(first, pa.float64()),
                     pa.array([t / w for t, w in zip(total, weight, strict=True)], pa.float64())],
                    [*MODEL_KEYS, x, "pool", "share"])

        return (rows.select(*owner, x, "rows", "frauds").repartition(*owner).sortWithinPartitions(*owner, x)
                .mapInArrow(pool, f"{keys}, {x} double, pool double, share double"))

    slices = counted.withColumn("slice", F.floor(F.col("probability") * CALIBRATED_SLICES))
    points = join_null_safe(counted, pooled(slices, "probability", [*MODEL_KEYS, "slice"]).drop("share"),
                            [*MODEL_KEYS, "probability"])
    pools = points.groupBy(*MODEL_KEYS, F.col("pool").alias("low")).agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
    final = pooled(pools, "low", MODEL_KEYS).select(*MODEL_KEYS, F.col("low").alias("pool"), F.col("share").alias("calibrated"))
    return join_null_safe(points, final, [*MODEL_KEYS, "pool"]).select(*MODEL_KEYS, "probability", "rows", "frauds", "calibrated")
