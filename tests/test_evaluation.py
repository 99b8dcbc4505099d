import json

import numpy as np
import pytest
from txscore.operators import evaluation as ev

SCALES = ("sf0.001", "sf0.01", "odd")


SCHEMA = ("score_id long, run_id string, model_id string, role string, candidate int, max_depth int, "
          "pos_weight double, fold int, txn_id long, isFraud int, probability double, scored_at timestamp")


def _scores(spark, rows):
    import datetime
    t = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, run, model, role, None, None, None, None, i, y, p, t)
                                  for i, (run, model, role, y, p) in enumerate(rows)], SCHEMA)


def test_worked_threshold_example(spark):
    labels = [1, 1, 1, 1, 0, 0]
    probs = [0.9, 0.6, 0.5, 0.1, 0.7, 0.2]
    df = _scores(spark, [("r", "m", "current", y, p) for y, p in zip(labels, probs)])
    m = ev.binary_metrics(df).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (2, 1, 2, 1)
    assert m.precision == pytest.approx(2 / 3) and m.recall == 0.5 and m.f1 == pytest.approx(4 / 7)


def test_no_positive_predictions_score_zero(spark):
    df = _scores(spark, [("r", "m", "current", 1, 0.1), ("r", "m", "current", 0, None)])
    m = ev.binary_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("f1_new, promoted", [(0.81, True), (0.80, False), (0.79, False)])
def test_promotion_needs_strict_gain(spark, f1_new, promoted):
    # Current model: 4 positives, predicts 2 right and 0 wrong -> F1 = 4/6 = 0.667.
    cur = [("r", "old", "current", 1, 0.9)] * 2 + [("r", "old", "current", 1, 0.1)] * 2
    new = {0.81: [("r", "new", "challenger", 1, 0.9)] * 3 + [("r", "new", "challenger", 1, 0.1)],
           0.80: list(cur), 0.79: [("r", "new", "challenger", 1, 0.9)] + [("r", "new", "challenger", 1, 0.1)] * 3}
    rows = cur + [("r", "new", "challenger", y, p) for (_, _, _, y, p) in new[f1_new]]
    d = ev.champion_challenger(_scores(spark, rows)).first()
    assert d.promoted is promoted
    assert d.model_after == ("new" if promoted else "old")


def test_auc_and_ap_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [("r", "m", "current", rng.random() < 0.3, round(rng.random(), 1)) for _ in range(300)]
    rows = [(a, b, c, int(y), p) for a, b, c, y, p in rows]
    df = _scores(spark, rows)
    auc = ev.holdout_auc(df).first().auc
    pos = [p for *_, y, p in rows if y == 1]
    neg = [p for *_, y, p in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert auc == pytest.approx(pairs / (len(pos) * len(neg)))
    ap = ev.average_precision(df).first().ap
    want, prev_recall = 0.0, 0.0
    for t in sorted({p for *_, p in rows}, reverse=True):
        tp = sum(1 for p in pos if p >= t)
        pp = sum(1 for *_, p in rows if p >= t)
        recall = tp / len(pos)
        want += (recall - prev_recall) * tp / pp
        prev_recall = recall
    assert ap == pytest.approx(want)


def test_format_examples(spark):
    df = _scores(spark, [("r", "m", "current", 0, p) for p in (0.0, 0.123, 0.98766, 1.0)])
    got = {r.text: r.response for r in ev.format_probability(df).collect()}
    assert set(got) == {"% 0.0", "% 12.3", "% 98.77", "% 100.0"}
    assert json.loads(got["% 12.3"]) == {"Probability of fraud": "% 12.3"}
