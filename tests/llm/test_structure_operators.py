"""Quality, conversation repair and periodic runs against held-out labels and brute-force versions."""

import hashlib
import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from txscore.llm import queries
from txscore.llm.conversations import repair_conversations, summarise_repairs
from txscore.llm.periods import WaveletTree, collapse_periods
from txscore.llm.quality import score_quality


# Quality

def test_quality_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    scored = queries.quality_of_documents(spark, data)
    assert dict(scored.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int",
                                   "statistics": "array<double>"}
    judged = (scored.where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
              .select("quality", "predicted").toPandas())
    good, bad = (judged[judged.quality == q].predicted for q in (1, 0))
    assert good.mean() > 0.97 and bad.mean() < 0.05


def test_quality_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (5, 0), (6, 1), (8, None), (77, 1)], "doc_id long, quality int")
    for docs, known in ((odd_documents, labels), (odd_documents, labels.limit(0)), (no_documents, labels)):
        rows = score_quality(docs, known, F.lit(True)).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == 8}) <= 1


# Conversations

def well_formed(initials):
    rest = initials.removeprefix("s")
    return initials == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def fault_of(turn, earlier):
    visible = turn[2].rstrip(" \t\n\x0b\f\r")
    if not visible:
        return "blank"
    if any(turn[1:] == other[1:] for other in earlier):
        return "duplicate"
    return None if visible[-1] in ".!?" else "truncated"


def cheapest_repair(turns):
    """Search over whole edit sequences, cheapest first and then by letters: cost, letters, repaired turns."""
    faults = [fault_of(t, turns[:i]) for i, t in enumerate(turns)]
    queue = [(0, "", 0, ())]
    while True:
        cost, letters, at, done = heapq.heappop(queue)
        initials = "".join(role[:1] if role[:1] in ("s", "u", "a") else "?" for role, _ in done)
        if at == len(turns) and well_formed(initials):
            return cost, letters, done
        if not any(well_formed(initials + end) for end in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", at, (*done, (role, ""))))
        if at < len(turns):
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, done))
            if faults[at] in (None, "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, (*done, turns[at][1:])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, letters + "R", at + 1, (*done, (role, turns[at][2]))))


def test_repairs_are_the_cheapest(spark):
    """Made-up conversations with damage of every kind, in parts that don't fit in memory too."""
    rng = random.Random(12)
    conversations = {}
    for c in range(150):
        turns = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No!", "So", " \n", "", "Why? \t", f"Text {t}."])) for t in range(rng.randrange(7))]
        conversations[c] = sorted((t for t in turns if rng.random() < 0.9), key=lambda t: t[0])
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for held in (1 << 24, 150):
        got = {r.conv_id: r for r in summarise_repairs(repair_conversations(table, held=held)).collect()}
        assert set(got) == {c for c, turns in conversations.items() if turns}
        for c, found in got.items():
            turns = conversations[c]
            cost, letters, done = cheapest_repair(turns)
            faults = [fault_of(t, turns[:i]) for i, t in enumerate(turns)]
            numbers, initials = [t[0] for t in turns], [t[1][:1] for t in turns]
            assert (found.cost, found.audit) == (cost, letters), turns
            assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in done).encode()).hexdigest()
            assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            assert found.gaps == numbers[-1] - numbers[0] + 1 - len(set(numbers))
            assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_come_in_order(spark):
    rows = [("c", 3, "assistant", "Fine."), ("c", 1, "user", "How?"), ("c", None, "system", "Be kind."), ("c", 3, "assistant", "Fine."),
            (None, 1, None, None), (None, None, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").withColumn("fault", F.lit(1))
    edits = repair_conversations(table).orderBy("conv_id", "position").collect()
    assert [(r.edit, r.role, r.text) for r in edits if r.conv_id] == [
        ("K", "system", "Be kind."), ("K", "user", "How?"), ("K", "assistant", "Fine."), ("D", None, None)]
    assert [(r.edit, r.fault) for r in edits if not r.conv_id] == [("K", None), ("D", "blank"), ("I", None)]
    assert repair_conversations(table.limit(0)).count() == 0


# Periodic runs

def plain_runs(words):
    """Every period at every place, in quadratic time."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                runs.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((a, b - a, period) for (a, b), period in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods_at_all_places(spark):
    rng = random.Random(13)
    texts = [None, "", "one", "x " * 24, "x\t" * 23, "  " * 30]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(1, 7)):
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(1, 40))]
            words += part[:rng.randrange(1, 6)] * rng.randrange(12) + part * rng.choice([1, 1, 3, 5]) + part[:rng.randrange(len(part))]
        texts.append(" \n".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (1, 5000):
        for row in collapse_periods(table, group_words=size).collect():
            words = [w for w in (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
            runs = plain_runs(words)
            assert [tuple(r) for r in row.runs] == runs
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_odd_rows(odd_documents, no_documents):
    assert collapse_periods(odd_documents).where("collapsed IS NOT NULL AND size(runs) = 0").count() == 10
    assert collapse_periods(no_documents).count() == 0


def test_wavelet_tree_ranges():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    tree = WaveletTree(values)
    first, end = np.sort(rng.integers(0, 101, (2, 500)), axis=0)
    bound = rng.integers(0, 130, 500)
    assert tree.below(first, end, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(first, end, bound)]
    some = first < end
    nth = rng.integers(0, end[some] - first[some])
    assert tree.nth(first[some], end[some], nth).tolist() == [
        int(np.sort(values[a:b])[n]) for a, b, n in zip(first[some], end[some], nth)]
