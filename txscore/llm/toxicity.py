"""Toxic passages by maximum-scoring segments.

Each word gets the log-odds of toxic against clean documents, shrunk by a Dirichlet
prior; a word too rare for that takes those of its stem.  Text written without
spaces is read as overlapping pairs of characters.  A passage is a maximal segment of the
word sequence: one whose total cannot grow by moving either end.  All of them are
found in one linear scan.  How high a total clean text of a given length reaches
by chance follows an extreme-value distribution, fitted on clean documents; what
a document's passages exceed it by decides its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of scripts that put no spaces between words, and runs of either these or other letters.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\u30fc]"
RUN = regex.compile(rf"(?V1){UNSPACED}+|[[\p{{L}}\p{{M}}]--{UNSPACED}]+")
WITHOUT_SPACES = regex.compile(UNSPACED)
# Longer runs of letters are no single words in any script.
LONGEST_WORD = 40
STEM_LETTERS = 4
# Documents that the prior weighs as much as, and the cost of every word, which ends a passage.
PRIOR_DOCUMENTS, WORD_COST = 3, 1.0
# Words and stems of fewer labelled documents are unknown.
LEAST_DOCUMENTS = 3
# The share of clean documents whose best passages make up the tail, and minus the logarithm of how many
# passages as good a clean document may hold by chance for one to be significant (one in twenty).
TAIL, SIGNIFICANT = 0.1, 3.0


def log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; of runs without spaces, all pairs of neighbours, marked by "_"."""
    words = []
    for run in RUN.findall((text or "").lower()):
        if len(run) <= LONGEST_WORD and (run.isascii() or not WITHOUT_SPACES.match(run)):
            words.append(run)
        else:
            words += [f"_{run[i:i + 2]}" for i in range(max(1, len(run) - 1))]
    return words


def stem(word: str) -> str:
    return word[:STEM_LETTERS] + "*"


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, total) of a sequence, in linear time."""
    first, last, left, right, before = [], [], [], [], []   # ends, running sums around, last segment with a lower left sum
    total = 0.0
    for at, score in enumerate(scores):
        below, total = total, total + score
        if score <= 0:
            continue
        start, low, high = at, below, total
        back = len(left) - 1
        while True:
            while back >= 0 and left[back] >= low:
                back = before[back]
            if back < 0 or right[back] >= high:
                break
            start, low, lower = first[back], left[back], before[back]
            for kept in (first, last, left, right, before):
                del kept[back:]
            back = lower
        for kept, value in ((first, start), (last, at), (left, low), (right, high), (before, back)):
            kept.append(value)
    return [(a, b, high - low) for a, b, low, high in zip(first, last, left, right, strict=True)]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of words and stems, the extreme-value law of clean text (``decay``, ``scale``), and the final calibration."""

    scores: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments."""
        words, scores = words_of(text), self.scores
        return len(words), segments([scores[w] if w in scores else scores.get(stem(w), -WORD_COST) for w in words])

    def excess(self, n_words: int, total: float) -> float:
        """Minus the logarithm of how many passages of this total a clean text of this length has by chance."""
        return self.decay * total - math.log(self.scale * max(1, n_words))

    def evidence(self, n_words: int, totals: list[float]) -> float:
        """The best passage's excess, plus those of all other significant passages."""
        over = sorted((self.excess(n_words, t) for t in totals or [0.0]), reverse=True)
        return over[0] + sum(x - SIGNIFICANT for x in over[1:] if x > SIGNIFICANT)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(500.0, max(-500.0, self.intercept + self.slope * evidence))))


def count_words(labelled: DataFrame) -> tuple[dict[str, tuple[int, int]], int, int]:
    """Toxic and all documents per word and per stem, and in total, of rows (text, toxic)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, every = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                found = set(words_of(text.as_py()))
                found |= {"", *map(stem, found)}         # the empty word counts documents
                every.update(found)
                if label.as_py():
                    toxic.update(found)
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(every), pa.string()),
                                          "toxic": pa.array([toxic[w] for w in every], pa.int64()),
                                          "docs": pa.array(list(every.values()), pa.int64())})

    rows = (labelled.select("text", "toxic").mapInArrow(count, "word string, toxic long, docs long").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
            .where((F.col("docs") >= LEAST_DOCUMENTS) | (F.col("word") == "")).collect())
    counts = {r.word: (r.toxic, r.docs) for r in rows}
    toxic, docs = counts.pop("", (0, 0))
    return counts, toxic, docs


def extreme_value_law(n_words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Decay and scale such that a clean text holds scale * n_words * exp(-decay * total) better passages.

    Fitted on how far the best totals of clean texts exceed the level that only ``TAIL`` of them reach.
    """
    level = np.quantile(best, 1 - TAIL)
    over = best > level
    if not over.any():
        return 1.0, 1.0 / n_words.sum()
    decay = min(10.0, 1 / float(np.mean(best[over] - level)))
    return decay, over.sum() / n_words.sum() * math.exp(decay * level)


def logistic(x: np.ndarray, y: np.ndarray, prior: float) -> tuple[float, float]:
    """Intercept and slope of P(y | x), drawn weakly towards the prior's log-odds and a slope of 1."""
    start = np.array([log_odds(prior), 1.0])
    design = np.column_stack([np.ones(len(x)), x])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - y * z).sum() + ((w - start) ** 2).sum() / 200)

    weight = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -500, 500)))
        slope = design.T @ (p - y) + (weight - start) / 100
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) / 100, slope)
        while loss(weight - step) > loss(weight) and np.abs(step).max() > 1e-9:
            step = step / 2
        weight = weight - step
    return float(weight[0]), float(max(weight[1], 1e-3))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, *, most: int = 50_000, id_col: str = "doc_id",
                 text_col: str = "text", seed: int = 5) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents that ``usable`` allows, drawn by hash.

    Nine tenths of the sample score the words, the rest calibrate.  Rows without a label are ignored.
    Without any labelled document, no word counts as toxic.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    sample = labels.where(usable & F.col("toxic").isNotNull()).select(
        F.col(id_col), (F.col("toxic") == 1).alias("toxic"), order.alias("order")).orderBy("order").limit(most)
    labelled = docs.select(F.col(id_col), F.col(text_col).alias("text")).join(F.broadcast(sample), id_col)
    calibrates = F.pmod("order", F.lit(10)) == 0

    counts, toxic, total = count_words(labelled.where(~calibrates))
    rate = (toxic + 1) / (total + 10)
    model = ToxicityModel({w: log_odds((t + PRIOR_DOCUMENTS * rate) / (n + PRIOR_DOCUMENTS)) - log_odds(rate) - WORD_COST
                           for w, (t, n) in counts.items()})

    @F.arrow_udf("struct<n: long, totals: array<double>>")
    def totals(texts: pa.Array) -> pa.Array:
        found = [model.passages(t.as_py()) for t in texts]
        return pa.array([{"n": n, "totals": sorted((s[2] for s in parts), reverse=True)[:20]} for n, parts in found],
                        pa.struct([("n", pa.int64()), ("totals", pa.list_(pa.float64()))]))

    rows = labelled.where(calibrates).select("toxic", totals("text").alias("t")).select("toxic", "t.*").collect()
    clean = [(max(1, r.n), max(r.totals, default=0.0)) for r in rows if not r.toxic]
    decay, scale = extreme_value_law(*np.array(clean or [(1, 0.0)], float).T)
    model = ToxicityModel(model.scores, decay, scale)
    evidence = np.array([model.evidence(r.n, r.totals) for r in rows])
    return ToxicityModel(model.scores, decay, scale,
                         *logistic(evidence, np.array([r.toxic for r in rows], float), rate))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Toxicity of whole texts: ``id_col``, score (0 to 1) and passages.

    ``passages`` holds first and last word (from 0) and total of every significant passage, those a clean
    text of the same length would hardly hold by chance.  In text written without spaces, every pair of neighbouring
    characters counts as a word.  Null and empty texts hold none and score low.
    Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)   # its size follows the bounded sample it was fitted on

    @F.arrow_udf("struct<score: double, passages: array<struct<first: int, last: int, total: double>>>")
    def judge(texts: pa.Array) -> pa.Array:
        fitted, out = shared.value, []
        for text in texts:
            n, parts = fitted.passages(text.as_py())
            out.append({"score": fitted.probability(fitted.evidence(n, [p[2] for p in parts])),
                        "passages": [{"first": a, "last": b, "total": s} for a, b, s in parts
                                     if fitted.excess(n, s) > SIGNIFICANT]})
        return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
            [("first", pa.int32()), ("last", pa.int32()), ("total", pa.float64())])))]))

    return docs.select(F.col(id_col), judge(F.col(text_col)).alias("__judged")).select(id_col, "__judged.*")
