"""Text quality by a regularised quadratic discriminant over document statistics.

Every text is reduced to a dozen transformed statistics: its length, the shares of
kinds of characters, how varied its words and lines are.  Good and bad texts each
follow a normal distribution over these with a covariance of its own, shrunk towards
the common one and towards independence.  A text's score follows from the
difference of its two log-densities, measured as Mahalanobis lengths under the Cholesky
factors that the model keeps.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.sources.state import written

LOWER, UPPER, DIGIT, SPACE, POINT, SYMBOL = range(6)
POINTS = ".,;:!?'\"()-¿¡«»„“”‘’…–—、。，！？"
STATISTICS = ("words", "word length", "word length spread", "capitals", "digits", "punctuation", "symbols", "spaces",
              "words per sentence", "distinct words", "commonest word", "repeated lines", "compressed size")
# Documents that the common covariance, and its diagonal, count as in each class's own.
COMMON_DOCUMENTS, DIAGONAL_DOCUMENTS = 50, 10


def _kind(code: int) -> int:
    """The kind of a character; letters without case count as small."""
    char = chr(code)
    if char.isspace():
        return SPACE
    if char in POINTS:
        return POINT
    category = unicodedata.category(char)
    return {"Lu": UPPER, "Nd": DIGIT}.get(category, LOWER if category[0] in "LM" else SYMBOL)


# Kinds of the characters that have 16-bit codes; rarer ones are looked up as they come.
KINDS = np.array([_kind(code) for code in range(1 << 16)], np.uint8)


def _share(part: float, whole: float) -> float:
    """Log-odds of a share, drawn to even odds where there is little to count."""
    return math.log((part + 0.5) / (whole - part + 0.5))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text, in the order of ``STATISTICS``; null counts as empty."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = KINDS[np.minimum(codes, 0xFFFF)]
    if len(codes) and codes.max() > 0xFFFF:
        rare = codes > 0xFFFF
        kinds[rare] = [_kind(int(c)) for c in codes[rare]]
    count = np.bincount(kinds, minlength=6)
    letters, visible = int(count[LOWER] + count[UPPER]), len(codes) - int(count[SPACE])
    words = text.split()
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    common = Counter(words)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    data = text.encode("utf-8", "replace")
    n, ends = len(words), sum(map(text.count, ".!?"))
    return [
        math.log1p(n), math.log1p(lengths.mean()), math.log1p(lengths.std()),
        _share(count[UPPER], letters), _share(count[DIGIT], visible), _share(count[POINT], visible),
        _share(count[SYMBOL], visible), _share(count[SPACE], len(codes)), math.log((n + 1) / (ends + 1)),
        math.log((len(common) + 1) / (n + 1)), math.log((max(common.values(), default=0) + 1) / (n + 2)),
        _share(len(lines) - len(set(lines)), len(lines)), math.log((len(zlib.compress(data, 1)) + 1) / (len(data) + 20)),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, inverse Cholesky factor of the covariance, and log-density at the mean."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    heights: tuple[float, float]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row of statistics belongs to a good text."""
        bad, good = (height - (((rows - mean) @ factor.T) ** 2).sum(1) / 2
                     for mean, factor, height in zip(self.means, self.factors, self.heights, strict=True))
        return good - bad


def moments(rows: DataFrame) -> dict[bool, tuple[int, np.ndarray, np.ndarray]]:
    """Per class of rows (good, statistics): their number, and the sums of the statistics and of their products."""
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            for label in (0, 1):
                part = x[good == bool(label)]
                sums[label] += np.concatenate([[len(part)], part.sum(0), (part.T @ part).ravel()])
        yield pa.RecordBatch.from_pydict({"good": [False, True], "sums": sums.tolist()},
                                         pa.schema([("good", pa.bool_()), ("sums", pa.list_(pa.float64()))]))

    parts = rows.select("good", "statistics").mapInArrow(add_up, "good boolean, sums array<double>")
    total = parts.select("good", F.posexplode("sums")).groupBy("good", "pos").agg(F.sum("col").alias("sum")).collect()
    sums = np.zeros((2, 1 + size + size * size))
    for r in total:                                       # a fixed number of sums per class
        sums[int(r.good), r.pos] = r["sum"]
    return {bool(c): (int(s[0]), s[1:1 + size], s[1 + size:].reshape(size, size)) for c, s in enumerate(sums)}


def fit_quality(measured: DataFrame) -> QualityModel | None:
    """Fit on all rows (good, statistics).  None if a class has no row."""
    found = moments(measured)
    if not all(n for n, _, _ in found.values()):
        return None
    total = sum(n for n, _, _ in found.values())
    means = {c: s / n for c, (n, s, _) in found.items()}
    scatter = {c: products - n * np.outer(means[c], means[c]) for c, (n, _, products) in found.items()}
    common = sum(scatter.values()) / total
    # A statistic that never varies must not decide anything: it gets the variance of a unit.
    spread = np.diag(np.where(np.diag(common) > 1e-9, np.diag(common), 1.0))
    factors, heights = [], []
    for c in (False, True):
        n = found[c][0]
        covariance = ((scatter[c] + COMMON_DOCUMENTS * common + DIAGONAL_DOCUMENTS * spread)
                      / (n + COMMON_DOCUMENTS + DIAGONAL_DOCUMENTS))
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        heights.append(math.log(n / total) - float(np.log(np.diag(lower)).sum()))
    return QualityModel((means[False], means[True]), tuple(factors), tuple(heights))


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, *, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Quality of whole texts: ``id_col``, score (0 to 1, higher is better) and statistics.

    Learns from every document with a label (0 or 1) that ``usable``, a condition on ``id_col``, allows.
    Null and empty texts have statistics like any other.  Repeated rows score alike.  If one class has no
    labelled document, all scores are 0.5.  Each text is read once; its statistics are written and reread.
    """
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    measured = written(docs.select(F.col(id_col).alias("id"), measure(F.col(text_col)).alias("statistics")), "statistics")
    known = labels.where(usable & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
    model = fit_quality(measured.join(known, "id"))

    @F.arrow_udf("double")
    def probability(rows: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(rows), 0.5))
        odds = model.log_odds(rows.flatten().to_numpy().reshape(-1, len(STATISTICS)))
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return measured.select(F.col("id").alias(id_col), probability("statistics").alias("score"), "statistics")
