"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, the ratio of its target share to its
actual share of the text.  Every document inverts a Poisson distribution with
that mean at a uniform number hashed from the document itself, is repeated that
many times, and all copies are shuffled globally.  No document's count depends
on any other's, so a retried task repeats its decisions exactly and a source
holding most of the corpus needs no special care.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^-53: the spacing of the uniform numbers, and so the smallest tail probability that matters.
UNIFORM_STEP = 2.0 ** -53


def poisson_cdf(mean: float) -> tuple[int, list[float]]:
    """The least count of a Poisson variable that matters, and P(X <= count) from there on.

    Counts are left out where the probability of all below or above them is less than ``UNIFORM_STEP``, so the list
    grows with the square root of the mean.
    """
    k = least = max(0, math.floor(mean - 10 * math.sqrt(mean)) - 10)
    total, cdf = 0.0, []
    while k <= mean or 1.0 - total > UNIFORM_STEP:
        term = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        if k > mean and term < UNIFORM_STEP:
            break
        total += term
        cdf.append(total)
        k += 1
    return least, cdf


def source_queue(source: Column, names: list[str]) -> Column:
    """1-based position of a source in ``names``; 0 for all other sources and for null."""
    return F.coalesce(F.array_position(F.lit(names).cast("array<string>"), source), F.lit(0)).cast("int")


def repetition_rates(sizes: Mapping[int, int], weights: Mapping[int, float], volume: float) -> dict[int, float]:
    """Mean repetitions per queue, so that queue sizes times rates stand in the ratio of the weights.

    ``volume`` is the size of the mixture relative to the input.  Queues without text have no rate.
    """
    present = {q: weights[q] for q, size in sizes.items() if size > 0}
    whole = sum(present.values())
    if present and whole <= 0:
        raise ValueError("the sources present have no positive weight")
    total = sum(sizes.values())
    return {q: w / whole * volume * total / sizes[q] for q, w in present.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str, float], rest: float, *, volume: float = 1.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                copy_col: str | None = "copy", seed: int = 11) -> DataFrame:
    """Repeat documents so that sources reach their target shares of the text, in random order.

    ``weights`` gives the target weight of each named source, ``rest`` that of all other sources
    together (null sources included); weights are relative.  ``volume`` is the expected size of the
    result in bytes of text, relative to the input.

    Returns the columns of ``docs``, plus ``copy_col`` (1 for a document's first copy) unless it is
    None; a column of that name in ``docs`` is replaced.  A document may appear any number of times,
    also zero.  Rows equal in id and text are repeated equally often; null ids and texts take part.
    Empty texts follow their source's rate, or stay once if the source has no text at all.  An empty
    table gives an empty result.

    Only one size per named source, and one for the rest, reaches the session.
    """
    names = sorted(weights)
    queue = source_queue(F.col(source_col), names)
    sized = docs.groupBy(queue.alias("queue")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")).alias("size"))
    sizes = {r.queue: r.size for r in sized.collect()}
    rates = repetition_rates(sizes, {0: rest, **{i + 1: weights[n] for i, n in enumerate(names)}}, volume)
    # One distribution per queue; a queue without text keeps each row once.
    tables = [poisson_cdf(rates[q]) if q in rates else (1, [1.0]) for q in range(len(names) + 1)]
    # One constant: as an expression per count, high rates would take the planner long.
    table = F.element_at(F.from_json(F.lit(json.dumps([{"least": least, "cdf": cdf} for least, cdf in tables])),
                                     "array<struct<least: int, cdf: array<double>>>"), queue + 1)

    digest = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    uniform = F.shiftrightunsigned(digest, 11) * F.lit(UNIFORM_STEP)
    count = table["least"] + F.size(F.filter(table["cdf"], lambda c: c <= uniform))
    copy, order = "__copy", "__order"
    copies = (docs.withColumn(copy, F.explode(F.when(count > 0, F.sequence(F.lit(1), count))))
              .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_col), F.xxhash64(text_col), F.col(copy))))
    mixed = copies.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
    if copy_col is None:
        return mixed.drop(copy)
    return mixed.drop(copy_col).withColumnRenamed(copy, copy_col)
