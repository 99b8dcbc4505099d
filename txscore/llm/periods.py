"""Periodic stretches of text: runs of words that repeat with a fixed period.

Texts are cut into blocks whose lengths are powers of two and that start at multiples of
them.  Within a run that holds its period three times, some block no longer than the
period stands again exactly one period later.  So every block looks up where it occurs in the windows
behind it: equal blocks are neighbours in the suffix array, and a wavelet tree over that
array finds the next position in a range of it.  A block's occurrences in one window
form an arithmetic progression, which gives at most a few candidate periods.  Each is
then extended as far as it holds, by comparing the names of equal blocks.

Many texts are searched together, held apart by words that occur once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.repeats import STEP, mixed

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Shortest run in words, shortest in periods, and the exponent of the smallest block that such runs need.
LEAST_WORDS, LEAST_PERIODS, LEAST_LEVEL = 24, 3, 3
# Words searched together; a longer text is searched alone.
GROUP_WORDS = 1 << 17


class WaveletTree:
    """Answers where the values of part of a sequence stand in order, for many parts at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.size = len(values)
        self.zeros = []                                   # per bit, from the highest: zeros before every place
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            before = np.zeros(self.size + 1, np.int32)
            np.cumsum(~one, out=before[1:])
            self.zeros.append(before)
            values = np.concatenate([values[~one], values[one]])

    def below(self, first: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in [first, end) are smaller than ``bound``."""
        every, found = end - first, np.zeros(len(first), np.int64)
        for level, before in enumerate(self.zeros):
            one = (bound >> (self.bits - 1 - level) & 1).astype(bool)
            low, high = before[first], before[end]
            found += np.where(one, high - low, 0)
            first = np.where(one, before[-1] + first - low, low)
            end = np.where(one, before[-1] + end - high, high)
        return np.where(bound >> self.bits > 0, every, found)

    def nth(self, first: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest value in [first, end), from 0; there must be one."""
        value = np.zeros(len(first), np.int64)
        for level, before in enumerate(self.zeros):
            low, high = before[first], before[end]
            one = n >= high - low
            n = np.where(one, n - (high - low), n)
            first = np.where(one, before[-1] + first - low, low)
            end = np.where(one, before[-1] + end - high, high)
            value |= one.astype(np.int64) << (self.bits - 1 - level)
        return value


def block_names(text: np.ndarray, levels: int) -> list[np.ndarray]:
    """Per level k, ranks of the strings of 2^k words at every place, cut off at the end of the text."""
    names = [np.unique(text, return_inverse=True)[1].astype(np.int64)]
    for k in range(levels):
        behind = np.full(len(text), -1)
        behind[:max(0, len(text) - (1 << k))] = names[k][1 << k:]
        names.append(np.unique(names[k] * (len(text) + 1) + behind + 1, return_inverse=True)[1].astype(np.int64))
    return names


class Extension:
    """How far a text repeats itself at a distance, forwards and backwards."""

    def __init__(self, names: list[np.ndarray]) -> None:
        self.names, self.size = names, len(names[0])

    def _reach(self, at: np.ndarray, distance: np.ndarray, sign: int) -> np.ndarray:
        reach = np.zeros(len(at), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            name, active = self.names[k], np.arange(len(at))
            while len(active):
                here = at[active] + sign * reach[active] - (1 << k if sign < 0 else 0)
                there = here + distance[active]
                inside = (here >= 0) & (there < self.size)
                equal = inside & (name[np.where(inside, here, 0)] == name[np.where(inside, there, 0)])
                active = active[equal]
                reach[active] += 1 << k
                if k < len(self.names) - 1:               # a second equal block would have shown one level up
                    break
        return reach

    def stretch(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the longest stretch around ``at`` that repeats itself at the distance."""
        return at - self._reach(at, distance, -1), at + distance + self._reach(at, distance, 1)


def candidate_periods(names: list[np.ndarray], extension: Extension) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a dyadic block recurs, among them the period of every run."""
    suffixes = np.argsort(names[-1], kind="stable")
    tree = WaveletTree(suffixes)
    places, distances = [], []
    for k in range(LEAST_LEVEL, len(names)):
        block = 1 << k
        counts = np.bincount(names[k])
        starts = np.cumsum(counts) - counts
        at = np.arange(0, len(names[k]), block)
        at = at[counts[names[k][at]] > 1]
        if not len(at):
            break                                         # longer blocks don't recur either
        first = starts[names[k][at]]
        end = first + counts[names[k][at]]
        # Blocks of the lowest level also stand for all shorter periods.
        for nearest, farthest in [(1, block)] * (k == LEAST_LEVEL) + [(block, 2 * block)]:
            before = tree.below(first, end, at + nearest)
            number = tree.below(first, end, at + farthest) - before
            some, many = number > 0, number > 2
            one = tree.nth(first[some], end[some], before[some])
            places.append(at[some])
            distances.append(one - at[some])
            two = number > 1
            second = tree.nth(first[two], end[two], before[two] + 1)
            places.append(at[two])
            distances.append(second - at[two])
            # Three or more stand in a stretch of a smaller period; what maps the block's own such stretch to it
            # maps one of its ends too.
            step = (second - one[two[some]])[many[two]]
            own, other = (extension.stretch(x, step) for x in (at[many], second[many[two]]))
            for mine, its in zip(own, other, strict=True):
                places.append(at[many])
                distances.append(its - mine)
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, distance = np.concatenate(places), np.concatenate(distances)
    return place[distance > 0], distance[distance > 0]


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, length, period) of a text whose first and last word occur once, sorted by start and period.

    ``longest`` is the longest part between words that occur once.
    """
    levels = max(LEAST_LEVEL, (longest // LEAST_PERIODS).bit_length() - 1)
    names = block_names(text, levels)
    extension = Extension(names)
    place, period = np.unique(np.stack(candidate_periods(names, extension)), axis=1)
    start, end = extension.stretch(place, period)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs = np.unique(np.stack([start, end, period])[:, long], axis=1)
    # Multiples of a period give the same stretch; the smallest comes first.
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(0)
    start, end, period = runs[:, new]
    order = np.lexsort((period, start))
    return np.stack([start, end - start, period], 1)[order]


def repeating(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Owners in whose words some block of the lowest level occurs twice; every run holds such a block.

    Blocks are compared by hash, so a few other owners may be among them.
    """
    blocks, factor = mixed(text.astype(np.uint64) * np.uint64(STEP)), STEP
    for k in range(LEAST_LEVEL):
        blocks = blocks[:-(1 << k)] * np.uint64(factor) + blocks[1 << k:]
        factor = factor * factor % (1 << 64)
    bits = np.uint64(int(owner.max(initial=0)).bit_length())
    keys = np.sort(mixed(blocks) >> bits << bits | owner[:len(blocks)].astype(np.uint64))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def runs_of(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as lists of words."""
    ids: defaultdict[str, int] = defaultdict(count(len(texts) + 1).__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    # Every text ends with a word of its own, and so does what stands before the first.
    joined = np.fromiter(chain([0], *(chain(map(ids.__getitem__, words), [i + 1]) for i, words in enumerate(texts))),
                         np.int64, 1 + sizes.sum())
    owner = np.concatenate([[0], np.repeat(np.arange(len(texts)), sizes)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    some = repeating(joined, owner)
    if len(some):
        chosen = np.isin(owner, some)
        chosen[0] = True
        starts = 1 + np.cumsum(sizes[some]) - sizes[some]
        for start, length, period in find_runs(joined[chosen], int(sizes[some].max())).tolist():
            i = int(np.searchsorted(starts, start, "right")) - 1
            found[some[i]].append((start - int(starts[i]), length, period))
    return found


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, joined by spaces."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return " ".join(kept + words[at:])


def collapse_periods(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     group_words: int = GROUP_WORDS) -> DataFrame:
    """Find the periodic runs of whole texts, and drop all but the first period of each.

    A word is anything between white space.  A run is a longest stretch of words whose smallest period fits at least three
    times, and of at least 24 words.

    Returns per row: ``id_col``, runs (start, length and period in words; by start, then period) and ``collapsed``, the
    words outside the later periods of every run, between single spaces.  Null and empty texts have no runs and
    collapse to an empty text.  Repeated rows give equal results.
    """
    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed, group = [], [], []

        def solve() -> None:
            for words, found in zip(group, runs_of(group)):
                runs.append([{"start": a, "length": b, "period": c} for a, b, c in found])
                collapsed.append(collapse(words, found))
            group.clear()

        size = 0
        for text in texts:
            words = WORDS.findall(text.as_py() or "")
            if group and size + len(words) > group_words:
                solve()
                size = 0
            group.append(words)
            size += len(words) + 1
        if group:
            solve()
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return docs.select(F.col(id_col), search(F.col(text_col)).alias("__found")).select(id_col, "__found.*")
