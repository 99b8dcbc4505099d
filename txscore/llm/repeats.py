"""Removal of long byte strings that occur more than once in a corpus, by suffix sorting in buckets.

Sorting all suffixes of a corpus at once needs many times its size, so the work
is cut into buckets that never split equal strings.  Every window of ``length``
bytes belongs to the smallest hash among the short grams it holds, which equal
windows share wherever they stand.  Runs of windows with one such hash form
segments.  Most hashes belong to a single segment, which nothing repeats; equal
segments repeat each other whole.  Only segments that share a hash but differ,
or may repeat themselves, have their suffixes sorted, one bucket of hashes at a
time, with long ties resolved by the ranks of a difference cover; equal windows
are then neighbours.

One very common passage with ever new surroundings gives a hash more differing
segments than a bucket holds.  These segments are then treated like texts of their
own, with grams twice as long, until every hash fits a bucket; grams as long as the
windows leave no surroundings to differ in.  No task ever holds all of such a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm.suffixes import suffix_order
from txscore.sources.state import written

GRAM = 64
# Windows of one segment at most, text hashed at a time, and text sorted at a time.
MOST_WINDOWS, HASHED, BUCKET = 1024, 1 << 18, 1 << 18
# An odd multiplier, its inverse modulo 2^64, and a random number per byte value.
STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(2024).integers(0, 1 << 64, 256, np.uint64)
SEGMENT = "doc long, digest long, hash long, content long, loops boolean, start int, windows int"


def _powers(base: int) -> np.ndarray:
    powers = np.full(HASHED + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(STEP), _powers(INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def running_sums(text: np.ndarray) -> np.ndarray:
    """Sums of weighted byte codes before every position, from which the hash of any part follows."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_CODES[text] * UP[:len(text)], out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of every string of ``length`` bytes in a text with these running sums."""
    return mixed((sums[length:] - sums[:-length]) * DOWN[:len(sums) - length])


def segment(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a text, as arrays: smallest hash of a gram, hash of the content, loops, first window, windows.

    A segment's content runs from its first window's first byte to its last window's last.  ``loops`` marks
    segments in which the smallest gram recurs, without which none of its windows can equal another.
    """
    for first in range(0, len(data) - length + 1, HASHED - length):
        part = data[first:first + HASHED - 1]
        windows = len(part) - length + 1
        if windows < 1:
            break
        sums = running_sums(part)
        grams = string_hashes(sums, gram)
        least, width, needed = grams, 1, length - gram + 1
        while width < needed:
            shift = min(width, needed - width)
            least, width = np.minimum(least[:-shift], least[shift:]), width + shift
        least = least[:windows]
        same = least[1:] == least[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        sizes = np.diff(np.append(starts, windows))
        if sizes.max() > MOST_WINDOWS:                    # periodic text: cut long runs evenly
            cuts = -(-sizes // MOST_WINDOWS)
            starts = np.repeat(starts, cuts) + MOST_WINDOWS * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
            sizes = np.diff(np.append(starts, windows))
        again = np.append((grams[:windows - 1] == least[:-1]) & same, False)
        ends = starts + sizes + length - 1
        content = mixed((sums[ends] - sums[starts]) * DOWN[starts]) + ends.astype(np.uint64) - starts.astype(np.uint64)
        yield (least[starts].view(np.int64), content.view(np.int64), np.logical_or.reduceat(again, starts),
               first + starts, sizes)


def repeated_windows(contents: list[np.ndarray], windows: list[int], length: int) -> list[list[tuple[int, int]]]:
    """Per content, the runs (first, last) of its windows that equal another window of any content."""
    # One separator after each content; windows never reach it.
    text = np.concatenate([np.append(c.astype(np.int64) + 2, 1) for c in contents])
    at = np.cumsum([0] + [len(c) + 1 for c in contents])
    valid = np.zeros(len(text), bool)
    for start, n in zip(at, windows):
        valid[start:start + n] = True
    order = suffix_order(text)
    order = order[valid[order]]
    views = sliding_window_view(text.astype(np.uint16), length)
    repeated = np.zeros(len(text) + 1, bool)
    for i in range(0, len(order) - 1, 8192):
        here = order[i:i + 8193]
        rows = views[here]
        equal = (rows[1:] == rows[:-1]).all(1)
        repeated[here[1:][equal]] = repeated[here[:-1][equal]] = True
    edges = np.flatnonzero(np.diff(repeated, prepend=False))
    runs: list[list[tuple[int, int]]] = [[] for _ in contents]
    for first, end in edges.reshape(-1, 2):
        owner = int(np.searchsorted(at, first, "right")) - 1
        runs[owner].append((int(first - at[owner]), int(end - 1 - at[owner])))
    return runs


def cut(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside all spans (first byte, end), how many were removed, and in how many runs."""
    kept, at, runs, removed = [], 0, 0, 0
    last = -1
    for first, end in sorted(spans):
        if first > last:
            runs += 1
            kept.append(data[at:first])
            removed -= first
        else:
            removed -= max(0, last)
            first = last
        last = at = max(last, end)
        removed += last
    kept.append(data[at:])
    return b"".join(kept), removed, runs


def recurring_spans(texts: DataFrame, length: int, bucket: int, gram: int, parts: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes stand that also start anywhere else: doc, digest, spans (first byte, end).

    ``texts`` holds data under doc and digest; texts without such strings are left out.  ``gram`` is the length of the
    grams that deal strings to buckets.  ``parts`` says that strings of texts with another doc can't be equal.
    """
    def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, digest, data in zip(*batch.columns, strict=True):
                own = np.int64(doc.as_py() if parts else 0)
                for least, content, loops, start, windows in segment(np.frombuffer(data.as_buffer(), np.uint8), length, gram):
                    same = np.ones(len(start), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(same * doc.as_py()), pa.array(same * digest.as_py()), pa.array(least), pa.array(content ^ own),
                         pa.array(loops), pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                        ["doc", "digest", "hash", "content", "loops", "start", "windows"])

    segments = texts.where(F.octet_length("data") >= length).select("doc", "digest", "data").mapInArrow(segments_of, SEGMENT)
    # Hashes held by more than one segment, or by one that may repeat itself.  Tables to join with are written first, so
    # that nothing but shuffles stands before the join and Spark can split a very common hash or content.
    shared = written(segments.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("loops").alias("loops"))
        .where("n > 1 OR loops").select("hash", (F.col("loops") | (F.col("low") != F.col("high"))).alias("differ")), "shared-hashes")
    found = written(segments.join(shared, "hash"), "shared-segments")

    # One copy of every content that must be compared; contents that occur twice are repeated whole.
    contents = written(found.where("differ").groupBy("hash", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "digest", "start", "windows")).alias("at")), "contents")
    # Strings that share a gram of their own length are equal, so such grams never crowd a hash.
    crowded = written(contents.groupBy("hash").agg(F.sum(F.col("at.windows") + length - 1).alias("size"))
                      .where((F.col("size") > bucket) & F.lit(gram < length)).select("hash", F.lit(True).alias("crowded")),
                      "crowded-hashes")
    wanted = contents.join(crowded, "hash", "left").groupBy("at.doc", "at.digest").agg(
        F.collect_list(F.struct("hash", "content", "at.start", "at.windows",
                                F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("parts"))
    fetched = written(texts.join(wanted, ["doc", "digest"]).select(F.explode(F.transform("parts", lambda p: F.struct(
        p["hash"].alias("hash"), p["content"].alias("content"), p["windows"].alias("windows"),
        F.substring("data", p["start"] + 1, p["windows"] + length - 1).alias("data"),
        p["crowded"].alias("crowded")))).alias("p")).select("p.*"), "compared-contents")

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their hash; whole hashes are gathered up to a bucket."""
        def solve(rows: list[tuple]) -> pa.RecordBatch:
            unique = list({(r[0], r[1]): r for r in rows}.values())
            runs = repeated_windows([np.frombuffer(r[3], np.uint8) for r in unique], [r[2] for r in unique], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in unique], pa.int64()), pa.array([r[1] for r in unique], pa.int64()),
                 pa.array([[{"first": a, "end": b + length} for a, b in run] for run in runs],
                          pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
                ["hash", "content", "inner"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= bucket and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield solve(rows)

    inner = (fetched.where("NOT crowded").select("hash", "content", "windows", "data").repartition("hash")
             .sortWithinPartitions("hash")
             .mapInArrow(sort_buckets, "hash long, content long, inner array<struct<first: int, end: int>>"))
    if not crowded.isEmpty():
        pieces = fetched.where("crowded").select(F.col("hash").alias("doc"), F.col("content").alias("digest"), "data")
        inner = inner.union(recurring_spans(pieces, length, bucket, min(2 * gram, length), parts=True))
    compared = written(inner.join(contents.where("n > 1").select("hash", "content", F.lit(True).alias("twice")),
                                  ["hash", "content"], "full"), "compared-spans")

    def span(first: Column, end: Column) -> Column:
        return F.struct((F.col("start") + first).alias("first"), (F.col("start") + end).alias("end"))

    whole = F.array(span(F.lit(0), F.col("windows") + length - 1))
    return (found.join(compared, ["hash", "content"], "left")
            .select("doc", "digest", F.when(~F.col("differ") | F.col("twice"), whole).otherwise(
                F.transform("inner", lambda s: span(s["first"], s["end"]))).alias("spans"))
            .where(F.size("spans") > 0).groupBy("doc", "digest")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   carry: list[str] | None = None, bucket: int = BUCKET) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts count as UTF-8 bytes, null as empty.  Strings lie within one text; all their occurrences go, in
    the same text too, and are judged on the input.  Repeated rows repeat each other.  ``bucket`` is how
    much text is sorted at a time.

    Returns per row: ``id_col``, the columns ``carry`` as they are, n_bytes, n_removed, n_spans (maximal
    removed runs) and ``kept`` (the remaining bytes, which may hold parts of characters).
    """
    bytes_of = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # Rows are known by id and content, so rows equal in both share one answer.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64(bytes_of).alias("digest"), bytes_of.alias("data"),
                        F.struct(F.col(id_col).alias("id"), *(carry or [])).alias("row"))
    spans = recurring_spans(texts, length, bucket, min(GRAM, length))

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def keep(data: pa.Array, spans: pa.Array) -> pa.Array:
        out = [cut(d.as_py(), [(s["first"], s["end"]) for s in x.as_py() or ()]) for d, x in zip(data, spans, strict=True)]
        return pa.array([{"kept": k, "n_removed": r, "n_spans": n} for k, r, n in out],
                        pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return (texts.join(spans, ["doc", "digest"], "left")
            .select("row", F.octet_length("data").cast("long").alias("n_bytes"), keep("data", "spans").alias("left"))
            .select(F.col("row.id").alias(id_col), *[f"row.{c}" for c in carry or []], "n_bytes", "left.*"))
