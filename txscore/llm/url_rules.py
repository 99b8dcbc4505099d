"""URL filtering with a bit-parallel wildcard automaton.

All glob rules are packed into one Shift-And automaton: each rule owns a run of
bits, one per literal character plus a start bit, spread over as many 64-bit
words as needed.  Reading one character advances every rule at once with a few
word operations, and a batch of URLs is read in step as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """Judges the URLs of ``host`` and its subdomains whose path starts with ``path``.

    Both may hold wildcards: ``*`` for characters up to the next slash, ``**`` for any, ``?`` for one.
    """

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """Pattern over ``.`` + host + path; the dot makes the host match as itself or as a parent domain."""
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Matches byte strings against many globs at once: ``*`` stops at a slash, ``**`` does not, ``?`` is one byte."""

    def __init__(self, globs: Sequence[str]):
        bits: list[tuple[int, int | None]] = []   # (position, byte or None for '?') entered by reading that byte
        starts, loops, self.accepts = [], [], []
        for glob in globs:
            starts.append(at := len(bits))
            bits.append((at, -1))
            previous = None
            for byte in glob.encode("utf-8"):
                previous, before = byte, previous
                if byte == ord("*"):
                    loops.append((at, before != byte))
                    continue
                at = len(bits)
                bits.append((at, None if byte == ord("?") else byte))
            self.accepts.append(at)
        self.words = len(bits) // 64 + 1
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        for at, byte in bits:
            if byte != -1:
                self.enter[slice(None) if byte is None else byte, at // 64] |= np.uint64(1 << at % 64)
        slash = self.stay[ord("/")].copy()
        for at, within_part in loops:
            self.stay[:, at // 64] |= np.uint64(1 << at % 64)
            if not within_part:
                slash[at // 64] |= np.uint64(1 << at % 64)
        self.stay[ord("/")] = slash

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Index of the first glob that matches each string as a whole; -1 if none does, or for null."""
        strings = strings.cast(pa.large_binary())
        offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
        data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, longest = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for step in range(int(longest[0]) if len(order) else 0):
            active = int(np.searchsorted(-longest, -step, "left"))   # strings longer than step
            byte, now = data[begin[:active] + step], state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.enter[byte]) | (now & self.stay[byte])
        found = np.full(len(order), -1)
        for rule in reversed(range(len(self.accepts))):
            word, bit = divmod(self.accepts[rule], 64)
            found[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1] = rule
        result = np.empty_like(found)
        result[order] = found
        if strings.null_count:
            result[strings.is_null().to_numpy(zero_copy_only=False)] = -1
        return result


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, shape, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, shape, 2), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], patterns: Sequence[tuple[str, str]], *,
               id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by host-and-path rules first, then by general patterns.

    The longest rule that fits wins; a URL that no rule fits takes the verdict of the first of
    ``patterns`` (verdict, glob over ``.`` + host + path) that matches it, else ``default``.

    Returns one row per input row: ``id_col``, host, path, rule (null if none fits), pattern (null
    unless it decided) and verdict.  Null URLs and URLs without ``://`` have an empty host and path;
    like all others they fit a rule or pattern, or take the default.  Repeated rows are judged alike.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.text), r.text))
    globs = [r.glob for r in ranked] + [glob for _, glob in patterns]
    automaton = GlobAutomaton(globs)

    @F.arrow_udf("int")
    def deciding(address: pa.Array) -> pa.Array:
        return pa.array(automaton.first_match(address), pa.int32())

    host, path = host_and_path(F.col(url_col))
    nothing = F.lit(None).cast("string")

    def pick(values: list[str]) -> Column:
        return F.get(F.lit(values).cast("array<string>"), F.col("__by"))

    judged = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
              .withColumn("__by", deciding(F.concat(F.lit("."), "host", "path"))))
    is_rule = F.col("__by").between(0, len(ranked) - 1)
    return judged.select(
        id_col, "host", "path",
        F.when(is_rule, pick([r.text for r in ranked])).otherwise(nothing).alias("rule"),
        F.when(F.col("__by") >= len(ranked), pick(globs)).otherwise(nothing).alias("pattern"),
        F.when(F.col("__by") < 0, F.lit(default))
        .otherwise(pick([r.verdict for r in ranked] + [v for v, _ in patterns])).alias("verdict"))
