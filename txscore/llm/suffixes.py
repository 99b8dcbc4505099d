"""Suffix sorting with the difference cover {1, 2} modulo 3."""

from __future__ import annotations

import numpy as np


def ordered_key(*columns: np.ndarray) -> np.ndarray:
    """One integer per row that sorts like the tuple of its columns' non-negative values."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        span = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // span:
            key = np.unique(key, return_inverse=True)[1]
        key = key * span + column
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of positive integers, in sorted order.

    The suffixes at positions 1 and 2 modulo 3 are ranked first, through their leading triples and, while
    those tie, the same procedure on the sequence of triples.  Any two suffixes then differ in at most two
    leading characters or in the rank of the cover position behind them, however long their common prefix.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # A cover position past the end keeps the two halves of the shortened sequence apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    cover = np.concatenate([ones, twos])
    _, name = np.unique(ordered_key(s[cover], s[cover + 1], s[cover + 2]), return_inverse=True)
    if name.max() + 1 < len(cover):
        cover = cover[suffix_order(name + 1)]
    else:
        cover = cover[np.argsort(name, kind="stable")]
    rank = np.zeros(n + 3, np.int64)
    rank[cover] = np.arange(1, len(cover) + 1)
    cover = cover[cover < n]

    by_one = ordered_key(s[:n], rank[1:n + 1])                       # decides between positions 0 and 0 or 1
    by_two = ordered_key(s[:n], s[1:n + 1], rank[2:n + 2])           # decides between positions 0 and 2
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one[rest], kind="stable")]
    ones, twos = cover[cover % 3 == 1], cover[cover % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(by_one[ones], by_one[rest]) + np.searchsorted(by_two[twos], by_two[rest])
    order = np.empty(n, np.int64)
    taken = np.zeros(n, bool)
    order[place], taken[place] = rest, True
    order[~taken] = cover
    return order
