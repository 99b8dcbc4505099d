"""A plain-Python decoder of topic messages, written straight from the message rules,
used as the independent answer the Spark codec is checked against."""

from __future__ import annotations

import json
import math

KINDS = ("long", "int", "string", "money", "string", "money", "money", "string", "money", "money", "int")


def _integral(x, bits):
    if isinstance(x, bool):
        return False
    if isinstance(x, int):
        return -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)
    if isinstance(x, float) and math.isfinite(x) and x.is_integer():
        return -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)
    return False


def _cell_ok(x, kind):
    if kind == "long":
        return _integral(x, 64)
    if kind == "int":
        return _integral(x, 32)
    if kind == "string":
        return isinstance(x, str)
    return x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))


def reason(value):
    if value is None:
        return "null_value", None, None
    try:
        outer = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "bad_json", None, None
    if not (isinstance(outer, list) and len(outer) == 2 and all(isinstance(s, str) for s in outer)):
        return "bad_json", None, None
    try:
        rows = json.loads(outer[0], parse_constant=lambda c: float("nan") if c == "NaN" else (_ for _ in ()).throw(ValueError(c)))
        labels = json.loads(outer[1], parse_constant=lambda c: float("nan") if c == "NaN" else (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "bad_json", None, None
    if not isinstance(rows, list) or not isinstance(labels, list):
        return "bad_json", None, None
    if len(rows) != len(labels):
        return "count_mismatch", None, None
    if any(not isinstance(r, list) or len(r) != 11 for r in rows):
        return "bad_width", None, None
    if any(not (_integral(y, 32) and y in (0, 1)) for y in labels):
        return "bad_cell", None, None
    if any(not _cell_ok(x, k) for r in rows for x, k in zip(r, KINDS)):
        return "bad_cell", None, None
    return None, rows, labels


def decode(messages):
    """(rejects, rows): rejects as (partition, offset, reason, value); rows as landed tuples."""
    rejects, out = [], []
    for part, off, value in messages:
        why, rows, labels = reason(value)
        if why:
            rejects.append((part, off, why, value))
            continue
        for pos, (r, y) in enumerate(zip(rows, labels)):
            cells = []
            for x, k in zip(r, KINDS):
                if k in ("long", "int"):
                    cells.append(int(x))
                elif k == "money":
                    cells.append(None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x))
                else:
                    cells.append(x)
            out.append((part, off, pos, *cells, int(y)))
    return rejects, out
