"""Column expressions over transaction rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txscore import config


def is_kept_type(type_col: str | Column = "type", kept: Iterable[str] = config.KEPT_TYPES) -> Column:
    """True when the type text equals one of ``kept`` exactly; case and white space matter, null is false."""
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(col.isin(list(kept)), F.lit(False))


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals as NumPy does: ``rint(x * 10^p) / 10^p`` in doubles.

    Spark's ``round`` and ``bround`` work on the decimal expansion and differ
    from this on values such as 1.015, whose double is just below the midpoint.
    """
    scale = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def nan_to_null(x: Column) -> Column:
    """NaN becomes SQL NULL, so that missing values are missing everywhere."""
    return F.nanvl(x, F.lit(None).cast("double"))


def null_to_nan(x: Column) -> Column:
    """SQL NULL becomes NaN, the marker of a missing input inside a feature vector."""
    return F.coalesce(x.cast("double"), F.lit(float("nan")))


def not_zero_or_null(x: Column) -> Column:
    """``x != 0`` where a null counts as not zero, as a missing amount does in the balance masks."""
    return ~x.eqNullSafe(F.lit(0.0))


def exact_equal(a: Column, b: Column) -> Column:
    """Equality that is false, not null, when either side is null."""
    return F.coalesce(a == b, F.lit(False))
