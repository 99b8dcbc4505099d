"""Kind checks on JSON values held as VARIANT.

Messages and requests are parsed into Spark's VARIANT type, which keeps the
JSON kind of every value: a quoted number stays a string, ``null`` stays a
JSON null, and an absent key is SQL NULL.  These helpers classify a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse_lenient(text: Column) -> Column:
    """Parse JSON text into a VARIANT; bare ``NaN``/``Infinity`` tokens are read as doubles.

    Single-quoted strings are refused, so apart from those tokens and text
    trailing a complete value this accepts exactly standard JSON.  Malformed
    text and empty input give NULL instead of an error.
    """
    return F.from_json(text, "variant", {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})


def parse_strict(text: Column) -> Column:
    """Parse standard JSON text into a VARIANT; anything else (trailing text included) gives NULL."""
    return F.try_parse_json(text)


def is_one_value(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value, with any white space around it.

    The parser ignores text after a complete value.  Inside an array, a second value or stray text shows
    as another element or an error; inside an object, text that closes the array early does.
    """
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(alone & named, F.lit(False))


# A bare NaN token standing as a whole array element, as some JSON writers emit a missing float.
_NAN_CELL = r"(?<=[\[,])(\s*)NaN(?=\s*[,\]])"


def is_json_array_text(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value that opens with ``[``, bare NaN elements allowed."""
    return text.rlike(r"^\s*\[") & is_one_value(F.regexp_replace(text, _NAN_CELL, "$1null"))


# An array of exactly two JSON strings, as text; possessive quantifiers keep the match linear.
_STRING_PAIR = r'^\s*\[\s*"(?:[^"\\]++|\\.)*+"\s*,\s*"(?:[^"\\]++|\\.)*+"\s*\]\s*$'


def is_string_pair_text(text: Column) -> Column:
    """True when ``text`` is exactly a JSON array of two strings, nothing before or after it."""
    return text.rlike(_STRING_PAIR)


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT as Spark names it: STRING, BIGINT, DOUBLE, VOID, ARRAY<...>, OBJECT<...>."""
    return F.schema_of_variant(v)


# Non-finite doubles render as these quoted texts, just like strings with that content.
_NON_FINITE_TEXTS = ('"NaN"', '"Infinity"', '"-Infinity"')


def ambiguous_text(t: Column) -> Column:
    """True for the texts a non-finite double shares with a string of the same content."""
    return t.isin(*_NON_FINITE_TEXTS)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    """True for a JSON number (integral, decimal or floating, NaN included); false for quoted numbers."""
    return F.coalesce(kind(v).rlike(_NUMBER_KINDS), F.lit(False))


def is_integral(v: Column, as_type: str = "bigint") -> Column:
    """True for a JSON number with no fractional part that fits ``as_type``."""
    as_double = F.try_variant_get(v, "$", "double")
    fits = F.try_variant_get(v, "$", as_type).isNotNull()
    return is_number(v) & fits & F.coalesce(
        ~F.isnan(as_double) & (F.floor(as_double) == as_double), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The value under key ``name`` of a JSON object; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")
