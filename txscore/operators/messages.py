"""The labelled-batch message codec, as whole-table jobs.

A message value is doubly encoded JSON: an array of two JSON strings, the
first holding the rows (each an array of 11 positional cells) and the second
the labels, one per row.  Missing money values travel as bare ``NaN`` tokens.

Decoding keeps every value's JSON kind (a VARIANT per cell), so a quoted
number is told apart from a number, and a bad message is rejected whole with
the first reason it fails instead of silently losing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore import config
from txscore.functions import json as J
from txscore.functions.columns import nan_to_null

# Cell position -> (name, kind); kind is 'long', 'int', 'string' or 'money'.
CELL_KINDS = (
    ("id", "long"), ("step", "int"), ("type", "string"), ("amount", "money"),
    ("nameOrig", "string"), ("oldBalanceOrig", "money"), ("newBalanceOrig", "money"),
    ("nameDest", "string"), ("oldBalanceDest", "money"), ("newBalanceDest", "money"),
    ("isFlaggedFraud", "int"),
)
N_CELLS = len(CELL_KINDS)
DECODE_PARTITIONS_CONF = "spark.txscore.decodePartitions"

LANDED_COLUMNS = ("msg_partition", "msg_offset", "position", "id", "step", "type", "amount", "nameOrig",
                  "oldBalanceOrig", "newBalanceOrig", "nameDest", "oldBalanceDest", "newBalanceDest",
                  "isFlaggedFraud", "isFraud")


def _canonical(cell: Column) -> Column:
    """A cell's JSON text, with NaN and infinite doubles unquoted so they read as numbers.

    ``to_json`` renders a NaN double as ``"NaN"``, like the string "NaN"; only
    for such texts is the value's kind looked up to tell them apart.
    """
    t = F.to_json(cell)
    return F.when(J.ambiguous_text(t) & (J.kind(cell) == F.lit("DOUBLE")), F.regexp_replace(t, '"', "")).otherwise(t)


def _cell_ok(t: Column, kind: str) -> Column:
    """Whether the canonical text ``t`` of a cell is of its kind."""
    if kind in ("long", "int"):
        digits = F.regexp_replace(t, r"\.0+$", "")
        fits = digits.try_cast("bigint" if kind == "long" else "int").isNotNull()
        return t.rlike(r"^-?[0-9]+(\.0+)?$") & fits
    if kind == "string":
        return t.startswith('"')
    return (t == F.lit("null")) | t.rlike(r"^(-?[0-9]|NaN$|-?Infinity$)")


def _row_ok(texts: Column) -> Column:
    ok = None
    for i, (_, kind) in enumerate(CELL_KINDS):
        c = F.coalesce(_cell_ok(F.get(texts, F.lit(i)), kind), F.lit(False))
        ok = c if ok is None else ok & c
    return ok


# Fast shape of a well-formed row as compact JSON: integral id (up to 18 digits) and step and
# flag (up to 9 digits), strings that are not NaN-like texts, and money that is a plain number
# or null.  Rows matching it are valid; any other row gets the exact per-cell check.
_INT9 = r"-?[0-9]{1,9}(?:\.0+)?"
_INT18 = r"-?[0-9]{1,18}(?:\.0+)?"
_STR = r'(?!"(?:NaN|-?Infinity)")"(?:[^"\\]++|\\.)*+"'
_MONEY = r"(?:null|-?[0-9][0-9.eE+-]*+)"
_FAST_ROW = "^\\[" + ",".join({"long": _INT18, "int": _INT9, "string": _STR, "money": _MONEY}[k]
                               for _, k in CELL_KINDS) + "\\]$"


def _row_valid(row: Column) -> Column:
    """Whether a row (an array of cells) has 11 cells of their kinds: fast shape first, then exact."""
    exact = _row_ok(F.transform(row, _canonical))
    return F.when(F.to_json(row).rlike(_FAST_ROW), F.lit(True)).otherwise(exact)


def _label_ok(text: Column) -> Column:
    return F.coalesce(text.isin("0", "1", "0.0", "1.0"), F.lit(False))


def spread(messages: DataFrame) -> DataFrame:
    """Deal a batch of messages evenly to the partitions that decode them.

    A message is one row but thousands of cells to parse, which takes a hundred times as long as moving it.  The
    number of partitions is ``spark.txscore.decodePartitions``, by default that of every shuffle.
    Streams keep the partitions of their source.
    """
    if messages.isStreaming:
        return messages
    conf = messages.sparkSession.conf
    return messages.repartition(int(conf.get(DECODE_PARTITIONS_CONF, conf.get("spark.sql.shuffle.partitions"))))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid message) plus the parsed ``_rows`` and ``_labels``.

    Checks in order: 'null_value'; 'bad_json' (not JSON, not an array of
    exactly two strings, or a string that is not a JSON array);
    'count_mismatch'; 'bad_width' (a row that is not an array of 11 cells);
    'bad_cell' (a label not 0 or 1, or a cell not of its kind: integral id,
    step and flag, string type and names, numeric, NaN or null money).
    Each text is parsed once and each cell rendered once; the checks are
    string tests over those renderings, which keeps the plan small.
    """
    value = F.col("value")
    parts = F.try_variant_get(J.parse_strict(value), "$", "array<variant>")
    stage1 = spread(messages).withColumns({"_parts": parts, "_framed": J.is_string_pair_text(value)})
    first, second = F.get(F.col("_parts"), F.lit(0)), F.get(F.col("_parts"), F.lit(1))
    stage2 = stage1.withColumns({
        "_outer_ok": F.coalesce((F.size("_parts") == 2) & J.is_string(first) & J.is_string(second)
                                & F.col("_framed"), F.lit(False)),
        "_rt": F.try_variant_get(first, "$", "string"),
        "_lt": F.try_variant_get(second, "$", "string"),
    })
    stage3 = stage2.withColumns({"_rv": J.parse_lenient(F.col("_rt")), "_lv": J.parse_lenient(F.col("_lt"))})
    stage4 = stage3.withColumns({
        "_any": F.try_variant_get("_rv", "$", "array<variant>"),
        "_rows": F.try_variant_get("_rv", "$", "array<array<variant>>"),
        "_labels": F.try_variant_get("_lv", "$", "array<variant>"),
        "_inner_ok": F.coalesce(J.is_json_array_text(F.col("_rt")) & J.is_json_array_text(F.col("_lt")),
                                F.lit(False)),
    })
    stage5 = stage4.withColumn("_ltexts", F.transform("_labels", lambda y: F.to_json(y)))
    rows, ltexts = F.col("_rows"), F.col("_ltexts")
    inner_ok = F.col("_inner_ok") & F.col("_any").isNotNull() & F.col("_labels").isNotNull()
    width_ok = rows.isNotNull() & F.forall(rows, lambda r: F.size(r) == N_CELLS)
    cells_ok = F.forall(ltexts, _label_ok) & F.forall(rows, _row_valid)
    reason = (F.when(value.isNull(), "null_value")
              .when(~(F.col("_outer_ok") & inner_ok), "bad_json")
              .when(F.size("_any") != F.size("_labels"), "count_mismatch")
              .when(~width_ok, "bad_width")
              .when(~cells_ok, "bad_cell"))
    # As an exploded column, the reason is computed once, after the messages are dealt out.  A filter on a plain column
    # moves down to the scan, with a copy of every parsing step for each of its uses, and runs on the scan's few partitions.
    return (stage5.select("*", F.explode(F.array(reason)).alias("reason"))
            .drop("_parts", "_framed", "_outer_ok", "_rt", "_lt", "_rv", "_lv", "_any", "_inner_ok", "_ltexts"))


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The rejected messages of an already parsed batch (see ``parse_messages``)."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "reason", "value")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """msg_partition, msg_offset, reason and value of every message that cannot be decoded."""
    return rejects_of(parse_messages(messages))


def _typed_cell(row: Column, i: int, name: str, kind: str) -> Column:
    cell = F.get(row, F.lit(i))
    if kind == "long":
        out = F.try_variant_get(cell, "$", "bigint")
    elif kind == "int":
        out = F.try_variant_get(cell, "$", "int")
    elif kind == "string":
        out = F.try_variant_get(cell, "$", "string")
    else:
        out = nan_to_null(F.try_variant_get(cell, "$", "double"))
    return out.alias(name)


def decode_rows(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, labelled rows of every valid message, keyed by partition, offset and position."""
    return rows_of(parse_messages(messages), carry)


def rows_of(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The decoded rows of an already parsed batch (see ``parse_messages``).

    One message carries up to a few thousand rows, so the exploded rows are
    many times the message count; callers that aggregate or write them should
    let the shuffle or writer spread them rather than keep message partitions.
    """
    parsed = parsed.where(F.col("reason").isNull())
    exploded = parsed.select("msg_partition", "msg_offset", *carry,
                             F.posexplode(F.arrays_zip(F.col("_rows").alias("r"), F.col("_labels").alias("y")))
                             .alias("position", "_z"))
    row, label = F.col("_z.r"), F.col("_z.y")
    cells = [_typed_cell(row, i, name, kind) for i, (name, kind) in enumerate(CELL_KINDS)]
    return exploded.select("msg_partition", "msg_offset", *carry, F.col("position").cast("int"), *cells,
                           F.try_variant_get(label, "$", "int").alias(config.LABEL))


def strict_totals(parsed: DataFrame) -> DataFrame:
    """What a drain that stops at a partition's first bad message finds there, from parsed messages.

    Per topic and partition: clean_messages before the stop, stop_offset and reason (null without one), and
    landed_rows: all rows of the partition, or 0 if any partition of the topic stopped.
    """
    keys = ["topic", "msg_partition"]
    place = F.struct("msg_offset", "msg_id")
    outline = parsed.select(*keys, place.alias("place"), "reason",
                            F.when(F.col("reason").isNull(), F.size("_rows")).otherwise(0).alias("n"))
    stops = outline.groupBy(*keys).agg(
        F.min(F.when(F.col("reason").isNotNull(), F.struct("place", "reason"))).alias("stop"), F.sum("n").alias("rows"))
    stopped = F.max(F.col("stop").isNotNull()).over(Window.partitionBy("topic"))
    stops = stops.withColumn("landed_rows", F.when(stopped, 0).otherwise(F.col("rows")).cast("long"))
    clean = F.count_if(F.col("stop").isNull() | (F.col("place") < F.col("stop.place")))
    return (outline.join(stops, keys).groupBy(*keys, "stop", "landed_rows").agg(clean.alias("clean_messages"))
            .select(*keys, "clean_messages", F.col("stop.place.msg_offset").alias("stop_offset"), "stop.reason",
                    "landed_rows"))


def landed_conflicts(rows: DataFrame) -> DataFrame:
    """Ids whose decoded rows differ in a feature or the label: landings, versions, frauds and label_conflict.

    Equal rows are counted first, so an id that many draws repeat reaches the second step as a few versions.
    """
    cells = [name for name, _ in CELL_KINDS]
    versions = rows.groupBy(*cells, config.LABEL).agg(F.count("*").alias("n"))
    label = F.col(config.LABEL)
    return versions.groupBy("id").agg(
        F.sum("n").alias("landings"), F.count("*").alias("versions"),
        F.sum(F.when(label == 1, F.col("n")).otherwise(0)).alias("frauds"),
        (F.min(label) != F.max(label)).alias("label_conflict")).where("versions > 1")


def message_totals(messages: DataFrame) -> DataFrame:
    """Rows and frauds carried by each valid message (0 for an empty one)."""
    parsed = parse_messages(messages).where(F.col("reason").isNull())
    frauds = F.size(F.filter(F.col("_labels"), lambda y: F.try_variant_get(y, "$", "int") == 1))
    return parsed.select("msg_partition", "msg_offset", F.size("_rows").cast("long").alias("n_rows"),
                         frauds.cast("long").alias("n_frauds"))


def _json_text(c: Column) -> Column:
    """JSON text of a scalar column: strings quoted and escaped, null as ``null``."""
    return F.coalesce(F.to_json(c.cast("variant")), F.lit("null"))


def _money_text(c: Column) -> Column:
    """A money cell: the number, or a bare NaN token when missing."""
    return F.coalesce(c.cast("double").cast("string"), F.lit("NaN"))


def row_text(prefix: str = "") -> Column:
    """One row as a JSON array of its 11 positional cells, in message order.

    Missing money is sent as NaN and missing text as an empty string, since readers take no null text.
    """
    parts = []
    for name, kind in CELL_KINDS:
        c = F.col(prefix + name)
        if kind == "money":
            parts.append(_money_text(c))
        elif kind == "string":
            parts.append(_json_text(F.coalesce(c, F.lit(""))))
        else:
            parts.append(F.coalesce(c.cast("long").cast("string"), F.lit("null")))
    return F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))


def pack_messages(rows: DataFrame, message_col: str = "message_no", order_col: str = "id") -> DataFrame:
    """One doubly encoded message per value of ``message_col``: ``[ROWS_JSON, LABELS_JSON]``.

    A message gathers only its own rows, and a message's size is fixed by the
    caller (a draw of at most a few thousand rows), so the per-message
    collect is bounded.  Rows are ordered by ``order_col`` within a message.
    """
    per_row = rows.select(message_col, F.struct(F.col(order_col).alias("k"), row_text().alias("t"),
                                                F.col(config.LABEL).cast("long").alias("y")).alias("_r"))
    grouped = per_row.groupBy(message_col).agg(F.array_sort(F.collect_list("_r")).alias("_rs"))
    rows_json = F.concat(F.lit("["), F.array_join(F.transform("_rs", lambda r: r["t"]), ", "), F.lit("]"))
    labels_json = F.concat(F.lit("["), F.array_join(F.transform("_rs", lambda r: r["y"].cast("string")), ", "),
                           F.lit("]"))
    frauds = F.size(F.filter("_rs", lambda r: r["y"] == 1))
    return grouped.select(F.col(message_col), F.size("_rs").cast("int").alias("n_rows"),
                          frauds.cast("int").alias("n_frauds"),
                          F.to_json(F.array(rows_json, labels_json)).alias("value"))
