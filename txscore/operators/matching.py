"""First-come matching of later to earlier events of the same amount.

Every opener (a transfer) takes the first closer (a cash-out) of exactly its amount that follows within a
number of steps and that no earlier opener took.  So closers go to the opener that has waited longest, and
what one step hands to the next is only how many openers of which step still wait.  Steps are therefore
summed up in parallel; a small row per amount and step is passed through in order; and its outcome tells
every event its number among the matched ones, by which openers and closers are joined.  However many events share
one amount, no task holds more of them than those of one step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_TOTALS = ("amount", "step", "openers", "closers", "deficit")
OUTCOME = "amount double, step int, waiting long, matched long, openers_before long, closers_before long"


def pass_queue(steps: Iterator[tuple], span: int) -> Iterator[tuple]:
    """Outcome per amount and step, from their totals in order.

    Yields amount, step, openers waiting from earlier steps, openers of this step that will be matched, and the
    numbers of openers and closers matched before.
    """
    amount, waiting, pending, openers_before, closers_before = None, deque(), deque(), 0, 0

    def settle(until: int | None) -> Iterator[tuple]:
        """Steps whose openers are all matched or too old, first to last."""
        nonlocal openers_before
        while pending and (until is None or pending[0]["left"] == 0 or pending[0]["step"] < until):
            p = pending.popleft()
            yield amount, p["step"], p["waiting"], p["matched"], openers_before, p["closers_before"]
            openers_before += p["matched"]

    for own, step, openers, closers, deficit in steps:
        if own != amount:
            yield from settle(None)
            amount, openers_before, closers_before = own, 0, 0
            waiting.clear()
        while waiting and waiting[0]["step"] < step - span:
            waiting.popleft()
        before = sum(p["left"] for p in waiting)
        used = closers - max(0, deficit - before)
        this = {"step": step, "waiting": before, "left": openers, "matched": 0, "closers_before": closers_before}
        waiting.append(this)
        pending.append(this)
        closers_before += used
        for p in waiting:
            taken = min(used, p["left"])
            p["left"] -= taken
            p["matched"] += taken
            used -= taken
        while waiting and waiting[0]["left"] == 0:
            waiting.popleft()
        yield from settle(step - span)
    yield from settle(None)


def match_in_order(events: DataFrame, opens: Column, span: int) -> DataFrame:
    """Match openers to later closers of the same amount at most ``span`` steps on.

    ``events`` has row_seq (unique), step and amount; rows where ``opens`` is false close.  They are ordered by step,
    then row_seq.  Returns one row per opener: opener and closer (their row_seq), amount, and the steps of both; closer
    and closer_step are null without a match.
    """
    rows = events.select("row_seq", "step", "amount", opens.alias("opens"))
    inside = Window.partitionBy("amount", "step").orderBy("row_seq")
    # How many more closers than openers of the step came up to each row, and at most so far.
    excess = F.sum(F.when(F.col("opens"), -1).otherwise(1)).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("excess", excess)
    totals = rows.groupBy("amount", "step").agg(
        F.count_if("opens").alias("openers"), F.count_if(~F.col("opens")).alias("closers"),
        F.greatest(F.max("excess"), F.lit(0)).alias("deficit"))

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        part = []
        for row in pass_queue(steps(), span):
            part.append(row)
            if len(part) == 10_000:
                yield as_batch(part)
                part = []
        if part:
            yield as_batch(part)

    def as_batch(part: list[tuple]) -> pa.RecordBatch:
        types = [pa.float64(), pa.int32(), *[pa.int64()] * 4]
        names = ["amount", "step", "waiting", "matched", "openers_before", "closers_before"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    outcome = (totals.select(*STEP_TOTALS).repartition("amount").sortWithinPartitions("amount", "step")
               .mapInArrow(outcomes, OUTCOME))
    told = rows.join(outcome, ["amount", "step"])
    # A closer finds no opener where the excess reaches a new height above those that waited.
    height = F.greatest(F.max("excess").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("waiting"), F.lit(0))
    lower = F.greatest(F.coalesce(F.max("excess").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       - F.col("waiting"), F.lit(0))
    nth = F.row_number().over(Window.partitionBy("amount", "step", "opens").orderBy("row_seq"))
    told = told.withColumns({"nth": nth, "unmet": height, "unmet_before": lower})
    openers = told.where("opens").select(
        F.col("row_seq").alias("opener"), "amount", F.col("step").alias("opener_step"),
        F.when(F.col("nth") <= F.col("matched"), F.col("openers_before") + F.col("nth")).alias("number"))
    closers = told.where(~F.col("opens") & (F.col("unmet") == F.col("unmet_before"))).select(
        F.col("row_seq").alias("closer"), "amount", F.col("step").alias("closer_step"),
        (F.col("closers_before") + F.col("nth") - F.col("unmet")).alias("number"))
    return openers.join(closers, ["amount", "number"], "left").drop("number")
