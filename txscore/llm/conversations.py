"""Repair of damaged conversations by cheapest edits, streamed.

A repaired conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns are kept, given another role, deleted
or inserted.  Rows are dealt by conversation and sorted from the last turn to the first.
A dynamic programme carries, from row to row and batch to batch, the cost of
repairing all later turns from each of four states.  Only the differences between these
costs matter, and they take few values, so every row is one step of a small automaton.
The step's number tells the best move from every state: it is the row's backpointer.
At the first turn the moves are followed forwards.  What a giant conversation keeps until
then is spilled to disk, so no conversation needs to fit in memory.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What an undeleted truncated turn costs besides its edit.
TRUNCATED_COST = 3
# States: before all turns, and behind one of the system, the user and the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Where a kept turn with this initial leads, and where an inserted turn or one with a new role does.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
# Insertions that complete a conversation behind its last turn.
FINISH = ("", INSERT * 2, INSERT, "")
WHITE_SPACE = " \t\n\x0b\f\r"
# Text held per conversation, and per batch handed on, before it goes to disk or out.
HELD_CHARACTERS, BATCH_CHARACTERS, BATCH_ROWS = 1 << 24, 1 << 22, 5000


class RepairSteps:
    """The steps of the dynamic programme, worked out as they are met.

    ``moves[step][state]`` holds the edits up to and with a turn, and the state behind it.  Among equally
    cheap edits the alphabetically least letter comes first.
    """

    END = tuple(COSTS[INSERT] * len(f) for f in FINISH)

    def __init__(self) -> None:
        self.moves: list[list[tuple[str, int]]] = []
        self.known: dict[tuple, tuple[tuple[int, ...], int]] = {}

    def step(self, later: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int]:
        """Costs from each state before a turn, less the smallest, and the step's number; ``later`` are those behind it."""
        key = later, role[:1] if role[:1] in ("s", "u", "a") else "", fault
        if key not in self.known:
            options = [self._options(later, state, *key[1:]) for state in STATES]
            cost = [min(o)[0] for o in options]
            for _ in STATES:
                cost = [min(cost[s], COSTS[INSERT] + cost[NEXT[s]]) for s in STATES]
            for state in STATES:
                if cost[state] == COSTS[INSERT] + cost[NEXT[state]]:
                    options[state].append((cost[state], INSERT, NEXT[state]))
            best = [min((o for o in options[s] if o[0] == cost[s]), key=lambda o: o[1])[1:] for s in STATES]
            moves = []
            for state in STATES:
                letters = ""
                while best[state][0] == INSERT:
                    letters, state = letters + INSERT, NEXT[state]
                moves.append((letters + best[state][0], best[state][1]))
            self.moves.append(moves)
            self.known[key] = tuple(c - min(cost) for c in cost), len(self.moves) - 1
        return self.known[key]

    @staticmethod
    def _options(later: tuple[int, ...], state: int, initial: str, fault: str | None) -> list[tuple[int, str, int]]:
        """Cost, letter and next state of every edit of one turn."""
        options = [(COSTS[DELETE] + later[state], DELETE, state)]
        if fault in (None, "truncated"):
            extra = TRUNCATED_COST if fault else 0
            options.append((COSTS[REROLE] + extra + later[NEXT[state]], REROLE, NEXT[state]))
            if (state, initial) in KEPT:
                options.append((COSTS[KEEP] + extra + later[KEPT[state, initial]], KEEP, KEPT[state, initial]))
        return options


class Turns:
    """Turns of one conversation, put in from the last to the first and taken out in reading order."""

    def __init__(self, held: int) -> None:
        self.held, self.size, self.rows, self.places, self.file = held, 0, [], [], None

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        self.size += len(row[2]) + 100
        if self.size > self.held:
            self.file = self.file or tempfile.TemporaryFile()      # has no name and ends with its task
            self.places.append(self.file.tell())
            pickle.dump(self.rows, self.file, pickle.HIGHEST_PROTOCOL)
            self.rows, self.size = [], 0

    def __iter__(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for place in reversed(self.places):
            self.file.seek(place)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


def follow(turns: Iterable[tuple], steps: RepairSteps) -> Iterator[tuple]:
    """The edits of one conversation in order: position, edit, turn, old role, fault, role, text."""
    state, position = START, 0
    for turn, role, text, fault, step in turns:
        letters, behind = steps.moves[step][state]
        for letter in letters[:-1]:
            state = NEXT[state]
            yield position, letter, None, None, None, ROLES[state], ""
            position += 1
        letter, state = letters[-1], behind
        kept = (None, None) if letter == DELETE else (role if letter == KEEP else ROLES[state], text)
        yield position, letter, turn, role, fault, *kept
        position += 1
    for letter in FINISH[state]:
        state = NEXT[state]
        yield position, letter, None, None, None, ROLES[state], ""
        position += 1


def repair_conversations(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", held: int = HELD_CHARACTERS) -> DataFrame:
    """The cheapest edits that make every conversation well-formed.

    Each turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (its role and text
    stand in an earlier turn), ``truncated`` (its last visible character is none of ".!?").  Blank and
    duplicate turns are deleted.  Among equally cheap repairs, the one with the alphabetically least letters wins.

    Returns one row per edit: ``conv_col``, position (from 0), edit (K, R, D or I), turn, old_role and
    fault of the turn edited (null for an inserted one), and the role and text that it has afterwards (null
    if deleted; an inserted turn's text is empty).  The rows of a conversation follow each other by position.
    Turns without a number come first; turns with equal numbers go by role and text.  Null roles and texts
    count as empty.  Rows without a conversation form one together.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).repartition("conv")
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    # Dealt by conversation already, so this window sorts but doesn't shuffle.
    nth = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    ends = F.right(visible, F.lit(1)).isin(".", "!", "?")
    sorted_rows = rows.select("*", nth.alias("nth")).sortWithinPartitions(
        "conv", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("nth")).select(
        "conv", "turn", "role", "text", F.when(visible == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~ends, "truncated").alias("fault"))
    conv, turn = sorted_rows.schema["conv"].dataType, sorted_rows.schema["turn"].dataType
    schema = T.StructType([T.StructField(conv_col, conv), T.StructField("position", T.LongType()),
                           T.StructField("edit", T.StringType()), T.StructField("turn", turn),
                           *[T.StructField(c, T.StringType()) for c in ("old_role", "fault", "role", "text")]])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        steps = RepairSteps()
        waiting, costs, owner = Turns(held), steps.END, None
        for batch in batches:
            for own, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != owner:
                    yield from ((owner, *edit) for edit in follow(waiting, steps))
                    waiting, costs, owner = Turns(held), steps.END, own
                costs, step = steps.step(costs, role, fault)
                waiting.add((turn, role, text, fault, step))
        yield from ((owner, *edit) for edit in follow(waiting, steps))

    arrow = to_arrow_schema(schema)
    return sorted_rows.mapInArrow(lambda batches: in_batches(repaired(batches), arrow), schema)


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered into batches of bounded size."""
    def batch(part: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema, strict=True)], schema=schema)

    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-1] or "")
        if size > BATCH_CHARACTERS or len(part) == BATCH_ROWS:
            yield batch(part)
            part, size = [], 0
    if part:
        yield batch(part)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``'s result, taken as it comes, without a shuffle.

    gaps: turn numbers missing between the first and the last; blank, duplicate and truncated: turns with
    that fault; illegal: neighbouring turns whose old roles can't follow each other; cost of all edits; audit: their
    letters; repaired_sha256: of the repaired conversation, "role:text" per line.
    """
    conv = edits.schema.fields[0]
    schema = T.StructType([conv, *[T.StructField(c, T.LongType()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def summary() -> tuple:
            gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
            return (owner, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                    "".join(letters), digest.hexdigest())

        letters: list[str] = []
        for batch in batches:
            for own, position, edit, turn, old, fault, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if letters:
                        yield summary()
                    owner, letters, turns, distinct, illegal, cost = own, [], [], 0, 0, 0
                    faults, before, digest, mark = Counter(), None, hashlib.sha256(), ""
                letters.append(edit)
                cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                if edit != INSERT:
                    faults[fault] += 1
                    illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                    before = old[:1]
                    if turn is not None and (not turns or turn != turns[-1]):
                        turns, distinct = [*turns[:1], turn], distinct + 1
                if edit != DELETE:
                    digest.update(f"{mark}{role}:{text}".encode())
                    mark = "\n"
        if letters:
            yield summary()

    arrow = to_arrow_schema(schema)
    return edits.mapInArrow(lambda batches: in_batches(summaries(batches), arrow), schema)
