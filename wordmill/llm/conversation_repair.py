"""Repair of conversation structure at the least cost.

A conversation should hold an optional system turn and then user and assistant
turns in alternation, ending with the assistant, or nothing at all.  The repair
keeps, relabels, deletes and inserts turns:

====== =====================================  ====
letter edit                                   cost
====== =====================================  ====
``K``  keep the turn                          0
``R``  relabel it as user or assistant        3
``D``  delete it                              4
``I``  insert an empty user or assistant turn 3
====== =====================================  ====

Blank turns and repeats of an earlier turn must go; a truncated turn that stays
costs 3 more.  Of all cheapest repairs, the one whose letters come first in ASCII
order is taken.  From each state a letter leads to one next state only, so the
letters alone fix the repaired conversation.

The plan is found by Hirschberg's divide and conquer.  Four states describe what
stands so far (nothing, a system, a user or an assistant turn).  Costs forward
from the start and backward from the end meet in the middle; the cheapest
crossing, and among equals the one reached by the first letters, splits the
conversation into two independent halves.  That takes one byte per turn and a
few numbers per level, so conversations of any length can be planned.

Turns are ordered by number (nulls first), then by role and text digest; rows
with the same content are told apart by nothing.  Rows without a conversation id
form one conversation.  A null role or text counts as empty, and a role that
starts with none of ``s``, ``u``, ``a`` can't be kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.workers import prepare_workers

KEEP, RELABEL, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
SPACE = " \t\n\x0b\f\r"
ALTERNATING = {"su", "ua", "au"}
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")

# A turn is one character: its role's initial (``-`` for other roles), upper case (``_``) if truncated,
# ``!`` if it must go.  ``.`` stands behind the last turn.


def _after(state: int) -> int:
    """The state after a user or assistant turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _moves(turn: str) -> list[list[tuple[int, str, int]]]:
    """For every state, the ways past a turn: cost, letters and next state."""
    out = []
    for start in range(4):
        ways, state = [], start
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            if turn == ".":
                if state in (NOTHING, ASSISTANT):
                    ways.append((cost, letters, NOTHING))
            else:
                ways.append((cost + DELETE, letters + "D", state))
                if turn != "!":
                    extra = TRUNCATED if turn in "SUA_" else 0
                    ways.append((cost + RELABEL + extra, letters + "R", _after(state)))
                    if turn in "uU" and _after(state) == USER or turn in "aA" and _after(state) == ASSISTANT:
                        ways.append((cost + KEEP + extra, letters + "K", _after(state)))
                    if turn in "sS" and state == NOTHING:
                        ways.append((cost + KEEP + extra, letters + "K", SYSTEM))
            state = _after(state)
        out.append(ways)
    return out


# A forward vector holds, per state, the cost above the cheapest state's and the place of its first letters among
# the four (None: out of reach).  Letters that lead to different states differ before either ends, so places suffice.

@lru_cache(1 << 16)
def _forward(vector: tuple, turn: str) -> tuple:
    best: dict[int, tuple] = {}
    for state, reached in enumerate(vector):
        if reached:
            for cost, letters, after in _moves(turn)[state]:
                way = (reached[0] + cost, reached[1], letters)
                best[after] = min(best.get(after, way), way)
    least = min(cost for cost, _, _ in best.values())
    places = sorted(best, key=lambda state: best[state][1:])
    return tuple((best[s][0] - least, places.index(s)) if s in best else None for s in range(4))


@lru_cache(1 << 16)
def _backward(vector: tuple, turn: str) -> tuple:
    costs = [min((cost + vector[after] for cost, _, after in ways if vector[after] is not None), default=None)
             for ways in _moves(turn)]
    least = min(cost for cost in costs if cost is not None)
    return tuple(None if cost is None else cost - least for cost in costs)


def plan(turns: str) -> str:
    """The edits of the cheapest repair, one letter each, in order."""
    turns += "."
    letters, halves = [], [(0, len(turns), NOTHING, NOTHING)]
    while halves:
        first, end, start, goal = halves.pop()
        if end - first == 1:
            letters.append(min((cost, way) for cost, way, after in _moves(turns[first])[start] if after == goal)[1])
            continue
        middle = (first + end) // 2
        ahead = tuple((0, 0) if s == start else None for s in range(4))
        for i in range(first, middle):
            ahead = _forward(ahead, turns[i])
        behind = tuple(0 if s == goal else None for s in range(4))
        for i in range(end - 1, middle - 1, -1):
            behind = _backward(behind, turns[i])
        crossing = min((ahead[s][0] + behind[s], ahead[s][1], s) for s in range(4) if ahead[s] and behind[s] is not None)[2]
        halves += [(middle, end, crossing, goal), (first, middle, start, crossing)]
    return "".join(letters)


def plan_cost(turns: str, letters: str) -> int:
    """What a plan costs."""
    price = {"K": KEEP, "R": RELABEL, "D": DELETE, "I": INSERT}
    handled = iter(turns)
    return sum(price[x] + (TRUNCATED if x != "I" and next(handled) in "SUA_" and x != "D" else 0) for x in letters)


def turn_facts(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text`` and what the plan needs to know of them."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text")).select(
        "*", F.unhex(F.md5(text)).alias("digest"), initial.alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"))


ORDER = ["conv_id", "turn", "role", "digest"]


def _together(rows: DataFrame, *last: str) -> DataFrame:
    """Rows of a conversation in one partition and in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *last)


class _Conversation:
    """What is kept of a conversation while its turns pass by: counts and a character per turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.numbers = conv_id, [], 0
        self.first = self.last = self.initial = None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None and self.initial + initial not in ALTERNATING:
            self.counts["illegal"] += 1
        self.initial = initial
        if fault:
            self.counts[fault] += 1
        kind = initial if initial and initial in "sua" else "-"
        self.turns.append("!" if fault in ("blank", "duplicate") else (kind.upper() if kind != "-" else "_") if fault else kind)

    def report(self) -> tuple:
        turns = "".join(self.turns)
        letters = plan(turns)
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.counts.values(), plan_cost(turns, letters), letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1000, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches that stay small however long their last column is."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or "")
        if len(held) >= most or size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _reported(schema: pa.Schema):
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, unseen = None, False
        for conv_id, turn, initial, fault, is_row in _rows(batches):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current.report()
                current = _Conversation(conv_id)
            if is_row:
                current.add(turn, initial, fault if fault == "blank" or unseen else "duplicate")
            unseen = not is_row
        if current:
            yield current.report()

    return lambda batches: _batches(reports(batches), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair and the edits (``audit``).

    ``gaps`` counts the turn numbers missing between the first and the last.
    Every turn counts for its first fault only: blank, ``duplicate`` (role and text
    of an earlier turn), truncated.  ``illegal`` counts neighbours whose roles
    can't follow each other.

    The first of equal turns is found by an aggregation that combines before it
    shuffles.  It travels as a marker row that sorts right before that turn, so
    no task ever holds a conversation's texts or digests.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare_workers(turns.sparkSession)
    facts = turn_facts(turns).select(*ORDER, "initial", "fault", F.lit(True).alias("is_row"))
    # min() passes over nulls, which come first
    number = F.when(F.count_if(F.col("turn").isNull()) == 0, F.min("turn"))
    markers = facts.groupBy("conv_id", "role", "digest").agg(number.alias("turn")).select(
        *ORDER, F.lit("").alias("initial"), F.lit(None).cast("string").alias("fault"), F.lit(False).alias("is_row"))
    stream = _together(facts.unionByName(markers), "turn", "role", "digest", "is_row")
    schema = to_arrow_schema(StructType.fromDDL(REPORT))
    return stream.select("conv_id", "turn", "initial", "fault", "is_row").mapInArrow(_reported(schema), REPORT)


REPAIRED = "conv_id long, place long, role string, text string"


def _repaired(schema: pa.Schema):
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        letters, at, state, place = "", 0, NOTHING, 0

        def inserted(conv_id):
            nonlocal at, state, place
            while at < len(letters) and letters[at] == "I":
                at, state, place = at + 1, _after(state), place + 1
                yield conv_id, place, NAMES[state], ""

        for conv_id, audit, role, text in _rows(batches):
            if audit is not None:  # comes before the conversation's turns
                letters, at, state, place = audit, 0, NOTHING, 0
                yield from inserted(conv_id)
                continue
            edit, at = letters[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role.startswith("s") else _after(state)
                place += 1
                yield conv_id, place, role if edit == "K" else NAMES[state], text
            yield from inserted(conv_id)

    return lambda batches: _batches(repaired(batches), schema)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``conv_id``, ``place`` from 1, ``role``, ``text``.

    ``report`` is that of the same turns.  The turns pass through the workers one
    by one, behind their conversation's edits, so a conversation may be of any
    length.  Each lies whole and in order in one partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare_workers(turns.sparkSession)
    rows = turn_facts(turns).select(*ORDER, F.lit(None).cast("string").alias("audit"), "text", F.lit(1).alias("side"))
    edits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit(None).cast("binary").alias("digest"),
                          "audit", F.lit("").alias("text"), F.lit(0).alias("side"))
    stream = _together(edits.unionByName(rows), "side", "turn", "role", "digest")
    return stream.select("conv_id", "audit", "role", "text").mapInArrow(_repaired(to_arrow_schema(StructType.fromDDL(REPAIRED))), REPAIRED)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "repaired_sha256"]
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in _rows([batch]):
            if place == 1:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode("utf-8", "replace"))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, ``role:text`` joined by newlines; empty ones give no row.

    Takes the result of ``repaired_turns`` as it is: a digest needs the turns in order.
    """
    return repaired.mapInArrow(_digested, "conv_id long, repaired_sha256 string")
