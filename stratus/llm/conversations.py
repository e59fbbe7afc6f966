"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user's and an assistant's turn.  Every turn is kept, given the role
that fits (rerole) or deleted, and empty turns are inserted where needed; the
cheapest way is found by depth-first branch and bound.

Turns are sorted once over all tasks, so a long conversation is sorted by many.
The search sees two letters of each turn, and texts only stream by when the
edits are applied, in the order of the turns.
"""

from __future__ import annotations

import functools
import hashlib
import sys
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import materialize

SPACES = " \t\n\x0b\x0c\r"
FIRST, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far; FIRST: nothing yet
FOLLOWS = {FIRST: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (FIRST, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
MADE = {FIRST: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # by edits that give a turn its role

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing, keeping a truncated one does
NEVER = 1 << 30
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


@functools.lru_cache(maxsize=4096)
def row_edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits ``(initial, cost, next state)`` of a turn, given by the initials of its role and its fault."""
    role, fault = turn
    edits = [("D", DELETE, state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in FOLLOWS[state]:
            edits.append(("K", extra, FOLLOWS[state][role]))
        edits.append(("R", extra + REROLE, MADE[state]))
    return edits


def least_costs(turns: list[str]) -> array:
    """Lower bounds: the least cost of everything from a turn on, for each state before it.

    Four numbers for each turn and for the end, the end's first.
    """
    bounds = array("i")

    def add(costs: list[int]) -> None:
        for _ in range(2):  # after two inserts the state would repeat
            costs = [min(cost, INSERT + costs[MADE[state]]) for state, cost in enumerate(costs)]
        bounds.extend(costs)

    add([0 if state in COMPLETE else NEVER for state in range(4)])
    for turn in reversed(turns):
        later = bounds[-4:]
        add([min([cost + later[after] for _, cost, after in row_edits(turn, state)]) for state in range(4)])
    return bounds


def cheapest_repair(turns: list[str]) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials (D, I, K, R), the first in ASCII order of those that cost as little.

    The search goes down the branch whose cost and lower bound are least and,
    of equal ones, whose initial comes first.  It leaves a branch that must
    cost more than the best repair, or that comes to a turn in a state that a
    prefix as good has reached before.  When no branch is left, the best
    repair is proved.
    """
    bounds, end = least_costs(turns), len(turns)
    best: tuple[int, str | None] = (bounds[4 * end + FIRST], None)  # what can be reached; the edits are still open
    reached = array("i", [NEVER]) * len(bounds)
    path: list[str] = []
    stack = [(0, FIRST, 0, 0, "")]
    while stack:
        at, state, cost, depth, initial = stack.pop()
        node = 4 * (end - at) + state
        if cost + bounds[node] > best[0] or reached[node] <= cost:
            continue
        reached[node] = cost
        del path[depth:]
        path.append(initial)
        if at == end and state in COMPLETE:
            found = (cost, "".join(path))
            best = found if best[1] is None else min(best, found)
            continue
        steps = [("I", INSERT, MADE[state], at)]
        if at < end:
            steps += [(letter, own, after, at + 1) for letter, own, after in row_edits(turns[at], state)]
        branches = [(cost + own + bounds[4 * (end - turn) + after], letter, own, after, turn) for letter, own, after, turn in steps]
        for bound, letter, own, after, turn in sorted(branches, reverse=True):
            if bound <= best[0]:
                stack.append((turn, after, cost + own, depth + 1, letter))
    return best


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls read as a space and ``at``, a number that grows in their order.

    The order is by ``conv_id`` and ``turn``, nulls first; turns of one number by role and text.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(rows.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def faults(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``at`` and ``letters`` of each turn: its role's initial and that of its first fault.

    Faults are blank, duplicate (role and text occurred before) and truncated
    (the last sign ends no sentence); ``-`` means none.
    """
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    seen = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("at")) > 1
    rows = ordered.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("said"),
                          (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), "b").when(seen, "d").when(~F.col("ended"), "t").otherwise("-")
    return rows.select("conv_id", "turn", "at", F.concat(F.rpad("initial", 1, " "), fault).alias("letters"))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation: its ``COUNTS`` and its ``audit``, the initials of the edits in order."""
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string())])

    def report(conv_id: int | None, turns: list[str], numbers: int, first: int | None, last: int | None) -> tuple:
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        found = Counter(turn[1] for turn in turns)
        return conv_id, last - first + 1 - numbers if numbers else 0, found["b"], found["d"], found["t"], illegal, *cheapest_repair(turns)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, current, numbers, first, last = [], None, 0, None, None
        for batch in chain(batches, [None]):
            rows = []
            for conv_id, turn, letters in zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, None, None)]:
                if turns and (conv_id != current or batch is None):
                    rows.append(report(current, turns, numbers, first, last))
                    turns, numbers, first, last = [], 0, None, None
                if letters:
                    current = conv_id
                    turns.append(sys.intern(letters))
                if turn is not None and turn != last:  # turns come in order
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    rows = faults(ordered).repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "turn", "letters")
    return rows.mapInArrow(plan, f"conv_id long, {', '.join(f'{name} long' for name in COUNTS)}, audit string")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain, with the inserted ones: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    A conversation's turns lie in order in one partition.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, state, position = None, "", 0, FIRST, 0
        for batch in chain(batches, [None]):
            out: list[tuple] = []

            def put(role: str | None = None, text: str = "") -> None:
                nonlocal state, position
                state = FOLLOWS[state][role[0]] if role else MADE[state]
                out.append((current, position, role or ROLES[state], text))
                position += 1

            rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, "", None, None)]
            for conv_id, plan, role, text in rows:
                while audit[at:at + 1] == "I":
                    put()
                    at += 1
                if plan is not None:  # the plan comes before the conversation's turns
                    current, audit, at, state, position = conv_id, plan, 0, FIRST, 0
                    continue
                if audit[at] != "D":
                    put(role if audit[at] == "K" else None, text)
                at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=["conv_id", "position", "role", "text"])

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    heads = plans.select("conv_id", F.lit(-1).cast("long").alias("at"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    rows = heads.unionByName(ordered.select("conv_id", "at", F.lit(None).cast("string").alias("audit"), "role", "text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "audit", "role", "text")
    return rows.mapInArrow(edit, "conv_id long, position long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of the lines ``role:text`` of each conversation in ``repaired_turns``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in chain(batches, [None]):
            done: list[tuple] = []
            for conv_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)) if batch else [(None, 0, "", "")]:
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), (pa.int64(), pa.string()))], names=["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The first result has a row for each conversation: ``gaps`` (missing turn
    numbers), the turns that are ``blank``, ``duplicate`` or ``truncated``
    (each turn's first fault counts), ``illegal`` neighbours, the ``cost`` of
    the repair and its ``audit``.  The second one holds the repaired turns.

    A null role or text is read as one space, so such a turn is never kept as
    it is.  Turns without a number come first; turns of one number are ordered
    by role and text.  Turns without a ``conv_id`` form one conversation.
    Other columns are left out.  A task holds about 50 bytes for each turn of
    its longest conversation, but no texts.
    """
    ordered = ordered_turns(turns)
    plans = materialize(plan_repairs(ordered), "repair-plans")
    return plans, repaired_turns(ordered, plans)
