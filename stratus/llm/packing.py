"""Packing of token pieces into sequences of one length, by linear grouping and best fit.

How many pieces there are of each length decides everything, and there are at
most ``capacity`` lengths, so the plan is made from that small histogram and
the pieces themselves are placed in parallel by their rank among equals.

The plan follows the linear grouping scheme for bin packing: large lengths are
cut into groups of equal cardinality and rounded up to the longest of their
group, combinations of these few sizes are chosen that fill a sequence best,
actual pieces then take the places of the rounded ones, and small pieces go
where they fit best.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, offsets, slices
from stratus.llm.tokens import shared_encoder
from stratus.session import materialize, small_batches

GROUPS = 256
SMALL_SHARE = 3  # pieces up to capacity / SMALL_SHARE are small
SLICE_ROWS = 100_000
BATCH_ROWS = 2500  # texts that a Python worker gets at a time


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, add ``end_id`` to each and cut those longer than ``capacity`` into pieces.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit).  Only the first piece of a cut document may be shorter than
    ``capacity``.  A null text counts as empty.
    """
    encoder = shared_encoder(docs.sparkSession, vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = encoder()
        for batch in batches:
            row = 0
            for texts in slices(filled(batch.column("text"))):
                ids, ends = run(texts)
                ids, lengths = np.insert(ids, ends[1:], end_id), np.diff(ends) + 1
                counts = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(texts)), counts)
                piece = np.arange(len(doc)) - np.repeat(offsets(counts)[:-1], counts)
                first = lengths - (counts - 1) * capacity
                length = np.where(piece == 0, first[doc], capacity)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                edges = pa.py_buffer((4 * offsets(length)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(texts)).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.Array.from_buffers(pa.binary(), len(doc), [None, edges, pa.py_buffer(ids.astype("<u4"))])],
                    names=["doc_id", "piece", "start", "length", "ids"])
                row += len(texts)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_filling(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """Which of the ``sizes`` (in falling order, ``left`` of each) fill a sequence best, the largest one left included."""
    lead = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[lead]
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    by, before = np.full(room + 1, -1), np.zeros(room + 1, int)
    for i in range(lead, len(sizes)):
        size, n = sizes[i], left[i] - (i == lead)
        for _ in range(min(n, room // size)):
            new = np.flatnonzero(reached[:-size] & ~reached[size:])
            new = new[by[new] != i] if _ == 0 else new
            if not len(new):
                break
            reached[new + size], by[new + size], before[new + size] = True, i, new
        if reached[room]:
            break
    filling, at = Counter([lead]), int(np.flatnonzero(reached)[-1])
    while at:
        filling[int(by[at])] += 1
        at = int(before[at])
    return filling


def plan_places(histogram: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for all pieces, and the number of sequences.

    A place ``(length, rank, sequence, each, offset)`` holds for the pieces of
    that length from that rank on: ``each`` of them lie side by side in every
    sequence from ``sequence`` on, the first at ``offset``.
    """
    places, sequences, taken = [], 0, Counter()
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, how many)

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        places.append((length, taken[length], sequence, each, offset))
        taken[length] += n

    small = capacity // SMALL_SHARE
    large = sorted(((length, n) for length, n in histogram.items() if length > small), reverse=True)
    share = max(1, -(-sum(n for _, n in large) // GROUPS))
    groups: list[deque] = []
    room = 0
    for length, n in large:
        while n:
            if not room:
                groups.append(deque())
                room = share
            step = min(n, room)
            groups[-1].append([length, step])
            n, room = n - step, room - step
    sizes, left = [group[0][0] for group in groups], [sum(n for _, n in group) for group in groups]
    while any(left):
        filling = best_filling(sizes, left, capacity)
        times = min(left[i] // n for i, n in filling.items())
        slots = [i for i, n in sorted(filling.items()) for _ in range(n)]
        for i, n in filling.items():
            left[i] -= n * times
        while times:  # sequences with the same actual lengths form one run
            run = min(times, *(max(1, groups[i][0][1] // n) for i, n in filling.items()))
            offset = 0
            for i in slots:
                step = groups[i][0]
                put(step[0], run, sequences, 1, offset)
                step[1] -= run
                offset += step[0]
                if not step[1]:
                    groups[i].popleft()
            open_at[capacity - offset].append((sequences, run))
            sequences, times = sequences + run, times - run

    rooms = sorted(open_at)
    for length, n in sorted(((length, n) for length, n in histogram.items() if length <= small), reverse=True):
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                free, first, many = capacity, sequences, -(-n // (capacity // length))
                sequences += many
            else:
                free = rooms[at]
                first, many = open_at[free].pop()
                if not open_at[free]:
                    rooms.pop(at)
            each = min(free // length, n)
            full = min(many, n // each)
            put(length, full * each, first, each, capacity - free)
            n -= full * each
            for room, start, count in ((free - each * length, first, full), (free, first + full, many - full)):
                if count and room:
                    if not open_at[room]:
                        bisect.insort(rooms, room)
                    open_at[room].append((start, count))
    return places, sequences


def numbered(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``: numbers from 0 without gaps among the pieces of one length.

    Hashed slices are numbered in parallel and shifted by the counts before
    them, so a length that most pieces share is not one task's work.
    """
    slices_ = 64 + pieces.count() // SLICE_ROWS
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(slices_)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    counts = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    shifts = counts.select("length", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "slice").orderBy(*keys)) - 1
    return (sliced.withColumn("own", own).join(shifts, ["length", "slice"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("slice", "own", "before"))


def pack(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Every row gets a place, the rows of one sequence lie side by side from
    offset 0 on, and few sequences are used.  ``keys`` name the columns that
    tell rows apart; equal rows get places of their own.
    """
    spark = pieces.sparkSession
    with small_batches(spark, BATCH_ROWS):  # the pieces may still have to be cut from whole texts
        pieces = materialize(pieces.drop("sequence_id", "offset", "rank"), "packing")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places, _ = plan_places(histogram, capacity)
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(table)

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table = shared.value
        key = lambda length, rank: (length.astype(np.int64) << 48) + rank
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        _, start, sequence, each, offset = table[np.searchsorted(key(table[:, 0], table[:, 1]), key(length, rank), side="right") - 1].T
        nth = rank - start
        return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], names=["sequence_id", "offset"])

    place.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    at = F.arrow_udf(place, "sequence_id long, offset long")("length", "rank")
    return numbered(pieces, keys).withColumn("at", at).select(*pieces.columns, "at.sequence_id", "at.offset")
