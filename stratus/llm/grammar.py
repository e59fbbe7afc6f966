"""Token-id files compressed by Re-Pair grammars.

Documents are encoded in ascending id order and cut into shards of about a
million token ids.  Within a shard, pairs of ids that occur often are replaced
by new symbols, round after round; the file keeps the rules and how many ids
each rule stands for, so that any document can be decoded without the rest.

A file is a Parquet dataset with one row for each shard, written by Spark, so
a write is complete or absent even when executors are lost:

* ``part``, ``start``: the writing partition, and the ids before the shard in it,
* ``doc_ids``, ``lengths``: the documents and their numbers of ids,
* ``symbols``: little-endian unsigned 32-bit symbols; ids are below ``first_rule``,
* ``rules``: pairs of symbols; rule ``i`` defines the symbol ``first_rule + i``,
* ``spans``: how many ids each rule stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, gather_runs, offsets, slices
from stratus.llm.tokens import shared_encoder
from stratus.session import LARGE_ROWS

SHARD_IDS = 1 << 20
FEWEST_USES = 4  # of a pair that becomes a rule: a rule takes three words in the file
SLOTS = 1 << 18
TEXT_BYTES = 12 << 20  # encoded at once: each distinct word of them is looked up once

SHARD_SCHEMA = ("part long, start long, doc_ids array<long>, lengths array<int>, first_rule int, "
                "symbols binary, rules binary, spans binary")
WORD = np.dtype("<u4")


def slot_of(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int32)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules, spans and the first rule's symbol of a grammar that stands for ``ids``.

    Every round counts all neighbouring pairs and replaces the frequent ones
    together; where occurrences overlap, every second one is replaced.  The
    last round finds no pair left that a rule would pay for.  A pair never
    gets more occurrences once both symbols exist, so those too rare in one
    round are not counted again.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, spans = ids.astype(WORD), [np.zeros((0, 2), WORD)], np.ones(first, WORD)
    newest, hopeful = 0, np.zeros(SLOTS, bool)  # the last round's first new symbol, and slots of its frequent pairs
    while len(symbols) > FEWEST_USES:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slots, new = slot_of(pairs), symbols >= newest
        ordered = np.sort(pairs[new[:-1] | new[1:] | hopeful[slots]])
        if not len(ordered):
            break
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        frequent = ordered[edges[:-1][np.diff(edges) >= FEWEST_USES]]
        hopeful = np.zeros(SLOTS, bool)
        hopeful[slot_of(frequent)] = True
        at = np.zeros(0, np.int64)
        while len(frequent) and not len(at):
            rule_in = np.full(SLOTS, -1, np.int32)  # pairs that share a slot take turns over the rounds
            rule_in[slot_of(frequent)] = np.arange(len(frequent), dtype=np.int32)
            rule = rule_in[slots]
            at = np.flatnonzero(rule >= 0)
            at = at[frequent[rule[at]] == pairs[at]]
            fresh = np.concatenate([[True], np.diff(at) > 1])
            run_start = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
            at = at[(at - run_start) % 2 == 0]
            used = np.bincount(rule[at], minlength=len(frequent)) >= FEWEST_USES // 2
            at = at[used[rule[at]]]
            if not len(at):  # all of them overlap; the pairs that shared their slots remain
                frequent = np.delete(frequent, rule_in[rule_in >= 0])
        if not len(at):
            break
        newest = len(spans)
        number = newest + np.cumsum(used) - 1
        made = frequent[used]
        made = np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], axis=1).astype(WORD)
        rules.append(made)
        spans = np.concatenate([spans, spans[made].sum(axis=1, dtype=WORD)])
        symbols[at] = number[rule[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
    return symbols, np.concatenate(rules), spans[first:], first


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (composed := symbols >= first).any():
        ends = offsets(1 + composed.astype(np.int64))
        out = np.empty(ends[-1], WORD)
        out[ends[:-1]] = symbols
        at = ends[:-1][composed]
        parts = rules[symbols[composed] - first]
        out[at], out[at + 1] = parts[:, 0], parts[:, 1]
        symbols = out
    return symbols


def expand_shard(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first: int) -> np.ndarray:
    """As :func:`expand`, for many symbols: each rule is expanded once and copied to wherever it is used."""
    lengths = np.concatenate([np.ones(first, np.int64), spans])
    flat = expand(np.arange(first + len(rules), dtype=WORD), rules, first)
    return gather_runs(flat, offsets(lengths)[symbols], lengths[symbols])


def expand_range(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop`` alone: only the symbols that cover them are expanded."""
    ends = offsets(np.where(symbols < first, 1, np.append(spans, 1)[np.maximum(symbols.astype(np.int64) - first, -1)]))
    low = int(np.searchsorted(ends, start, side="right")) - 1
    high = int(np.searchsorted(ends, stop, side="left"))
    return expand(symbols[low:high], rules, first)[start - ends[low]:stop - ends[low]]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each document and write the grammar shards to ``path``.

    A null text counts as empty; rows with equal or null ids are kept next to
    each other; other columns are left out.
    """
    encoder = shared_encoder(docs.sparkSession, vocabulary)
    schema = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("first_rule", pa.int32()), ("symbols", pa.binary()),
                        ("rules", pa.binary()), ("spans", pa.binary())])

    def shard(part: int, start: int, doc_ids: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        symbols, rules, spans, first = compress(np.concatenate(ids))
        row = [part, start, pa.concat_arrays(doc_ids).to_pylist(), np.concatenate(lengths), first,
               symbols.tobytes(), rules.tobytes(), spans.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, schema.types)], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, part, start, size, held = encoder(), TaskContext.get().partitionId(), 0, 0, ([], [], [])
        for batch in batches:
            doc_ids = batch.column("id")
            for texts in slices(filled(batch.column("text")), TEXT_BYTES):
                ids, ends = encode_texts(texts)
                ids = np.insert(ids, ends[1:], end_id)
                ends += np.arange(len(ends))
                at = 0
                while at < len(texts):  # documents that fill the shard
                    stop = min(int(np.searchsorted(ends, ends[at] + SHARD_IDS - size)), len(texts))
                    for kept, new in zip(held, (doc_ids.slice(at, stop - at), np.diff(ends[at:stop + 1]), ids[ends[at]:ends[stop]])):
                        kept.append(new)
                    size += ends[stop] - ends[at]
                    at = stop
                    if size >= SHARD_IDS:
                        yield shard(part, start, *held)
                        start, size, held = start + size, 0, ([], [], [])
                doc_ids = doc_ids.slice(len(texts))
        if held[0]:
            yield shard(part, start, *held)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, SHARD_SCHEMA).write.options(**LARGE_ROWS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit ids)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row a partition
    shards = shards.join(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch.column(name)[row] for name in batch.schema.names}
                symbols, rules, spans = (np.frombuffer(part[name].as_buffer(), WORD) for name in ("symbols", "rules", "spans"))
                ids = expand_shard(symbols, rules.reshape(-1, 2), spans, part["first_rule"].as_py())
                ends = offsets(part["lengths"].values.to_numpy())
                edges = pa.py_buffer((4 * ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_ids"].values, pa.array(part["base"].as_py() + ends[:-1]),
                     pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, edges, pa.py_buffer(ids)])],
                    names=["doc_id", "start", "ids"])

    columns = [(F.col("before") + F.col("start")).alias("base"), "doc_ids", "lengths", "first_rule", "symbols", "rules", "spans"]
    return shards.select(*columns).mapInArrow(decode, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of the documents with this id, decoded alone from their shards."""
    found = []
    for row in spark.read.schema(SHARD_SCHEMA).parquet(path).filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).toLocalIterator():
        symbols, rules, spans = (np.frombuffer(row[name], WORD) for name in ("symbols", "rules", "spans"))
        ends = offsets(np.array(row["lengths"]))
        found += [expand_range(symbols, rules.reshape(-1, 2), spans, row["first_rule"], ends[i], ends[i + 1]).tolist()
                  for i, other in enumerate(row["doc_ids"]) if other == doc_id]
    return found
