"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

Fingerprints that differ in few bits agree in whole blocks of bits, so each is
looked up by pairs of blocks and compared only with those that share a pair.
The comparison keeps 64 fingerprints side by side as 64 planes of bits: a few
word operations count the differing bits of all 64 at once, and a word is left
as soon as every fingerprint in it is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, slices
from stratus.operators.graph import connected_components
from stratus.session import materialize

SEED = 42
HASHES_AT_ONCE = 1 << 16
BUCKET_ROWS = 2048  # larger buckets are compared part by part
ROWS_AT_ONCE = 1 << 13
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, ASCII letters in lower case; zero without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # splits at ASCII white space only
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    starts = list(accumulate((len(word) + 1 for word in found), initial=0))
    n = max(len(found) - words + 1, 1)
    ends = starts[min(words, len(found)):]
    counts = np.zeros(64, np.int64)
    for low in range(0, n, HASHES_AT_ONCE):
        high = min(low + HASHES_AT_ONCE, n)
        hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts[low:high], ends[low:high])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, words: int) -> Column:
    """The 64-bit fingerprint of a text column as a (signed) long; bit i is set if it is in over half of the hashes."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(text, words) for own in slices(filled(texts)) for text in own.to_pylist()], np.uint64).view(np.int64))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane b holds bit b of all fingerprints, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near_in_word(planes: np.ndarray, word: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``prints`` a mask of the fingerprints in its ``word`` that differ in at most ``radius`` bits."""
    out, rows = np.zeros(len(prints), np.uint64), np.arange(len(prints))
    counters = np.zeros((radius.bit_length() + 1, len(prints)), np.uint64)  # the last one holds overflows
    for plane in range(64):
        carry = planes[plane, word] ^ np.where((prints >> np.uint64(plane)) & np.uint64(1), ONES, np.uint64(0))
        for counter in counters[:-1]:
            carry, counter[:] = counter & carry, counter ^ carry
        counters[-1] |= carry
        if plane % 8 == 7:
            above, equal = counters[-1].copy(), np.full(len(rows), ONES)
            for bit in range(len(counters) - 2, -1, -1):
                if radius >> bit & 1:
                    equal &= counters[bit]
                else:
                    above |= equal & counters[bit]
                    equal &= ~counters[bit]
            alive = above != ONES
            if plane == 63:
                out[rows] = ~above
            elif not alive.all():
                rows, word, prints, counters = rows[alive], word[alive], prints[alive], counters[:, alive]
    return out


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows one label, the smallest row that they reach."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = jumped


def link_groups(prints: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """The first row that each row reaches within its group over steps of at most ``radius`` bits.

    Rows of a group lie side by side.
    """
    n = len(prints)
    planes, labels, rows = bit_planes(prints), np.arange(n), np.arange(n)
    edges = np.append(np.flatnonzero(np.diff(groups)) + 1, n)
    end = edges[np.searchsorted(edges, rows, side="right")]
    word = rows // 64
    while len(rows := rows[word[rows] * 64 < end[rows]]):
        for low in range(0, len(rows), ROWS_AT_ONCE):
            own = rows[low:low + ROWS_AT_ONCE]
            near = near_in_word(planes, word[own], prints[own], radius)
            hits = np.flatnonzero(near)
            bits = np.unpackbits(near[hits].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            left, bit = np.nonzero(bits)
            left = own[hits[left]]
            right = word[left] * 64 + bit
            later = (right > left) & (right < end[left])
            join_labels(labels, left[later], right[later])
        word[rows] += 1
    return labels


def block_keys(value: Column, radius: int) -> Column:
    """Keys of which fingerprints within ``radius`` bits share one at least: all pairs of ``radius + 2`` blocks."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), F.lit(j), part[i], part[j]) for i, j in combinations(range(blocks), 2)])


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the ``id`` values of distinct fingerprints ``value`` that connect all within ``radius`` bits.

    Large buckets are divided into parts, and each pair of parts is compared on its own.
    """
    keyed = prints.select("id", "value", F.explode(block_keys(F.col("value"), radius)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > BUCKET_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / BUCKET_ROWS), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.col("other")
    groups = (keyed.join(large, "key", "left").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("id", "value", F.xxhash64("key", F.least("own", other), F.greatest("own", other)).alias("group")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)  # rows of a group that may go on in the next batch
        for batch in chain(batches, [None]):
            ready = held.shape[1]
            if batch is not None:
                new = np.stack([batch.column(name).to_numpy() for name in ("id", "value", "group")])
                held = np.concatenate([held, new], axis=1)
                ready = int(np.append(-1, np.flatnonzero(np.diff(held[2])))[-1]) + 1
            if ready:
                ids, values, group = held[:, :ready]
                first = link_groups(values.view(np.uint64), group, radius)
                linked = np.flatnonzero(first != np.arange(ready))
                held = held[:, ready:]
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first[linked]])], names=["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, radius: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that links reach.  Texts without
    words (null, empty) have the fingerprint zero and are linked like others.
    Rows without an id get a fingerprint but no component; a repeated id is
    listed as often as it occurs.  Other columns are left out.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(text_column, words).alias("value"))
    rows = materialize(rows, "fingerprints")
    prints = materialize(rows.filter("doc_id IS NOT NULL").groupBy("value").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = connected_components(links(prints, radius))
    classes = prints.join(found, "id", "left").select("value", F.coalesce("component", "id").alias("component_id"))
    return rows.join(classes, "value", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int, radius: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of linked documents the one with the smallest id stays.

    Rows that repeat an id count as copies too, and one of them stays; rows
    without an id can't be told apart and all stay.  The columns are those of ``docs``.
    """
    found = near_duplicates(docs, words, radius, id_column, text_column)
    surplus = materialize(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("__copy")).distinct(), "near-copies")
    kept = docs.join(surplus, F.col(id_column) == F.col("__copy"), "left_anti")
    repeated = docs.groupBy(id_column).count().filter(f"count > 1 AND `{id_column}` IS NOT NULL").limit(1)
    if repeated.isEmpty():
        return kept
    return kept.filter(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionByName(kept.filter(F.col(id_column).isNull()))
