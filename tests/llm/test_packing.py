"""Packed sequences: nothing lost, no overlap, few sequences."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratus.llm import packing
from stratus.llm.tokens import tokenizer_file
from tests.llm.samples import ODD_TEXTS, documents, prose


def filled_sequences(rows, capacity: int) -> int:
    """Number of sequences, after checking that each is filled from 0 without gaps."""
    found = defaultdict(list)
    for row in rows:
        found[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in found.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(found)


def plan_rows(histogram: dict[int, int], capacity: int) -> tuple[list[dict], int]:
    places, sequences = packing.plan_places(histogram, capacity)
    places.sort()
    rows = []
    for i, (length, rank, sequence, each, offset) in enumerate(places):
        after = places[i + 1][1] if i + 1 < len(places) and places[i + 1][0] == length else histogram[length]
        rows += [{"length": length, "sequence_id": sequence + k // each, "offset": offset + k % each * length} for k in range(after - rank)]
    return rows, sequences


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=120))
def test_plan_places_every_length_once(lengths):
    histogram = dict(Counter(lengths))
    rows, sequences = plan_rows(histogram, 64)
    assert Counter(row["length"] for row in rows) == histogram
    assert filled_sequences(rows, 64) == sequences
    assert sequences <= 1 + 1.5 * -(-sum(lengths) // 64)


def test_plan_uses_few_sequences():
    lengths = np.minimum(np.random.default_rng(2).lognormal(6, 1, 40_000).astype(int) + 1, 2048)
    _, sequences = plan_rows(dict(Counter(lengths.tolist())), 2048)
    assert sequences <= 1.01 * -(-int(lengths.sum()) // 2048)


@pytest.mark.parametrize("texts", [[], ODD_TEXTS + [prose(i, 30 * i) for i in range(20)] + [prose(1, 50)] * 40])
def test_documents_are_cut_and_packed_whole(spark, texts):
    capacity, whole = 128, Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = packing.cut_documents(documents(spark, texts, length="clash"), tokenizer_file("byte_bpe_50k.json"), 0, capacity)
    rows = packing.pack(pieces, capacity, ["doc_id", "piece"]).collect()
    filled_sequences(rows, capacity)
    by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        own = by_doc[row["doc_id"]]
        assert row["piece"] == 0 or row["length"] == capacity
        assert row["start"] == len(own)
        own += np.frombuffer(row["ids"], "<u4").tolist()
    assert dict(by_doc) == {i: whole.encode(text or "", add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}


def test_pieces_are_cut_from_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(batch)] * len(batch))], names=["id", "length"])

    pieces = spark.range(6000, numPartitions=1).mapInArrow(sizes, "id long, length long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    packed = packing.pack(pieces, 10_000, keys=["id"])
    assert packed.count() == 6000
    assert packed.agg({"length": "max"}).first()[0] <= packing.BATCH_ROWS
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
