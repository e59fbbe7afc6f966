"""Token ids, their files and their decoding against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratus.llm import byte_bpe, grammar, tokens
from stratus.llm.arrays import slices
from stratus.llm.tokens import BYTE_LEVEL_SPLIT, TextEncoder, encoder_for, read_vocabulary, tokenizer_file
from tests.llm.samples import ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + [prose(i, 40 * i) for i in range(12)]


def library(name: str) -> Tokenizer:
    found = Tokenizer.from_file(tokenizer_file(name))
    found.encode_special_tokens = True
    return found


def tiktoken_encoding() -> tiktoken.Encoding:
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder, whole = TextEncoder(read_vocabulary(tokenizer_file(name))), library(name)
    texts = [text or "" for text in TEXTS]
    ids, ends = encoder(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i]:ends[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab .,'\n\té1ΣS 中"), max_size=30), max_size=5))
def test_any_spacing_encodes_like_whole_texts(texts):
    encoder, whole = encoder_for(read_vocabulary(tokenizer_file("byte_bpe_50k.json"))), library("byte_bpe_50k.json")
    ids, ends = encoder(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_forgetting_pieces_changes_no_ids(name, monkeypatch):
    """The kept pieces are cleared many times over; long texts need several slices."""
    monkeypatch.setattr(tokens, "KEPT_PIECES", 50)
    encoder, whole = TextEncoder(read_vocabulary(tokenizer_file(name))), library(name)
    texts = [prose(i, 3000) for i in range(3)] * 2 + [text or "" for text in ODD_TEXTS]
    found = []
    for part in slices(pa.array(texts), limit=20_000):
        ids, ends = encoder(part)
        found += [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
        assert len(encoder.young) <= 50
    assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_rank_file_encodes_and_decodes_like_tiktoken(spark):
    vocabulary, expected = tokenizer_file("byte_bpe_50k.tiktoken"), tiktoken_encoding()
    docs = documents(spark, TEXTS, ids="clash")
    coded = docs.select("doc_id", "text", byte_bpe.encode_column(spark, "text", vocabulary, with_starts=True).alias("coded"))
    rows = coded.select("*", byte_bpe.decode_column(spark, "coded.ids", vocabulary).alias("bytes"),
                        byte_bpe.round_trip_column(spark, "text", vocabulary).alias("both")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row["text"] or ""
        ids = expected.encode_ordinary(text)
        assert list(row["coded"]["ids"]) == ids
        assert bytes(row["bytes"]) == bytes(row["both"]["decoded"]) == text.encode()
        assert row["both"]["ids"] == row["coded"]["ids"]
        assert list(row["coded"]["starts"]) == expected.decode_with_offsets(ids)[1]


def test_grammar_stands_for_the_ids():
    random = np.random.default_rng(1)
    for ids in (np.zeros(0, np.uint32), np.full(5000, 7, np.uint32), random.zipf(1.5, 30_000).astype(np.uint32) % 300,
                np.tile(random.integers(0, 50_000, 97), 60).astype(np.uint32)):
        symbols, rules, spans, first = grammar.compress(ids)
        assert len(symbols) <= len(ids)
        assert (grammar.expand(symbols, rules, first) == ids).all()
        for start, stop in ((0, 1), (3, 3), (len(ids) // 2, len(ids) // 2 + 50), (max(len(ids) - 1, 0), len(ids))):
            stop = min(stop, len(ids))
            start = min(start, stop)
            assert (grammar.expand_range(symbols, rules, spans, first, start, stop) == ids[start:stop]).all()


def test_token_files_round_trip(spark, scratch):
    docs = documents(spark, TEXTS, ids="clash").repartition(5)
    path, whole = f"{scratch}/tokens", library("word_bpe_49k.json")
    grammar.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = sorted(grammar.read_token_files(spark, path).collect())
    expected = [whole.encode(text or "", add_special_tokens=False).ids + [2] for text in TEXTS]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == expected
    assert [row["start"] for row in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert grammar.read_document(spark, path, 30) == [expected[30]]
    assert grammar.read_document(spark, path, 999) == []
    assert zlib.crc32(np.array(expected[6], "<u4").tobytes()) == zlib.crc32(rows[6]["ids"])


def test_empty_table_gives_empty_files(spark, scratch):
    grammar.write_token_files(documents(spark, []), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert grammar.read_token_files(spark, f"{scratch}/none").count() == 0


def test_rare_pairs_are_counted_once(monkeypatch):
    sort, counted = np.sort, []
    monkeypatch.setattr(grammar.np, "sort", lambda values: counted.append(len(values)) or sort(values))
    ids = np.concatenate([np.arange(5000), np.tile([1, 2, 3, 4, 5, 6, 7, 8], 20)]).astype(np.uint32)
    symbols, rules, _, first = grammar.compress(ids)
    assert np.array_equal(grammar.expand(symbols, rules, first), ids)
    assert len(rules) > 5 and sum(counted[1:]) < len(ids) / 5


def test_shards_expand_each_rule_once(monkeypatch):
    expand, expanded = grammar.expand, []
    monkeypatch.setattr(grammar, "expand", lambda *args: expanded.append(expand(*args)) or expanded[-1])
    random = np.random.default_rng(2)
    phrases = random.integers(0, 90, (40, 12)).astype(np.uint32)
    for ids in (np.zeros(0, np.uint32), np.full(5000, 7, np.uint32), phrases[random.integers(0, 40, 2000)].ravel()):
        expanded.clear()
        assert np.array_equal(grammar.expand_shard(*grammar.compress(ids)), ids)
    assert sum(map(len, expanded)) < len(ids) / 2


def test_long_documents_do_not_swell_a_shard(spark, scratch):
    texts = ["word " * 300_000] * 7
    grammar.write_token_files(documents(spark, texts).coalesce(1), f"{scratch}/long", tokenizer_file("word_bpe_49k.json"), end_id=2)
    lengths = [sum(row["lengths"]) for row in spark.read.parquet(f"{scratch}/long").collect()]
    assert sum(lengths) == 7 * 300_001 and max(lengths) < grammar.SHARD_IDS + 300_001
    assert {len(row["ids"]) for row in grammar.read_token_files(spark, f"{scratch}/long").select("ids").collect()} == {4 * 300_001}
