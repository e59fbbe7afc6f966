"""SimHash fingerprints and groups against plain comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from stratus.llm import simhash
from stratus.operators.graph import connected_components
from tests.llm.samples import ODD_TEXTS, documents, prose


def plain_fingerprint(text: str | None, n: int) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], radius: int) -> list[int]:
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_bit_slices_find_exactly_the_near_fingerprints():
    random = np.random.default_rng(3)
    prints = random.integers(0, 2**63, 200, dtype=np.uint64)
    near = prints.copy()
    for i in range(200):
        near[i] ^= sum(np.uint64(1) << np.uint64(bit) for bit in random.choice(64, i % 8 + 1, replace=False))
    prints = np.concatenate([prints, near])
    planes = simhash.bit_planes(prints)
    for radius in (0, 1, 3, 4, 7):
        for word in range(len(prints) // 64 + 1):
            mask = simhash.near_in_word(planes, np.full(len(prints), word), prints, radius)
            for bit, other in enumerate(prints[64 * word:64 * word + 64]):
                assert ((mask >> np.uint64(bit) & np.uint64(1)) == (np.bitwise_count(prints ^ other) <= radius)).all()


@pytest.mark.parametrize("bucket_rows", [5, 2048])
def test_groups_match_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    base = [prose(i, 300) for i in range(8)]
    copies = [text.replace(text.split()[k], "changed", 1) for text in base for k in (3, 50, 120)]
    texts = ODD_TEXTS + base + copies + [base[0]] * 30
    rows = simhash.near_duplicates(documents(spark, texts, value="clash", component_id="clash"), 4, 4).orderBy("doc_id").collect()
    prints = [plain_fingerprint(text, 4) for text in texts]
    assert [row["fingerprint"] for row in rows] == [f"{value:016x}" for value in prints]
    assert [row["component_id"] for row in rows] == plain_components(prints, 4)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 200), prose(2, 200), prose(1, 200), None, "", prose(3, 200)]
    docs = documents(spark, texts, value="clash")
    docs = docs.union(docs.filter("doc_id = 5")).union(docs.selectExpr("null", "text", "lang", "source", "n_chars", "value").limit(2))
    kept = simhash.one_of_each_group(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted((row["doc_id"] is None, row["doc_id"] or 0) for row in kept.collect()) == [
        (False, 0), (False, 1), (False, 3), (False, 5), (True, 0), (True, 0)]
    assert simhash.one_of_each_group(documents(spark, []), 4, 4).count() == 0


def test_long_paths_become_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1001), (7000, 7000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["id"]: row["component"] for row in found} == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1002: 1000, 7000: 7000}
    assert len(found) == 305
