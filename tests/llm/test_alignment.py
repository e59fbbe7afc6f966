"""Token groups, links and their counts against a plain walk over every byte."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import alignment
from stratus.llm.byte_bpe import byte_table
from stratus.llm.tokens import TextEncoder, read_vocabulary, tokenizer_file
from stratus.session import materialize
from tests.llm.samples import ODD_TEXTS, documents, prose

TEXTS = ODD_TEXTS + ["a ▁ b", "  two  runs\n\n of   space  ", "<s> and <0x41> stay text", "naïve Ωmega 漢字かな 😀!"] + [prose(i, 60 * i) for i in range(8)]
TEXTS += TEXTS[-3:]  # made-up texts, some of them repeated


def plainly_aligned(texts):
    """The same results by listing which token of each tokenizer covers every byte."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    data, starts, sizes = byte_table(TextEncoder(read_vocabulary(tokenizer_file("byte_bpe_50k.json"))))
    spell_a = lambda i: data[starts[i]:starts[i] + sizes[i]].tobytes()
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(map(spell_a, a)) != b"".join(map(spell_b, b)):
            a, b = [], []
        cover_a = [i for i, token in enumerate(a) for _ in spell_a(token)]
        cover_b = [i for i, token in enumerate(b) for _ in spell_b(token)]
        links = sorted(set(zip(cover_a, cover_b)))
        groups, own = [], ([], [])
        for at, (i, j) in enumerate(zip(cover_a, cover_b)):
            for side, token in zip(own, (i, j)):
                if token not in side:
                    side.append(token)
            if cover_a[at + 1:at + 2] != [i] and cover_b[at + 1:at + 2] != [j]:
                groups.append(",".join(str(a[x]) for x in own[0]) + "|" + ",".join(str(b[x]) for x in own[1]))
                own = ([], [])
        found.append((a, b, groups, [(a[i], b[j]) for i, j in links]))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[pair] == highest[pair[0]] for pair in links),
             sum(counts[pair] for pair in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for a, b, groups, links in found]


def aligned(docs):
    return alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def test_alignment_equals_a_walk_over_the_bytes(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1500)  # many blocks, which share their counts
    docs = documents(spark, TEXTS, block="clash", pairs="clash").repartition(3)
    rows = sorted(tuple(row) for row in aligned(docs).collect())
    assert [row[1:] for row in rows] == plainly_aligned(TEXTS)
    assert [row[0] for row in rows] == list(range(len(TEXTS)))
    groups = alignment.token_groups(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).collect()
    assert [hashlib.sha256(row["groups"].encode()).hexdigest() if row["groups"] else "" for row in sorted(groups)] == [row[7] for row in rows]


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["one text", None]).selectExpr("CAST(NULL AS long) doc_id", "text")
    assert sorted(row["n_groups"] for row in aligned(docs.union(docs)).collect()) == [0, 0, 2, 2]
    assert aligned(documents(spark, [])).count() == 0


def test_few_blocks_are_gathered_for_writing(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(alignment, "LARGE_ROWS", {**alignment.LARGE_ROWS, "parquet.block.size": "4096"})
    written = []
    monkeypatch.setattr(alignment, "materialize", lambda *args: written.append(materialize(*args)) or written[-1])
    docs = documents(spark, [prose(i, 300) for i in range(30)]).coalesce(1)
    alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = pq.ParquetFile(written[0].inputFiles()[0].removeprefix("file://")).metadata
    assert 10 < groups.num_rows < 100 and groups.num_row_groups > groups.num_rows / 4
