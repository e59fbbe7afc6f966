"""License blocks against a plain search through every window of words."""

from __future__ import annotations

import random
import re

from stratus.llm import licenses
from stratus.llm.licenses import NO_WORD, Wording
from tests.llm.samples import ODD_TEXTS, documents, prose


def words_of(text):
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return [word for word in re.split(NO_WORD, lowered) if word]


def plainly_scanned(text, wordings):
    words, base, labels, score = words_of(text), [], set(), 0.0
    for wording in wordings:
        known = set(wording.words)
        for start in range(len(words)):
            block = words[start:start + len(wording.words)]
            share = len(known & set(block)) / len(known)
            if block[0] in known and share >= wording.share - 1e-9 and (not wording.in_order or block == wording.words):
                labels.add(wording.label)
                score = max(score, share)
                if wording.in_order:
                    base.append((start, wording.label))
    starts = [start for start, _ in base]
    return (len(words), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), score)


def test_every_matching_block_is_found(spark):
    """Made-up texts of the wordings' own words, complete, changed and shuffled."""
    own, wordings = random.Random(3), licenses.known_wordings()
    texts = [*ODD_TEXTS, "the MIT Licensé, the mit-license; cc   by/CC BY cc", "mit license " * 40, "License\nApache LICENSE 2.0",
             "gnu general public\x00license", prose(1, 3000) + " Apache License, " + prose(2, 3000)]
    for wording in wordings * 3:
        words = [word for word in wording.words if own.random() < 0.9]
        if own.random() < 0.3:
            own.shuffle(words)
        for _ in range(own.randrange(4)):
            words.insert(own.randrange(len(words) + 1), own.choice(["very", "the", "license", "by"]))
        texts.append(" ".join([prose(own.randrange(99), own.randrange(9)), *words, prose(own.randrange(99), 5)]))
    rows = licenses.scan_licenses(documents(spark, texts, row="clash", hits="clash").repartition(3)).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == [plainly_scanned(text, wordings) for text in texts]
    assert len({row["labels"] for row in rows}) > 6


def test_few_words_many_ties(spark):
    """Wordings whose words repeat and occur equally often."""
    own = random.Random(5)
    wordings = [Wording(["a", "b", "a", "c"], "one", 0.6), Wording(["c", "d", "e", "b", "a"], "two", 0.8), Wording(["b", "b"], "three", 1.0, True)]
    texts = [" ".join(own.choices("abcdexyz", k=own.randrange(30))) for _ in range(150)]
    rows = licenses.scan_licenses(documents(spark, texts), wordings).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == [plainly_scanned(text, wordings) for text in texts]


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["MIT License", None]).selectExpr("CAST(NULL AS long) doc_id", "text")
    assert sorted(row["n_base"] for row in licenses.scan_licenses(docs.union(docs)).collect()) == [0, 0, 1, 1]
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
