"""Rule statistics against a plain count, and the forest's verdicts on made-up junk."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from stratus.llm import rules
from tests.llm.samples import ODD_TEXTS, documents, prose


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_counts_match_plain_ones(spark):
    texts = ODD_TEXTS + [prose(i, 100) for i in range(5)] + ["a b c d a b c x y a b c", "q " * 9, prose(1, 30) * 3, "x y x y x z x y x"]
    docs = documents(spark, texts, counts="clash")
    for row in docs.select("doc_id", rules.rule_counts("text").alias("counts")).collect():
        assert tuple(row["counts"])[:5] == plain_counts(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_junk_is_rejected_and_prose_kept(spark):
    good = [prose(i, 120) for i in range(300)]
    junk = [" ".join(word + "***" for word in prose(1000 + i, 120).split()) for i in range(20)]
    docs = documents(spark, good + junk)
    counts = docs.select("doc_id", rules.rule_counts("text").alias("counts"))
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 320, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = rules.fit_rules(counts, labels)
    kept = {row["doc_id"] for row in counts.filter(model.kept("counts")).collect()}
    assert len(kept & set(range(300))) >= 297
    assert not kept & set(range(300, 320))


def test_rare_junk_of_another_kind_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(rules, "SAMPLE_ROWS", 150)
    good = [prose(i, 120) for i in range(600)]
    symbols = [" ".join(word + "***" for word in prose(1000 + i, 120).split()) for i in range(60)]
    shouted = [prose(2000 + i, 120).upper() for i in range(2)]
    lines = ["\n".join(f"{word}\nok" for word in prose(3000 + i, 120).split()) for i in range(2)]
    counts = documents(spark, good + symbols + shouted + lines).select("doc_id", rules.rule_counts("text").alias("counts"))
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(660)], "doc_id long, quality int")
    model = rules.fit_rules(counts, labels)
    kept = {row["doc_id"] for row in counts.filter(model.kept("counts")).collect()}
    assert len(kept & set(range(600))) >= 597
    assert not kept & set(range(600, 664))


def test_texts_are_judged_like_their_counts_by_one_function(spark):
    good = [prose(i, 120) for i in range(300)]
    junk = [" ".join(word + "***" for word in prose(1000 + i, 120).split()) for i in range(20)]
    docs = documents(spark, good + junk + ODD_TEXTS)
    counts = docs.select("doc_id", rules.rule_counts("text").alias("counts"))
    model = rules.fit_rules(counts, spark.createDataFrame([(i, int(i < 300)) for i in range(320)], "doc_id long, quality int"))
    kept = docs.filter(model.kept_texts("text"))
    assert {row["doc_id"] for row in kept.collect()} == {row["doc_id"] for row in counts.filter(model.kept("counts")).collect()}
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_without_rows_or_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for texts in ([], ODD_TEXTS, [prose(1, 80)] * 5):
        counts = documents(spark, texts).select("doc_id", rules.rule_counts("text").alias("counts"))
        model = rules.fit_rules(counts, labels)
        assert counts.filter(model.kept("counts")).count() == sum(t is not None and len(t.split()) >= 50 for t in texts)


def test_isolated_rows_score_higher():
    x = np.concatenate([np.random.default_rng(0).normal(0, 1, (500, 3)), np.full((1, 3), 9.0)])
    scores = rules.grow_forest(x).scores(x)
    assert scores.argmax() == 500 and scores[500] > 0.7
