"""Learned scores on held-out documents, and on rows without text, labels or learned words."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import language, neighbours, queries, toxicity
from stratus.llm.samples import labelled_sample
from tests.conftest import tables
from tests.llm.samples import ODD_TEXTS, documents, prose


def held_out_accuracy(spark, scored, label):
    labels = queries.table(spark, tables("sf0.1"), "labels").select("doc_id", label).dropna()
    rows = scored.filter("held_out").join(labels, "doc_id").select(F.col(label).alias("label"), "predicted", "score").collect()
    assert all(0 <= row["score"] <= 1 for row in rows)
    wrong = [sum(row["predicted"] != row["label"] for row in rows if row["label"] == value) for value in (0, 1)]
    return [1 - n / max(1, sum(row["label"] == value for row in rows)) for value, n in zip((0, 1), wrong)]


def test_neighbours_tell_good_from_bad(spark):
    bad, good = held_out_accuracy(spark, queries.neighbour_quality(spark, tables("sf0.1")), "quality")
    assert bad > 0.85 and good > 0.95


def test_toxic_documents_are_found_and_others_left_alone(spark):
    clean, toxic = held_out_accuracy(spark, queries.toxic_passages(spark, tables("sf0.1")), "toxic")
    assert clean > 0.99 and toxic > 0.8


def test_languages_of_held_out_documents(spark):
    truth = queries.table(spark, tables("sf0.1"), "documents").select("doc_id", "lang").dropna()
    found = queries.languages(spark, tables("sf0.1")).filter("held_out").join(truth, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_language_of_short_and_odd_texts(spark):
    # Made-up sentences in two languages.
    english = ["the house is on the hill and the river is near", "she said that they would come with the others"]
    german = ["das haus steht auf dem berg und der fluss ist nah", "sie sagte dass die anderen nicht mitkommen"]
    docs = documents(spark, (english + german) * 10, score="clash").withColumn("lang", F.when(F.col("doc_id") % 4 < 2, "en").otherwise("de"))
    model = language.fit_languages(docs)
    asked = ["the others", "und der Berg", "flusshaus", None, "", "123 !?", "語"]
    rows = documents(spark, asked, score="clash").select("doc_id", model.column("text").alias("f")).orderBy("doc_id").collect()
    assert [row["f"]["lang_pred"] for row in rows[:6]] == ["en", "de", "de", "und", "und", "und"]
    assert all(0 <= row["f"]["score"] <= 1 for row in rows)


def test_rare_labels_are_sampled(spark):
    labels = spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(500)], "doc_id long, toxic int")
    rows = labelled_sample(documents(spark, ["a"] * 500), labels, "toxic", 50, even=True).collect()
    assert len(rows) == 50 and sum(row["label"] for row in rows) == 5
    assert math.isclose(sum(row["weight"] for row in rows), 500)


def test_label_sizes_need_no_python_workers(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    sample = labelled_sample(documents(spark, ["a"] * 50), labels, "toxic", 10, even=True)
    assert "LocalTableScan [label" in sample._jdf.queryExecution().executedPlan().toString()


def test_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 60)
    # Made-up sentences in three languages.
    texts = {"en": "the house is on the hill and the river is near", "de": "das haus steht auf dem berg und der fluss ist nah", "es": "la casa blanca de mi abuela queda cerca del mar"}
    names = ["en", "de"] * 300 + ["es"] * 8
    docs = documents(spark, [texts[name] for name in names]).withColumn("lang", F.when(F.col("doc_id") >= 600, "es").when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    found = documents(spark, list(texts.values())).select("doc_id", language.fit_languages(docs).column("text").alias("f")).orderBy("doc_id").collect()
    assert [row["f"]["lang_pred"] for row in found] == list(texts)


def test_calibration_counts_weights():
    own = np.random.default_rng(0)
    x, toxic = np.concatenate([own.normal(-1, 1, 400), own.normal(1, 1, 400)]), np.repeat([0.0, 1.0], 400)
    slope, shift = toxicity.fit_line(x, toxic, np.where(toxic > 0, 1.0, 20.0))
    assert abs((1 / (1 + np.exp(-slope * x - shift)))[toxic == 0].mean() - 1 / 21) < 0.03


@pytest.mark.parametrize("texts", [[], ODD_TEXTS])
def test_models_without_labels(spark, texts):
    docs, labels = documents(spark, texts), spark.createDataFrame([(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    scores = docs.select(neighbours.quality_score(neighbours.fit_neighbours(docs, labels), docs, "text").alias("q"),
                         toxicity.fit_toxicity(docs, labels).column("text").alias("t"),
                         language.fit_languages(docs).column("text").alias("l")).collect()
    assert len(scores) == len(texts)
    assert all(row["q"] == 0.5 and row["t"]["score"] < 1e-6 and row["l"]["lang_pred"] == "und" for row in scores)


def test_texts_that_share_a_long_word_all_count(spark):
    link = " https://example.org/a-common-licence-line-under-every-text"
    insult = " grobblewit"  # made-up insult
    docs = documents(spark, [prose(i, 60) + link for i in range(150)] + [prose(i, 60) + insult + link for i in range(150, 300)])
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(300)], "doc_id long, toxic int")
    assert "grobblewit$" in toxicity.fit_toxicity(docs, labels).weights


def plain_segments(scores):
    """Maximal segments by their definition: the best segment, then those of what is left on either side."""
    def split(low, high):
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return split(low, a) + [(a, b)] + split(b, high)
    return split(0, len(scores))


def test_segments_match_their_definition():
    own = random.Random(4)
    for _ in range(300):
        scores = [own.choice([-1, 1]) * own.random() for _ in range(own.randint(0, 14))]
        found = toxicity.maximal_segments(scores)
        assert [(a, b) for a, b, _ in found] == plain_segments(scores)
        assert all(math.isclose(s, sum(scores[a:b])) for a, b, s in found)


def test_segments_take_linear_time():
    class Counted(float):
        compared = 0

        def __add__(self, other):
            return Counted(float(self) + other)

        __radd__ = __add__

        def __ge__(self, other):
            Counted.compared += 1
            return float(self) >= other

    scores = [Counted(1), Counted(-2)] * 1000
    assert len(toxicity.maximal_segments(scores)) == 1000
    assert Counted.compared < 10 * len(scores)


def test_toxic_passages_are_located(spark):
    insults = ["grobblewit", "snarkfool", "muddlehead"]  # made-up insults
    dirty = [prose(i, 80) + " " + " ".join(insults) + " " + prose(i + 500, 80) for i in range(40)]
    docs = documents(spark, [prose(i + 1000, 160) for i in range(160)] + dirty, score="clash")
    labels = spark.createDataFrame([(i, int(i >= 160)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    text = prose(7777, 60) + " Grobblewit, snarkfool! muddlehead " + prose(7778, 60)
    found = documents(spark, [text, prose(7779, 100)]).select("doc_id", model.column("text").alias("f")).orderBy("doc_id").collect()
    assert found[0]["f"]["score"] > 0.5 > found[1]["f"]["score"] and not found[1]["f"]["passages"]
    (passage,) = found[0]["f"]["passages"]
    assert text[passage["start"]:passage["stop"]] == "Grobblewit, snarkfool! muddlehead"
