"""Toxic passages: maximum-scoring segments over the log-odds of words.

Words get log-odds between toxic and other documents, smoothed by a Dirichlet
prior from both together; a word may be known by its beginning, so that
inflected forms count.  One scan over a text finds all its maximal segments,
and extreme-value statistics tell how surprising a segment's score is in a
text of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, slices
from stratus.llm.samples import coded_words, labelled_sample
from stratus.llm.simhash import fingerprint
from stratus.session import materialize

SAMPLE_ROWS = 10_000
SHORTEST_STEM = 4
SHINGLE_WORDS = 4  # of the fingerprints that copies share
PRIOR_DOCS = 50.0  # weight of the Dirichlet prior
LEAST_Z, LEAST_WEIGHT = 4.0, 1.5  # standard errors and log-odds from which a term counts
EDGE_WORDS = 50  # added to a text's length, so that a few words alone don't look surprising
NEUTRAL = -0.05  # score of all other words; ends a passage after a long harmless stretch
DOCS, ALL_WORDS = "#docs", "#words"  # no terms, but counted along with them
LETTERS = regex.compile(r"\p{L}+")


def terms_of(word: str) -> list[str]:
    """The whole word, marked, and the stems that it extends."""
    return [word + "$", *(word[:n] for n in range(SHORTEST_STEM, len(word)))]


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, stop, score)``, in linear time.

    Candidates are kept with the running totals at their ends; a new one
    absorbs those that it improves.  Each one knows the last candidate before
    it with a lower starting total, so that those between are passed over once.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, total before, total after, last lower one
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, j = i, before, len(found) - 1
        while j >= 0 and found[j][2] >= low:
            j = found[j][4]
        while j >= 0 and found[j][3] < total:
            start, _, low, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((start, i + 1, low, total, j))
    return [(start, stop, after - low) for start, stop, low, after, _ in found]


@dataclass
class ToxicityModel:
    weights: dict[str, tuple[float, float]]  # term: log-odds and their distance from 0 in standard errors
    openings: frozenset[str]  # with which all terms begin
    decay: float = 1.0  # of the chance of a score by accident
    slope: float = 1.0  # from surprise to log-odds of a toxic document
    shift: float = 0.0

    def word_score(self, word: str) -> float:
        """The log-odds of the word's most certain term."""
        if (word + "$")[:SHORTEST_STEM] not in self.openings:
            return NEUTRAL
        if not any(found := [self.weights[term] for term in terms_of(word) if term in self.weights]):
            return NEUTRAL
        return max(found, key=lambda weight: weight[1])[0]

    def passages(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """How surprising the text's segments are together, and those that alone make a text toxic, as
        ``(first character, end, surprise)``.

        Surprise is minus the logarithm of how many segments with that score
        a harmless text of this length would hold.
        """
        words, seen, scores = list(LETTERS.finditer(text)), Counter(), []
        for word in words:
            score = self.word_score(lower := word[0].lower())
            if score > 0:  # repeating a word adds less and less
                seen[lower] += 1
                score /= seen[lower] ** 2
            scores.append(score)
        segments = maximal_segments(scores)
        size = np.log(len(words) + EDGE_WORDS)
        surprise = [(words[a].start(), words[b - 1].end(), self.decay * score - size) for a, b, score in segments]
        total = self.decay * sum(score for _, _, score in segments) - size
        return total, [passage for passage in surprise if self.slope * passage[2] + self.shift > 0]

    def column(self, text: Column | str) -> Column:
        """``struct<score, surprise, passages>`` of a text column.

        ``score`` is the probability from 0 to 1 that the text is toxic;
        ``passages`` lists the significant toxic passages by first character,
        end and surprise.  Null and empty texts hold none.
        """
        model = self

        def run(batch: pa.Array) -> pa.Array:
            totals, passages = [], []
            for texts in slices(filled(batch)):
                words, codes, ends = coded_words(texts)
                telling = np.array([bool(word) and model.word_score(word) > 0 for word in words], bool)
                hits = np.append(0, np.cumsum(telling[codes]))[ends] if len(codes) else np.zeros(len(ends))
                for text, some, n in zip(texts.to_pylist(), np.diff(hits), np.diff(ends)):
                    total, found = model.passages(text) if some else (-np.log(n + EDGE_WORDS), [])
                    totals.append(total)
                    passages.append([{"start": a, "stop": b, "surprise": s} for a, b, s in found])
            totals_ = np.array(totals, float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * totals_ + model.shift, -500, 500)))
            passage = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("surprise", pa.float64())])
            return pa.StructArray.from_arrays([pa.array(score), pa.array(totals_), pa.array(passages, pa.list_(passage))], names=["score", "surprise", "passages"])

        run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "score double, surprise double, passages array<struct<start int, stop int, surprise double>>").asNondeterministic()(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most ``SAMPLE_ROWS`` documents with a label ``toxic`` (1 or 0).

    Both labels get equally many as far as there are.  Four fifths of them give
    the words' log-odds, the rest calibrate the scores, weighted by how many
    labelled documents each stands for.  Texts with the same fingerprint count once, since the words
    of a text with many copies would seem telling.  Without toxic examples every score is 0.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, even=True).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)))

    once = sample.filter("part > 0").withColumn("copy", fingerprint("text", SHINGLE_WORDS)).dropDuplicates(["copy", "label"])
    learned = once.select("text", (F.col("label") > 0).cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {word.lower() for word in LETTERS.findall(text or "")}
                counts[toxic].update({term for word in words for term in terms_of(word)})
                counts[toxic][DOCS] += 1
                counts[toxic][ALL_WORDS] += len(words)
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts[::-1])], names=["term", "toxic", "other"])

    counts = materialize(learned.mapInArrow(count, "term string, toxic long, other long")
                         .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxic-terms")
    totals = {row["term"]: row for row in counts.filter(F.col("term").isin(DOCS, ALL_WORDS)).collect()}
    if not totals or not all(totals[DOCS][1:]):
        return ToxicityModel({}, frozenset(), shift=-500.0)
    toxic, other = F.col("toxic"), F.col("other")
    prior = PRIOR_DOCS * (toxic + other) / (1 + sum(totals[DOCS][1:]))
    log_odds = (F.log((toxic + prior) / (totals[DOCS]["toxic"] - toxic + PRIOR_DOCS - prior))
                - F.log((other + prior) / (totals[DOCS]["other"] - other + PRIOR_DOCS - prior)))
    telling = (counts.filter(~F.col("term").isin(DOCS, ALL_WORDS)).select("term", log_odds.alias("weight"), F.sqrt(1 / (toxic + prior) + 1 / (other + prior)).alias("error"), (other + 0.5).alias("uses"))
               .withColumn("z", F.col("weight") / F.col("error")).filter((F.col("z") >= LEAST_Z) & (F.col("weight") >= LEAST_WEIGHT)).orderBy(F.desc("z"), "term").collect())  # bounded by the sample
    model = ToxicityModel({row["term"]: (row["weight"], row["z"]) for row in telling}, frozenset(row["term"][:SHORTEST_STEM] for row in telling))
    chances = np.array([row["uses"] for row in telling]) / max(totals[ALL_WORDS]["other"], 1)
    model.decay = decay_of(np.array([row["weight"] for row in telling]), chances)
    judged = sample.filter("part = 0").select(model.column("text").alias("found"), "label", "weight").select("found.surprise", "label", "weight").collect()
    if judged:
        model.slope, model.shift = fit_line(*np.array(judged, float).T)
    return model


def decay_of(weights: np.ndarray, chances: np.ndarray) -> float:
    """The rate at which high segment scores become rare in harmless texts.

    It solves ``sum(chance * exp(rate * weight)) = 1`` over all words of harmless texts.
    """
    low, high = 0.0, 4.0
    for _ in range(50):
        rate = (low + high) / 2
        mean = (chances * np.expm1(rate * weights)).sum() + (1 - min(chances.sum(), 1)) * np.expm1(rate * NEUTRAL)
        low, high = (rate, high) if mean < 0 else (low, rate)
    return max(low, 0.1)


def fit_line(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve for the chance that a text is toxic, by Newton's method.

    Smoothed targets keep the curve finite when the classes are separable.
    """
    n = toxic.sum()
    target = np.where(toxic > 0, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
    scale, weight = np.abs(x).max() or 1.0, weight / weight.mean()
    rows, line = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (weight * (target - chance)) - 1e-3 * line
        line += np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
    mean = np.average(target, weights=weight)
    return (line[0] / scale, line[1]) if line[0] > 0 else (0.0, float(np.log(mean / (1 - mean))))
