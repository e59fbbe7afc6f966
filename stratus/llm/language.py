"""Language identification: known words first, then shorter and shorter character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, offsets, run_sums, slices
from stratus.llm.samples import coded_words, labelled_sample

SAMPLE_ROWS = 5_000
LONGEST_GRAM = 4
FEWEST_USES = 5
UNKNOWN = "und"


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"^{word}$"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of words (``terms[0]``) and of n-grams by their size."""

    languages: list[str]
    terms: list[dict[str, int]]  # rows of ``log``
    log: np.ndarray  # [term, language]

    def rows_of(self, word: str) -> list[int]:
        """The terms whose mean log frequency scores a word: itself, or its longest known n-grams."""
        if (known := self.terms[0].get(word)) is not None:
            return [known]
        for size in range(LONGEST_GRAM, 0, -1):
            table = self.terms[size]
            if found := [table[gram] for gram in grams(word, size) if gram in table]:
                return found
        return []

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as an index, and its probability.

        An index of -1 stands for a text without letters, or when no language was learned.
        """
        words, codes, ends = coded_words(texts)
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        rows = [self.rows_of(word) if word else [] for word in words]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        known = self.log[np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum()))]
        scores = run_sums(known, offsets(counts)) / np.maximum(counts, 1)[:, None]
        sums = run_sums(scores[codes], ends)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = np.where(np.diff(ends) > 0, sums.argmax(axis=1), -1)
        return best, np.where(best >= 0, odds.max(axis=1) / odds.sum(axis=1), 0.0)

    def column(self, text: Column | str) -> Column:
        """``struct<lang_pred, score>`` for a text column; ``und`` and 0 for texts without letters."""
        model = self

        def run(batch: pa.Array) -> pa.Array:
            names = pa.array([*model.languages, UNKNOWN])
            found = [model.predict(texts) for texts in slices(filled(batch))] or [(np.zeros(0, np.int64), np.zeros(0))]
            best, score = (np.concatenate(column) for column in zip(*found))
            return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], names=["lang_pred", "score"])

        run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()(text)


def fit_languages(docs: DataFrame, label: str = "lang") -> LanguageModel:
    """Count words and n-grams of documents whose language is known.

    Learns from at most ``SAMPLE_ROWS`` rows with a ``label``, equally many of
    each language as far as there are.  Terms used
    fewer than ``FEWEST_USES`` times don't count, which keeps single odd texts
    out of the model.
    """
    sample = labelled_sample(docs, docs, label, SAMPLE_ROWS, even=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for language in pc.unique(table["label"]).to_pylist():
                own = table.filter(pc.equal(table["label"], language))["text"].combine_chunks()
                counts: Counter = Counter()
                for texts in slices(filled(own)):
                    words, codes, _ = coded_words(texts)
                    for word, n in zip(words, np.bincount(codes, minlength=len(words)).tolist()):
                        counts[0, word] += n
                for (_, word), n in list(counts.items()):
                    for size in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, size) if word else ():
                            counts[size, gram] += n
                sizes, terms = zip(*counts) if counts else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(counts), pa.string()), pa.array(sizes, pa.int32()), pa.array(terms, pa.string()), pa.array(counts.values(), pa.int64())],
                    names=["label", "size", "term", "n"])

    counts = sample.select("label", "text").mapInArrow(count, "label string, size int, term string, n long")
    by_term = (counts.groupBy("size", "term", "label").agg(F.sum("n").alias("n"))
               .groupBy("size", "term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("n"), F.sum("n").alias("all"))
               .filter(F.col("all") >= FEWEST_USES))
    kept = by_term.orderBy("size", F.desc("all"), "term").collect()  # bounded by the sample
    languages = sorted({language for row in kept for language in row["n"]})
    terms: list[dict[str, int]] = []
    logs: list[np.ndarray] = []
    for size in range(LONGEST_GRAM + 1):
        rows = [row for row in kept if row["size"] == size]
        counts_ = np.array([[row["n"].get(language, 0) for language in languages] for row in rows], float).reshape(len(rows), len(languages))
        terms.append({row["term"]: i for i, row in enumerate(rows, sum(map(len, logs)))})
        logs.append(np.log((counts_ + 0.5) / (counts_.sum(axis=0) + 0.5 * len(rows) + 0.5)))
    return LanguageModel(languages, terms, np.concatenate(logs))
