"""Quality rules: counts over whole texts, judged by an isolation forest.

Documents with unusual rule statistics are isolated after few random splits.
The forest is grown from a sample of all documents' statistics, and each tree
also sees some of the highest values of each statistic in the whole corpus:
without them no split could part junk that is too rare to be sampled.  How
short a path may be is calibrated on all labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, slices

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct")
FEWEST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated windows

# Usual shares at most: symbols, repeated lines, words in repeated windows, capitals, repeated windows.
ORDINARY = (0.02, 0.1, 0.3, 0.3, 0.3)

TREES = 100
TREE_ROWS = 256
SAMPLE_ROWS = 8192  # statistics that the trees draw from
HIGH_ROWS, TREE_HIGH_ROWS = 50, 4  # highest ones of each share beyond the ordinary, and how many of them a tree draws
BINS = 1000
LOST_GOOD = 0.005  # share of good labelled documents that the threshold may reject


def count_rules(text: str | None) -> tuple[int, ...]:
    """The statistics ``COUNTS`` of one text; all zero for a null text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(seen := set(windows)) < len(windows):
        last, once = -1, set()
        again = {w for w in windows if w in once or once.add(w)}
        for i, window in enumerate(windows):
            if window in again:
                repeated += i + 3 - max(i, last)
                last = i + 3
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(re.findall("[A-Z]", text)), len(seen))


def count_texts(texts: pa.Array) -> np.ndarray:
    """The statistics ``COUNTS`` of each text, a row each."""
    return np.array([count_rules(text) for own in slices(filled(texts)) for text in own.to_pylist()], np.int64).reshape(-1, len(COUNTS))


def rule_counts(text: Column | str) -> Column:
    """Rule statistics of a text column as a struct of longs.

    ``n_words`` (split at ASCII white space), ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words within three-word windows that occur twice or
    more), ``n_upper`` and ``n_distinct`` (distinct windows).
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in count_texts(texts).T], names=list(COUNTS))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, ", ".join(f"{name} long" for name in COUNTS)).asNondeterministic()(text)


def short_or_repeated(n_words, repeated):
    """Whether texts are too short or mostly repetition, from arrays or columns of counts."""
    return (n_words < FEWEST_WORDS) | (100 * repeated > 100 * MOST_REPEATED * n_words)


def base_failed(counts: str) -> Column:
    """Whether a text is too short or mostly repetition, whatever else it holds."""
    return short_or_repeated(F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words"))


def shares(words, letters, windows, symbols, lines, repeated, upper, distinct) -> list:
    """The shares that ``ORDINARY`` limits, of arrays or columns of counts."""
    return [symbols / letters, lines / words, repeated / words, upper / letters, 1 - distinct / windows]


def excess(counts: np.ndarray) -> np.ndarray:
    """What the forest sees: by how much each share exceeds what ordinary texts have.

    Shares do not depend on length or language; ordinary texts all lie near
    the origin, so that only junk can be isolated.
    """
    n_words, chars, symbols, lines, repeated, upper, distinct = np.maximum(counts.T, 0).astype(float)
    found = shares(np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(n_words - 2, 1), symbols, lines, repeated, upper, distinct)
    return np.maximum(np.stack(found, axis=1) - ORDINARY, 0)


@dataclass
class Forest:
    """Isolation trees as arrays ``[tree, node]``; the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # -1 in leaves
    cut: np.ndarray
    path: np.ndarray  # path length of a leaf, counting the splits its rows would still need

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; higher for rows that are isolated sooner."""
        total = np.zeros(len(x))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                rows = np.flatnonzero(inner)
                at = node[rows]
                node[rows] = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / expected_path(TREE_ROWS))


def expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of ``n`` rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_forest(rows: np.ndarray, high: Sequence[np.ndarray] = (), seed: int = 0) -> Forest:
    """Random splits of random samples of ``rows``, down to single rows or the usual depth.

    Each sample also holds up to ``TREE_HIGH_ROWS`` rows of each array in ``high``.
    """
    random, depth = np.random.default_rng(seed), int(np.ceil(np.log2(TREE_ROWS)))
    shape = (TREES, 2 ** (depth + 1) - 1)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    for tree in range(TREES if len(rows) else 0):
        drawn = [some[random.choice(len(some), min(TREE_HIGH_ROWS, len(some)), replace=False)] for some in high]
        n = min(TREE_ROWS - sum(map(len, drawn)), len(rows))
        open_nodes = [(0, 0, np.concatenate([rows[random.choice(len(rows), n, replace=False)], *drawn]))]
        while open_nodes:
            node, level, own = open_nodes.pop()
            varied = np.flatnonzero(np.ptp(own, axis=0) > 0)
            if level == depth or not len(varied):
                forest.path[tree, node] = level + expected_path(len(own))
                continue
            feature = random.choice(varied)
            cut = random.uniform(own[:, feature].min(), own[:, feature].max())
            forest.feature[tree, node], forest.cut[tree, node] = feature, cut
            right = own[:, feature] > cut
            open_nodes += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return forest


@dataclass
class RuleModel:
    forest: Forest
    threshold: float

    def anomaly(self, counts: Column | str) -> Column:
        """Anomaly score of a column of :func:`rule_counts`."""
        forest = self.forest

        def run(counts: pa.Array) -> pa.Array:
            return pa.array(forest.scores(excess(np.stack([column.to_numpy() for column in counts.flatten()], axis=1))))

        run.__annotations__ = {"counts": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "double")(counts)

    def kept(self, counts: str) -> Column:
        """Whether a document passes the base rules and is no anomaly."""
        return ~base_failed(counts) & (self.anomaly(counts) <= self.threshold)

    def kept_texts(self, text: Column | str) -> Column:
        """:meth:`kept` for a column of texts.

        It is a single Python function: where one takes the result of another,
        each task holds a Python worker for both.
        """
        model = self

        def run(texts: pa.Array) -> pa.Array:
            counts = count_texts(texts)
            failed = short_or_repeated(counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")])
            return pa.array(~failed & (model.forest.scores(excess(counts)) <= model.threshold))

        run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(run, "boolean")(text)


def fit_rules(counts: DataFrame, labels: DataFrame) -> RuleModel:
    """Grow the forest and set its threshold.

    ``counts`` has ``doc_id`` and ``counts`` (:func:`rule_counts`) of all
    documents; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Only
    documents that pass the base rules count.  The threshold is the one that
    tells good from bad labels best while it rejects at most ``LOST_GOOD`` of the good
    ones; without bad labels nothing is rejected.
    """
    judged = counts.filter(~base_failed("counts"))
    by_chance = [F.xxhash64("doc_id"), "counts"]
    seen = lambda rows: excess(np.array(rows.select("counts.*").collect(), np.int64).reshape(-1, len(COUNTS)))
    n_words, chars, *others = (F.col(f"counts.{name}") for name in COUNTS)
    high = [seen(judged.filter(share > limit).orderBy(share.desc(), *by_chance).limit(HIGH_ROWS))
            for share, limit in zip(shares(n_words, chars, n_words - 2, *others), ORDINARY)]
    model = RuleModel(grow_forest(seen(judged.orderBy(*by_chance).limit(SAMPLE_ROWS)), high), 1.0)
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    binned = judged.join(known, "doc_id").select("quality", F.ceil(model.anomaly("counts") * BINS).cast("int").alias("bin"))
    found = np.zeros((2, BINS + 1), np.int64)
    for row in binned.groupBy("quality", "bin").count().collect():  # two rows a bin at most
        found[row["quality"], row["bin"]] += row["count"]
    bad, good = found.sum(axis=1)
    if bad and good:
        rejected = found[:, ::-1].cumsum(axis=1)[:, ::-1] - found  # in higher bins
        gain = rejected[0] / bad - rejected[1] / good
        gain[rejected[1] > LOST_GOOD * good] = -1
        best = np.flatnonzero(gain == gain.max())
        model.threshold = float(best[len(best) // 2]) / BINS  # the middle of the gap between good and bad
    return model
