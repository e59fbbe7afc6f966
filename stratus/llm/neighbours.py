"""Quality classification by the votes of the nearest labelled documents.

Texts become vectors of character trigrams, reduced to their main latent
directions.  The labelled vectors are few by construction and broadcast; every
document is compared with all of them, block by block, so the neighbours are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import filled, slices
from stratus.llm.samples import labelled_sample

SAMPLE_ROWS = 8192
TERM_BITS = 10  # trigrams share 2 ** TERM_BITS counters
DIRECTIONS = 64
NEIGHBOURS = 25
BLOCK_ROWS = 512
SHARPNESS = 8  # exponent of the similarity in a vote


def trigram_vectors(texts: pa.Array) -> np.ndarray:
    """Unit vectors of log counts of hashed byte trigrams; zero for texts of fewer than three bytes."""
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]].astype(np.uint32)
    counts = np.zeros((len(texts), 1 << TERM_BITS), np.float32)
    if len(data) > 2:
        mixed = ((data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]) * np.uint32(2654435761)
        terms = (mixed >> np.uint32(32 - TERM_BITS)).astype(np.int64)
        for i, (start, stop) in enumerate(zip(edges - edges[0], edges[1:] - edges[0] - 2)):
            if stop > start:
                counts[i] = np.bincount(terms[start:stop], minlength=1 << TERM_BITS)
    vectors = np.log1p(counts)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    centre: np.ndarray
    directions: np.ndarray  # [terms, DIRECTIONS]
    vectors: np.ndarray  # of the labelled documents
    labels: np.ndarray
    weights: np.ndarray  # of the votes; both labels have the same weight in all

    def latent(self, vectors: np.ndarray) -> np.ndarray:
        reduced = (vectors - self.centre) @ self.directions
        return reduced / np.maximum(np.linalg.norm(reduced, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine similarity."""
        out = []
        for at in range(0, len(texts), BLOCK_ROWS):
            near = self.latent(trigram_vectors(texts.slice(at, BLOCK_ROWS))) @ self.vectors.T
            k = min(NEIGHBOURS, near.shape[1])
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3) ** SHARPNESS * self.weights[best]
            out.append((votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1))
        return np.concatenate(out)


def fit_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourModel | None:
    """Learn the latent directions and keep the vectors of at most ``SAMPLE_ROWS`` labelled documents, as many of each label where there are enough.

    None without labelled documents.
    """
    def vectorise(text: pa.Array) -> pa.Array:
        rows = [trigram_vectors(part).astype(np.float16) for part in slices(filled(text))]
        flat = np.concatenate(rows) if rows else np.zeros((0, 1 << TERM_BITS), np.float16)
        edges = pa.py_buffer((2 * flat.shape[1] * np.arange(len(flat) + 1)).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(flat), [None, edges, pa.py_buffer(np.ascontiguousarray(flat))])

    vectorise.__annotations__ = {"text": pa.Array, "return": pa.Array}
    sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, even=True)
    rows = sample.select("doc_id", "label", F.arrow_udf(vectorise, "binary")("text").alias("vector")).collect()  # 2 KB each
    if not rows:
        return None
    rows.sort(key=lambda row: row["doc_id"])
    vectors = np.stack([np.frombuffer(row["vector"], np.float16) for row in rows]).astype(np.float32)
    centre = vectors.mean(axis=0)
    _, directions = np.linalg.eigh((vectors - centre).T @ (vectors - centre))
    ones = np.array([float(row["label"] > 0) for row in rows], np.float32)
    weights = np.where(ones > 0, 1 / max(ones.sum(), 1), 1 / max(len(ones) - ones.sum(), 1)).astype(np.float32)
    model = NeighbourModel(centre, np.ascontiguousarray(directions[:, :-DIRECTIONS - 1:-1]), vectors, ones, weights)
    model.vectors = model.latent(vectors)
    return model


def quality_score(model: NeighbourModel | None, docs: DataFrame, text: Column | str) -> Column:
    """Probability from 0 to 1 that a text has label 1, by its neighbours' votes.

    Null and empty texts are scored like any other, by the neighbours of the
    empty vector; without labelled documents the score is 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.Array) -> pa.Array:
        found = [shared.value.scores(texts) for texts in slices(filled(batch))]
        return pa.array(np.concatenate(found).astype(float) if found else np.zeros(0))

    run.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
