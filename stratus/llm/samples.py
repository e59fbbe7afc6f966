"""Training rows and words for the models of this package."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.arrays import offsets


def even_share(sizes: list[int], rows: int) -> float:
    """How many rows each group may give so that all give ``rows`` together; small groups give all they have."""
    for i, size in enumerate(sizes := sorted(sizes)):
        if size * (len(sizes) - i) >= rows:
            return rows / (len(sizes) - i)
        rows -= size
    return float(max(sizes, default=1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, even: bool = False) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``weight`` of at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and the column ``label``; rows that lack either take
    no part.  The choice depends on the ids alone, so it is the same on every
    run.  Because ``rows`` bounds the chosen labels, they can be broadcast.

    With ``even`` all values of the label get equally many rows, as far as they
    have them, so that rare ones are learned too; ``weight`` tells how many
    labelled documents a row then stands for.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    weight, place = F.lit(1.0), F.lit(0.0)
    if even:
        sizes = known.groupBy("label").count().toArrow()  # from Arrow a table is made without Python workers
        share = even_share(sizes["count"].to_pylist(), rows)
        known = known.join(F.broadcast(docs.sparkSession.createDataFrame(sizes)), "label")
        weight = F.greatest(F.col("count") / share, F.lit(1.0))
        by_chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
        place = F.when(weight > 1, weight * by_chance).otherwise(0.0)  # below 1 for as many as the share
    chosen = (known.select("doc_id", "label", weight.alias("weight"), place.alias("place")).dropDuplicates(["doc_id"])
              .orderBy("place", F.xxhash64("doc_id"), "doc_id").limit(rows).drop("place"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def coded_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words (runs of letters), the words of all texts as indices into them, and each text's range."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"\P{L}+", " ")
    words = pc.split_pattern(letters, " ")
    coded = words.flatten().dictionary_encode()
    distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    ends = words.offsets.to_numpy().astype(np.int64)
    ends -= ends[0]
    real = np.array([bool(word) for word in distinct], bool)[codes] if len(codes) else np.zeros(0, bool)
    return distinct, codes[real], offsets(real)[ends]
