"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reached) of every end of the links ``(a, b)``.

    Ids may have any type that can be ordered.  Two steps alternate until the
    links are stars around the smallest ids: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The rounds
    grow with the logarithm of the longest path.  Each round is written to the
    shared folder, so that a lost executor costs one round at most.
    """
    state = None
    found = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone, edges = found.filter("a = b"), found.filter("a <> b")
    while True:
        edges = materialize(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            stars = edges.union(edges.select("b", "b")).union(alone).select(F.col("a").alias("id"), F.col("b").alias("component"))
            return stars.groupBy("id").agg(F.min("component").alias("component"))
        state = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        passed = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = larger.join(lowest, "a").select(F.explode(passed).alias("e")).select("e.a", "e.b").filter("a <> b").distinct()
