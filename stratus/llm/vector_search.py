"""Exact top-k search by inner product with block-at-a-time pruning.

Similar vectors are stored side by side in blocks of rows, each with the
largest and smallest value of every component.  From these a query gets an
upper bound for each block; it scores blocks in the order of their bounds and
stops when the next bound can't reach its k-th best score any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import materialize

BLOCK_ROWS = 64
SHARD_ROWS = 16_384  # rows that one task searches for one group of queries
GROUP_QUERIES = 512
PIVOTS = 128  # vectors that decide which rows are stored side by side
SEEDS = 4096  # rows that give every query a first lower bound for its k-th score


def quantised(vector: Column, scale: int) -> Column:
    """Integer components ``floor(scale * x)``; null for vectors that are null or hold null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def integers(raw: pa.BinaryScalar, rows: int, width: int) -> np.ndarray:
    """Packed rows of components, of 32 bits each if all fit and else of 64."""
    return np.frombuffer(raw.as_buffer(), np.int32 if len(raw.as_buffer()) == 4 * rows * width else np.int64).reshape(rows, width)


def packed_integers(data: np.ndarray) -> bytes:
    return data.astype(np.int32 if np.abs(data).max(initial=0) < 2**31 else np.int64).tobytes()


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of every row, ties to smaller ids, best first."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


LOWEST = -2**62
NO_ID = np.iinfo(np.int64).max


def search_blocks(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids ``[query, k]`` of the best ``rows``, leaving out those with the query's ``own`` id.

    ``floor`` is a score that the k-th best one is known to reach.  Missing
    places have the id ``NO_ID``.
    """
    whole_queries, whole_rows = queries, rows
    queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    blocks = -(-len(rows) // BLOCK_ROWS)
    starts = np.arange(blocks) * BLOCK_ROWS
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    largest = np.abs(queries).max(axis=1, initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    exact = bool(largest.max(initial=0) < 2**53)  # else floating-point sums are rounded: the bounds are widened, the scores computed from integers
    if not exact:
        slack = largest[:, None] * 2.0**-40
        bounds, floor = bounds + slack, floor - slack[:, 0]
        rows = whole_rows
    order = np.argsort(-bounds, axis=1, kind="stable")
    pad = blocks * BLOCK_ROWS - len(rows)
    forward = np.concatenate([rows, np.zeros((pad, rows.shape[1]), rows.dtype)]).reshape(blocks, BLOCK_ROWS, -1)
    block_ids = np.append(ids, np.full(pad, NO_ID)).reshape(blocks, BLOCK_ROWS)
    scores, found = np.full((len(queries), k), LOWEST), np.full((len(queries), k), NO_ID)
    active = np.arange(len(queries))
    for turn in range(blocks):
        block = order[active, turn]
        needed = bounds[active, block] >= np.maximum(floor[active], scores[active, -1])
        active, block = active[needed], block[needed]
        if not len(active):
            break
        new = np.einsum("qrd,qd->qr", forward[block], (queries if exact else whole_queries)[active], optimize=exact).astype(np.int64)
        new_ids = block_ids[block]
        skipped = (new_ids == own[active, None]) | (new_ids == NO_ID)
        new[skipped] = LOWEST
        new_ids = np.where(skipped, NO_ID, new_ids)
        scores[active], found[active] = best_rows(np.hstack([scores[active], new]), np.hstack([found[active], new_ids]), k)
    return scores, found


def seed_rows(rows: DataFrame, count: int) -> DataFrame:
    """About SEEDS of ``count`` rows, chosen by a hash.

    Sorting by the hash would send SEEDS rows of every partition to the driver.
    """
    share = min(1.0, SEEDS / max(count, 1))
    return rows.filter(F.xxhash64("id", "v") <= int((2 * share - 1) * (2**63 - 1024))).select("id", "v") if share < 1 else rows.select("id", "v")


def top_k(vectors: DataFrame, queries: Column, k: int, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of every query's k best other rows.

    ``queries`` is a condition that picks the queries among the rows; all rows
    are candidates but those with the query's own id.  Scores are inner
    products of the components ``floor(scale * x)``; ties go to the smaller id.
    Vectors that are null or hold null or non-finite components, vectors of
    another length than most, and rows without an id take no part.  Equal rows
    count once; different vectors under one id are searched as one query.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), quantised(F.col(vector_column), scale).alias("v"), queries.alias("is_query"))
    rows = rows.filter("id IS NOT NULL AND size(v) > 0")
    rows = materialize(rows.dropDuplicates(["id", "v"]), "vectors")
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = widths["width"]
    rows = rows.filter(F.size("v") == width)
    seeds = seed_rows(rows, widths["count"]).collect()
    seeds_ = spark.sparkContext.broadcast((np.array([row["id"] for row in seeds]), np.array([row["v"] for row in seeds], np.float64)))
    shards = -(-widths["count"] // SHARD_ROWS)
    slots = 4 * shards

    def side(vector: pa.Array) -> pa.Array:
        return pa.array((matrix(vector).astype(float) @ seeds_.value[1][:PIVOTS].T).argmax(axis=1))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs up to SHARD_ROWS neighbouring rows into one."""
        held: list[pa.RecordBatch] = []
        kind = pa.schema([("ids", pa.list_(pa.int64())), ("rows", pa.binary())])

        def packed(table: pa.Table) -> pa.RecordBatch:
            data = packed_integers(matrix(table["v"].combine_chunks()))
            return pa.RecordBatch.from_arrays([pa.array([table["id"].to_numpy()], kind[0].type), pa.array([data])], schema=kind)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHARD_ROWS:
                table = pa.Table.from_batches(held)
                yield packed(table.slice(0, SHARD_ROWS))
                held = table.slice(SHARD_ROWS).to_batches()
        if sum(map(len, held)):
            yield packed(pa.Table.from_batches(held))

    def first_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs queries with the k-th best score among the seeds."""
        ids, seeds = seeds_.value
        for batch in batches:
            for at in range(0, len(batch), GROUP_QUERIES):
                part = batch.slice(at, GROUP_QUERIES)
                own, data = part.column("id").to_numpy(), matrix(part.column("v"))
                scores = data @ seeds.T
                scores[own[:, None] == ids] = -np.inf
                floor = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
                floor = np.maximum(floor - np.abs(floor) * 2.0**-40, LOWEST).astype(np.int64)  # never above the exact score
                yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([floor]), pa.array([packed_integers(data)])], names=["own", "floor", "queries"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, floor, ids = (batch.column(name)[i].values.to_numpy() for name in ("own", "floor", "ids"))
                data, queries = integers(batch.column("rows")[i], len(ids), width), integers(batch.column("queries")[i], len(own), width)
                scores, found = search_blocks(queries, own, floor, data, ids, k)
                real = found != NO_ID
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real])], names=["query_id", "vec_id", "score"])

    side.__annotations__ = {"vector": pa.Array, "return": pa.Array}
    placed = rows.select("id", "v", F.arrow_udf(side, "long")("v").alias("side"))
    stored = (placed.repartitionByRange(shards, "side", "id").sortWithinPartitions("side", "id").select("id", "v")
              .mapInArrow(gather, "ids array<long>, rows binary").withColumn("slot", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(slots))))
    asked = rows.filter("is_query").select("id", "v").repartition(-(-shards // 8), "id").mapInArrow(first_bound, "own array<long>, floor array<long>, queries binary")
    met = asked.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).join(stored, "slot")  # every group meets every shard once
    found = met.select("own", "floor", "queries", "ids", "rows").mapInArrow(search, "query_id long, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
