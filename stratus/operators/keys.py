"""Natural keys of readings: existence checks, distinct sets, fingerprints, ids and audits.

The natural key of a reading is ``(latitude, longitude, unixtimestamp)``.
Coordinates are decimals and compare by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.text import key_fingerprint as _fingerprint
from stratus.schemas import COORD, NATURAL_KEY, STAGING_COLUMNS

# Number of id blocks; fixed so that assignments do not depend on cluster settings.
ID_BLOCKS = 1024
# Rows that a task gets when whole staging rows are spread by their key.
ROWS_PER_TASK = 500_000
SPREAD_KEY = ["_day", "_slice", *NATURAL_KEY]


def new_rows_anti_join(incoming: DataFrame, existing: DataFrame, keys: list[str] = NATURAL_KEY) -> DataFrame:
    """Incoming rows whose key is not in ``existing``.

    Rows are not compared with each other, so a repeated incoming key stays
    repeated.  A NULL key part matches nothing (equi-join semantics).
    """
    return incoming.join(existing.select(*keys), keys, "left_anti")


def in_groups(rows: DataFrame, groups: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose values in all columns of ``groups`` occur there, NULL equal to NULL (``left_anti``: the others)."""
    named = groups.select(*[F.col(c).alias(f"_group_{c}") for c in groups.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in groups.columns]
    return rows.join(named, reduce(lambda a, b: a & b, same), how)


def distinct_keys(df: DataFrame, keys: list[str] = NATURAL_KEY) -> DataFrame:
    """Distinct combinations of the key columns (NULL counts as a value)."""
    return df.select(*keys).distinct()


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``, keeping only the first column (so it repeats)."""
    return df.select(*columns).distinct().select(columns[0])


def key_fingerprint(df: DataFrame) -> DataFrame:
    """``weather_dtl_id`` and the SHA-256 fingerprint of the row's natural key."""
    fields = [("latitude", COORD), ("longitude", COORD), ("unixtimestamp", T.LongType())]
    return df.select("weather_dtl_id", _fingerprint(fields).alias("fingerprint"))


def assign_ids(df: DataFrame, order: list[str], start, id_col: str = "weather_dtl_id",
               blocks: int = ID_BLOCKS) -> DataFrame:
    """Give rows the ids ``start .. start + n - 1`` without gaps, reproducibly.

    ``order`` must be a unique ordering of the rows.  Rows are spread over a
    fixed number of blocks by a hash of the first ordering column; each block
    numbers its rows in order, and a running total over the per-block counts
    (a table of at most ``blocks`` rows, broadcast) offsets them.  No step
    funnels all rows through one task, a hot value of the first ordering
    column is bounded by what shares its hash block, and the assignment
    depends only on the rows and ``order``, not on the partitioning.
    ``start`` is the first id (see :func:`next_id`).  ``df`` is read twice
    (for the numbering and for the block counts), so callers pass a
    materialised table rather than an expensive plan.
    """
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(F.col(order[0])), F.lit(blocks)))
    within = Window.partitionBy("_block").orderBy(*order)
    numbered = blocked.withColumn("_n", F.row_number().over(within))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_count"))
    offsets = counts.select(
        "_block",
        (F.sum("_count").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    return (
        numbered.join(F.broadcast(offsets), "_block")
        .withColumn(id_col, (F.col("_start") + F.col("_offset") + F.col("_n") - 1).cast("bigint"))
        .drop("_block", "_n", "_offset", "_start")
    )


def next_id(existing: DataFrame, id_col: str = "weather_dtl_id") -> int:
    """The largest stored id + 1 (1 for an empty table): one aggregate over the id column."""
    return int(existing.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("bigint")).first()[0])


def next_id_after(existing: DataFrame, hint: int | None) -> int:
    """Like :func:`next_id`, but reads only ids from ``hint`` on, an id that was stored before, if any are left."""
    if hint is not None:
        found = next_id(existing.where(F.col("weather_dtl_id") >= F.lit(int(hint))))
        if found > hint:
            return found
    return next_id(existing)


def duplicate_key_audit(df: DataFrame) -> DataFrame:
    """Every natural key stored more than once, with its id range and whether the copies agree.

    ``identical`` compares every column except the id and load time, treating
    two NULLs as equal: each row is reduced to two independent 64-bit hashes of
    those columns (NULL encoded apart from every value), and the copies agree
    when both hashes are the same on all of them.  Every aggregate is
    fixed-width, so the whole audit runs as hash aggregation with map-side
    partial aggregation.
    """
    compared = [c for c in STAGING_COLUMNS if c not in ("weather_dtl_id", "created_at") and c not in NATURAL_KEY]
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000N")) for c in compared] + [
        F.col(c).isNull() for c in compared]
    h1 = F.xxhash64(*cells)
    h2 = F.xxhash64(F.lit("second"), *reversed(cells))
    per_key = df.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("weather_dtl_id").alias("min_id"),
        F.max("weather_dtl_id").alias("max_id"),
        F.min(h1).alias("_a1"), F.max(h1).alias("_b1"),
        F.min(h2).alias("_a2"), F.max(h2).alias("_b2"),
        F.count_distinct("temperature").alias("_temps"),
        F.max(F.col("temperature").isNull().cast("int")).alias("_has_null"),
    )
    identical = (F.col("_a1") == F.col("_b1")) & (F.col("_a2") == F.col("_b2"))
    return per_key.where(F.col("row_count") >= 2).select(
        *NATURAL_KEY, "row_count", "min_id", "max_id", identical.alias("identical"),
        (F.col("_temps") + F.col("_has_null")).alias("distinct_temperatures"),
    )


def spread_by_key(rows: DataFrame) -> DataFrame:
    """Deal ``rows`` out so that those of one natural key share a task, and most of a day's rows too.

    Windows over ``SPREAD_KEY`` and a write by reading date then need no further
    shuffle.  Days with many rows are cut into slices and the number of tasks
    follows the number of rows, so a task's share stays the same.  ``rows`` are
    read twice (their times are counted first), so callers pass stored tables.
    """
    days = rows.withColumn("_day", F.floor(F.col("unixtimestamp") / 86400))
    slices = days.groupBy(F.col("_day").alias("_of")).agg(F.ceil(F.count("*") / F.lit(ROWS_PER_TASK)).alias("_slices"))
    cut = days.join(F.broadcast(slices), F.col("_day").eqNullSafe(F.col("_of"))).withColumn(
        "_slice", F.pmod(F.xxhash64(*NATURAL_KEY), F.col("_slices"))).drop("_of", "_slices")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + rows.count() // ROWS_PER_TASK
    return cut.repartition(tasks, "_day", "_slice")


def first_loaded_per_key(df: DataFrame) -> DataFrame:
    """For each natural key (NULL equal to NULL), the row with the smallest ``weather_dtl_id``.

    Rows are sorted only once they are spread by key, so a task's memory
    follows its share of them, not the size of the files that it reads.
    """
    order = Window.partitionBy(*SPREAD_KEY).orderBy(F.col("weather_dtl_id").asc_nulls_last())
    return spread_by_key(df).withColumn("_n", F.row_number().over(order)).where("_n = 1").select(*df.columns)
