"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import path_exists


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream (files in arrival order)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to ``root/batch=<id>``, replacing an earlier attempt.

    Only the folder of this batch id is replaced; it is written by no one but
    the query that owns the checkpoint, and only a replay of the same batch
    (after a failure) finds it already there.
    """
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Union of the per-batch outputs (optionally only batches before ``before``); None if there are none."""
    if not path_exists(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    df = reader.option("basePath", root).parquet(root)
    if "batch" not in df.columns:
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
