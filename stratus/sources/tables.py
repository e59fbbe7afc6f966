"""Reading the model's tables.

Each table is a Parquet dataset named ``<name>.parquet`` (a file or a folder)
under a tables folder.  Reads are lazy: callers select columns and filters and
Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("locations", "places", "raw_responses", "weather_readings")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the model from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(tables_dir, name))
