"""Estimate jobs: distinct counts and quantiles from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import estimates as E
from stratus.sources.tables import load_table


def _wr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "weather_readings")


def approx_distinct_points_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct grid points reporting on each UTC day."""
    return E.approx_distinct_points_per_day(_wr(spark, tables_dir))


def approx_temperature_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentile temperature per calendar month."""
    return E.approx_temperature_quantiles_monthly(_wr(spark, tables_dir))


def approx_distinct_natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct stored natural keys, with the exact row count."""
    return E.approx_distinct_natural_keys(_wr(spark, tables_dir))


def approx_point_temperature_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median temperature of each grid point."""
    return E.approx_point_temperature_median(_wr(spark, tables_dir))
