"""Cheap estimates for large tables: HyperLogLog distinct counts and quantile sketches.

``approx_count_distinct`` and ``percentile_approx`` merge fixed-size sketches
across partitions, so their memory does not grow with the data and a hot group
costs no more than a quiet one.  ``percentile_approx`` returns values that
occur in the data, with rank error at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import reading_date

QUANTILE_ACCURACY = 10000


def approx_distinct_points_per_day(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    return readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        reading_date("date_time").alias("reading_date")
    ).agg(F.approx_count_distinct(F.struct("latitude", "longitude"), rsd).alias("points_estimate"))


def approx_temperature_quantiles_monthly(readings: DataFrame) -> DataFrame:
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return readings.where(F.col("temperature").isNotNull()).groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month")
    ).agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "year", "month", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"), "n"
    )


def approx_distinct_natural_keys(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return readings.agg(
        F.approx_count_distinct(F.struct("latitude", "longitude", "unixtimestamp"), rsd).alias("keys_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_point_temperature_median(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull()).groupBy("latitude", "longitude").agg(
        F.percentile_approx("temperature", 0.5, QUANTILE_ACCURACY).alias("median_estimate"),
        F.count(F.lit(1)).alias("n"),
    )
