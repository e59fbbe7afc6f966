"""Report jobs over the staging history (``weather_readings``).

``monthly_peak_report`` and ``daily_summary_report`` also publish their rows as
report tables: a complete new version is written and then made current, ids
restart at 1, every row is active and one ``created_at`` stamps the write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import reports as R
from stratus.plans.sql import exact_mean_sql
from stratus.schemas import DAILY_SUMMARY_COLUMNS, MONTHLY_PEAK_COLUMNS
from stratus.session import ScratchTables, scratch_path
from stratus.sinks.warehouse import DAILY_SUMMARY_TABLE, MONTHLY_PEAK_TABLE, Warehouse
from stratus.sources.tables import load_table

# Load time stamped on rows written by the jobs when none is given.
DEFAULT_LOADED_AT = dt.datetime(2026, 1, 1, 6, 30, 0)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "weather_readings")


def _publish(spark: SparkSession, report: str, rows: DataFrame, columns: list[str],
             warehouse_root: str | None, loaded_at) -> DataFrame:
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    wh.create_tables()
    wh.publish_report(report, rows, loaded_at)
    return wh.read_report(report).select(*columns)


def monthly_peak_report(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                        loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Hottest days per grid point and month of the year, published as a report table."""
    rows = R.monthly_peak_report(_readings(spark, tables_dir))
    return _publish(spark, MONTHLY_PEAK_TABLE, rows, MONTHLY_PEAK_COLUMNS, warehouse_root, loaded_at)


def monthly_peak_report_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly peak report with each year's months kept apart."""
    return R.monthly_peak_report(_readings(spark, tables_dir), period="year_month")


def readings_at_monthly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading at its grid point's month-of-year maximum, with the maximum."""
    return R.readings_at_monthly_max(_readings(spark, tables_dir))


_DAILY_AGG = f"""
  SELECT CAST(date_time AS DATE) AS d,
         {exact_mean_sql('temperature')} AS avg_temperature,
         min(temperature) AS min_temperature,
         max(temperature) AS max_temperature,
         count(temperature) AS temperature_count,
         count(*) AS row_count
  FROM weather_readings GROUP BY 1
"""

DAILY_STATS_SQL = f"""
SELECT d AS reading_date, avg_temperature, min_temperature, max_temperature, temperature_count, row_count
FROM ({_DAILY_AGG}) agg
"""


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum temperature per UTC day, with counts."""
    return R.daily_stats(_readings(spark, tables_dir))


def daily_summary_report(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                         loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Daily mean and minimum with every coldest and hottest coordinate, published as a report table."""
    scratch = ScratchTables(spark)
    rows = R.daily_summary_report(_readings(spark, tables_dir), stage=scratch)
    published = _publish(spark, DAILY_SUMMARY_TABLE, rows, DAILY_SUMMARY_COLUMNS, warehouse_root, loaded_at)
    scratch.cleanup()
    return published


DAILY_SUMMARY_FIRST_TIE_SQL = f"""
WITH agg AS ({_DAILY_AGG}),
ext AS (
  SELECT CAST(w.date_time AS DATE) AS d, w.date_time, w.latitude, w.longitude,
         w.temperature = a.min_temperature AS is_min, w.temperature = a.max_temperature AS is_max
  FROM weather_readings w JOIN agg a ON CAST(w.date_time AS DATE) = a.d
),
lo AS (SELECT d, latitude, longitude, row_number() OVER (PARTITION BY d ORDER BY date_time, latitude, longitude) rn
       FROM ext WHERE is_min),
hi AS (SELECT d, latitude, longitude, row_number() OVER (PARTITION BY d ORDER BY date_time, latitude, longitude) rn
       FROM ext WHERE is_max)
SELECT agg.d AS date_of_reading, agg.avg_temperature, agg.min_temperature,
       lo.latitude AS min_temp_latitude, lo.longitude AS min_temp_longitude,
       hi.latitude AS max_temp_latitude, hi.longitude AS max_temp_longitude
FROM agg LEFT JOIN lo ON lo.d = agg.d AND lo.rn = 1 LEFT JOIN hi ON hi.d = agg.d AND hi.rn = 1
"""


def daily_summary_first_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary with a single coldest and hottest reading per day."""
    return R.daily_summary_report(_readings(spark, tables_dir), ties="first")
