"""Jobs that set up the warehouse and keep its staging table in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import upkeep as U
from stratus.plans.ingest import ingest_batch
from stratus.plans.reports import DEFAULT_LOADED_AT
from stratus.schemas import STAGING_COLUMNS
from stratus.session import scratch_path
from stratus.sinks.warehouse import DAILY_SUMMARY_TABLE, MONTHLY_PEAK_TABLE, STAGING_TABLE, Warehouse
from stratus.sources.tables import load_table


def _warehouse(spark: SparkSession, tables_dir: str, root: str | None) -> Warehouse:
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"), history=load_table(spark, tables_dir, "weather_readings"))
    warehouse.create_tables()
    return warehouse


def gap_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that would fill the missing hours of every grid point's staged history."""
    return U.gap_requests(load_table(spark, tables_dir, "weather_readings"))


GAP_BACKFILL_REQUESTS_SQL = """
WITH r AS (
  SELECT latitude, longitude, CAST(date_time AS DATE) AS d, hour(date_time) AS h
  FROM weather_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), dates AS (
  SELECT latitude, longitude, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d
  FROM r GROUP BY latitude, longitude
), missing AS (
  SELECT latitude, longitude, d AS request_date, CAST(24 - count(DISTINCT h) AS INTEGER) AS missing_hours,
         CAST(epoch(d) AS BIGINT) + 43200 AS dt
  FROM dates LEFT JOIN r USING (latitude, longitude, d) GROUP BY latitude, longitude, d
)
SELECT *, 'https://api.wx-archive.example/v1/hourly-history?lat=' || rtrim(rtrim(CAST(latitude AS VARCHAR), '0'), '.')
            || '&lon=' || rtrim(rtrim(CAST(longitude AS VARCHAR), '0'), '.') || '&dt=' || CAST(dt AS VARCHAR) AS url
FROM missing WHERE missing_hours > 0
"""


def unify_location_names(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace staging by the same readings with one place name per grid point."""
    warehouse = _warehouse(spark, tables_dir, warehouse_root)
    warehouse.replace_staging(U.unify_names(warehouse.read_staging()))
    return warehouse.read_staging().select(*STAGING_COLUMNS)


def warehouse_setup(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the three tables, import the existing history and list every column with its table's rows."""
    warehouse = _warehouse(spark, tables_dir, warehouse_root)
    warehouse.import_history()
    listed = []
    for schema, name in ((warehouse.staging_db, STAGING_TABLE), (warehouse.report_db, MONTHLY_PEAK_TABLE),
                         (warehouse.report_db, DAILY_SUMMARY_TABLE)):
        table = spark.table(f"{schema}.{name}")
        columns = [c for c in table.dtypes if schema != warehouse.staging_db or c[0] in STAGING_COLUMNS]
        rows = table.count()
        listed += [(schema, name, position, *column, rows) for position, column in enumerate(columns, 1)]
    return spark.createDataFrame(
        listed, "schema_name string, table_name string, position int, column_name string, data_type string, row_count bigint")


def staging_partition_health(spark: SparkSession, tables_dir: str, loaded_at=DEFAULT_LOADED_AT,
                             warehouse_root: str | None = None) -> DataFrame:
    """Rows, files and bytes per reading date of staging after an ingest into the imported history."""
    warehouse = _warehouse(spark, tables_dir, warehouse_root)
    warehouse.import_history()
    ingest_batch(spark, warehouse, load_table(spark, tables_dir, "raw_responses"), load_table(spark, tables_dir, "places"), loaded_at)
    return warehouse.partition_health()
