"""Rewrites of the whole staging table keep each task's share of it small."""

from stratus.operators import keys
from stratus.operators.ingest import incoming_readings, merge_revisions
from stratus.schemas import STAGING_COLUMNS
from stratus.sinks.warehouse import Warehouse
from stratus.sources.tables import load_table
from tests.conftest import tables


def test_compaction_gives_more_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr(
        "id AS weather_dtl_id", "CAST(id % 10 AS decimal(10,7)) AS latitude", "CAST(NULL AS decimal(10,7)) AS longitude", "id % 1000 AS unixtimestamp")
    found = keys.first_loaded_per_key(rows)
    shares = found.rdd.glom().map(len).collect()
    assert sum(shares) == 1000 and len(shares) >= 40 and max(shares) < 250
    assert sorted(r[0] for r in found.collect()) == list(range(1000))


def test_merge_moves_stored_rows_once(spark):
    """Joining stored rows with revised ones and then writing them by date would move them twice."""
    stored = load_table(spark, tables("sf0.001"), "weather_readings")
    incoming = incoming_readings(load_table(spark, tables("sf0.001"), "raw_responses"), None)
    merged = merge_revisions(stored, incoming, keys.next_id(stored), "2026-01-01 00:00:00")
    assert merged.columns == STAGING_COLUMNS
    assert "LeftAnti" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_small_dates_are_written_as_one_file(spark, scratch):
    """Also if the session shuffles to few partitions, each larger than what a task should get."""
    rows = load_table(spark, tables("sf0.01"), "weather_readings")
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    size = spark.conf.get(name)
    spark.conf.set(name, "128k")
    try:
        warehouse = Warehouse(spark, scratch)
        warehouse.append_staging(rows.repartition(8))
    finally:
        spark.conf.set(name, size)
    health = warehouse.partition_health().selectExpr("sum(row_count)", "max(file_count)").first()
    assert tuple(health) == (rows.count(), 1)
