"""Staging as one table for batch jobs, the stream and the catalog; rows with missing values are kept."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from stratus.operators.learn import reading_anomalies
from stratus.operators.spatial import proximity_components
from stratus.plans import ingest
from stratus.plans.ingest import ingest_batch
from stratus.schemas import STAGING_COLUMNS
from stratus.session import shared_dir
from stratus.sinks.warehouse import Warehouse
from stratus.sources.tables import load_table
from stratus.streaming import ingest as streamed
from stratus.streaming import monitoring
from stratus.streaming.common import file_stream, read_batches
from tests.conftest import tables

LOADED_AT = "2026-01-02 00:00:00"


@pytest.fixture
def readings(spark):
    return load_table(spark, tables("sf0.001"), "weather_readings").select(*STAGING_COLUMNS)


def test_rows_without_a_date_are_staged_and_listed(spark, scratch, readings):
    rows = readings.orderBy("weather_dtl_id").limit(10)
    rows = rows.withColumn("date_time", F.when(F.col("weather_dtl_id") % 2 == 0, F.col("date_time")))
    for root in (f"{scratch}/first", f"{scratch}/second"):  # the catalog follows the warehouse in use
        warehouse = Warehouse(spark, root)
        warehouse.create_tables()
        assert spark.table("staging.stg_weather_detail_info").count() == 0
        assert spark.table("dev.agg_weather_details").count() == spark.table("dev.agg_max_temp_location").count() == 0
        warehouse.append_staging(rows)
        assert warehouse.read_staging().count() == 10
        assert spark.table("staging.stg_weather_detail_info").count() == 10


def test_batch_after_stream_loads_nothing_twice(spark, scratch):
    raw, places = (load_table(spark, tables("sf0.001"), name) for name in ("raw_responses", "places"))
    raw.write.parquet(f"{scratch}/landed")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    warehouse.create_tables()
    streamed.ingest_stream(file_stream(spark, f"{scratch}/landed", raw.schema), f"{scratch}/checkpoint", warehouse, places, LOADED_AT)
    keys = ["latitude", "longitude", "unixtimestamp"]
    before = warehouse.read_staging()
    loaded, known = before.count(), before.select(*keys).distinct()
    assert loaded > 0
    appended = ingest_batch(spark, warehouse, raw, places, LOADED_AT)
    assert appended.join(known, keys).count() == 0
    after = warehouse.read_staging()
    named = spark.table("staging.stg_weather_detail_info")
    assert named.exceptAll(after).count() == after.exceptAll(named).count() == 0
    assert after.select("weather_dtl_id").distinct().count() == after.count() == loaded + appended.count()


def test_stream_looks_for_the_largest_id_once(spark, scratch, monkeypatch):
    raw, places, history = (load_table(spark, tables("sf0.001"), name) for name in ("raw_responses", "places", "weather_readings"))
    raw.repartitionByRange(3, "fetched_at").write.parquet(f"{scratch}/landed")
    warehouse = Warehouse(spark, f"{scratch}/warehouse", history=history)
    lookups, look = [], streamed.next_id_after
    monkeypatch.setattr(streamed, "next_id_after", lambda *a: lookups.append(a) or look(*a))
    stream = file_stream(spark, f"{scratch}/landed", raw.schema, files_per_trigger=1)
    streamed.ingest_stream(stream, f"{scratch}/checkpoint", warehouse, places, LOADED_AT)
    assert len(lookups) == 1
    completed = read_batches(spark, f"{warehouse.root}/{streamed.COMPLETED_RUNS}")
    assert completed.select("batch").distinct().count() > 1
    stored, appended = history.agg(F.max("weather_dtl_id")).first()[0], warehouse.read_appended()
    ids = sorted(r[0] for r in appended.select("weather_dtl_id").collect())
    assert ids == list(range(stored + 1, stored + 1 + len(ids)))
    # A batch job afterwards reads only ids from the largest one that the stream recorded.
    hints = []
    monkeypatch.setattr(ingest, "next_id_after", lambda existing, hint: hints.append(hint) or look(existing, hint))
    assert ingest.next_staging_id(spark, warehouse, warehouse.read_staging()) == ids[-1] + 1
    assert hints == [ids[-1]]


def test_first_seen_rows_reach_the_sink_once(spark, scratch, readings):
    row = readings.filter("temperature IS NOT NULL").limit(1).withColumn("temperature", F.lit(310).cast("decimal(18,2)"))
    for batch in range(3):  # the same point and day again and again, with a restart in between
        row.withColumn("weather_dtl_id", F.lit(batch).cast("bigint")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = file_stream(spark, f"{scratch}/in", row.schema, files_per_trigger=1)
        monitoring.heat_alerts(stream, f"{scratch}/checkpoint", f"{scratch}/alerts")
    assert [r["weather_dtl_id"] for r in read_batches(spark, f"{scratch}/alerts").collect()] == [0]


def test_hours_stay_utc_wall_time_in_any_session(spark, scratch, readings):
    readings.limit(50).write.parquet(f"{scratch}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        monitoring.hourly_counts(file_stream(spark, f"{scratch}/in", readings.schema), f"{scratch}/checkpoint", f"{scratch}/out")
        found = monitoring.latest_hourly_counts(spark, f"{scratch}/out")
        assert dict(found.dtypes)["window_start"] == "timestamp_ntz"
        expected = spark.read.parquet(f"{scratch}/in").selectExpr("substring(string(date_time), 1, 13) AS hour").distinct()
        assert {r[0] for r in found.selectExpr("substring(string(window_start), 1, 13)").collect()} == {r[0] for r in expected.collect()}
        assert found.filter("minute(window_start) <> 0 OR second(window_start) <> 0").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_long_chains_of_points_are_one_group(spark):
    points = spark.range(800).selectExpr("CAST(id * 0.2 - 80 AS DECIMAL(10,7)) AS latitude", "CAST(5 AS DECIMAL(10,7)) AS longitude")
    found = proximity_components(points).select("component_latitude", "component_size").distinct().collect()
    assert [(float(r[0]), r[1]) for r in found] == [(-80.0, 800)]


def test_readings_without_coordinates_are_scored(spark, readings):
    rows = readings.withColumn("latitude", F.when(F.col("weather_dtl_id") % 3 > 0, F.col("latitude")))
    assert reading_anomalies(rows).count() == rows.count()


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
