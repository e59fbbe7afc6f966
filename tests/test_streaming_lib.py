"""Streaming jobs over small made-up files: restarts continue from the checkpoint, late rows are dropped."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stratus.schemas import STAGING_SCHEMA
from stratus.sinks.warehouse import Warehouse
from stratus.streaming import ingest as SI
from stratus.streaming import monitoring as SM
from stratus.streaming.common import file_stream

POINT = (Decimal("52.5170000"), Decimal("13.3889000"))


def _rows(spark, items):
    """Made-up staged readings from (id, 'YYYY-MM-DD HH:MM', temperature, loaded 'YYYY-MM-DD')."""
    out = []
    for rid, when, temp, loaded in items:
        t = dt.datetime.strptime(when, "%Y-%m-%d %H:%M")
        rec = {f.name: None for f in STAGING_SCHEMA.fields}
        rec.update(weather_dtl_id=rid, latitude=POINT[0], longitude=POINT[1], location="Alpha",
                   unixtimestamp=int((t - dt.datetime(1970, 1, 1)).total_seconds()), date_time=t, sunrise=t,
                   sunset=t, temperature=Decimal(temp), is_active=True,
                   created_at=dt.datetime.strptime(loaded, "%Y-%m-%d"))
        out.append(tuple(rec[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(out, STAGING_SCHEMA)


def test_hourly_counts_continue_after_restart(spark, scratch):
    first = [(1, "2024-07-01 10:05", "290.00", "2024-07-02"), (2, "2024-07-01 10:40", "295.00", "2024-07-02")]
    second = [(3, "2024-07-01 10:50", "280.00", "2024-07-03"), (4, "2024-07-01 11:00", "300.00", "2024-07-03")]
    _rows(spark, first).coalesce(1).write.parquet(f"{scratch}/in", mode="append")
    SM.hourly_counts(file_stream(spark, f"{scratch}/in", STAGING_SCHEMA), f"{scratch}/ck", f"{scratch}/out")
    _rows(spark, second).coalesce(1).write.parquet(f"{scratch}/in", mode="append")
    # A new query with the same checkpoint resumes: only the new file is read, the state continues.
    SM.hourly_counts(file_stream(spark, f"{scratch}/in", STAGING_SCHEMA), f"{scratch}/ck", f"{scratch}/out")
    got = {str(r.window_start): (r.readings, str(r.min_temperature), str(r.max_temperature))
           for r in SM.latest_hourly_counts(spark, f"{scratch}/out").collect()}
    assert got == {"2024-07-01 10:00:00": (3, "280.00", "295.00"), "2024-07-01 11:00:00": (1, "300.00", "300.00")}


def test_late_window_means_drop_late_readings(spark, scratch):
    on_time = [(i, f"2024-07-0{d} 12:00", "290.00", f"2024-07-0{d}") for i, d in enumerate(range(1, 7), start=1)]
    late = [(99, "2024-07-01 13:00", "350.00", "2024-07-09")]
    _rows(spark, on_time).coalesce(1).write.parquet(f"{scratch}/in", mode="append")
    SM.late_window_means(file_stream(spark, f"{scratch}/in", STAGING_SCHEMA, files_per_trigger=1),
                         f"{scratch}/ck", f"{scratch}/out")
    _rows(spark, late).coalesce(1).write.parquet(f"{scratch}/in", mode="append")
    SM.late_window_means(file_stream(spark, f"{scratch}/in", STAGING_SCHEMA, files_per_trigger=1),
                         f"{scratch}/ck", f"{scratch}/out")
    got = {str(r.reading_date): (r.mean_temperature, r.readings)
           for r in spark.read.parquet(f"{scratch}/out").collect()}
    # Days closed by the watermark are emitted once; the late reading for July 1 never counts.
    assert got.get("2024-07-01") == (290.0, 1)
    assert all(v == (290.0, 1) for v in got.values())


def test_bodies_of_a_batch_are_read_once(spark, scratch):
    # Made-up responses of two complete runs; what their bodies hold does not matter here.
    spark.range(10).selectExpr(
        "id AS response_id", "id DIV 5 AS run_id", "1L AS location_id", "CAST(1 AS DECIMAL(10,7)) AS request_latitude",
        "CAST(2 AS DECIMAL(10,7)) AS request_longitude", "CAST(id % 5 + 1 AS INT) AS days_back", "0L AS dt", "'' AS url", "200 AS status",
        "TIMESTAMP_NTZ'2025-01-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS INT)) AS fetched_at", "'{}' AS body").write.parquet(f"{scratch}/in")
    places = spark.sql("SELECT 1L AS place_id, CAST(1 AS DECIMAL(10,7)) AS request_latitude, CAST(2 AS DECIMAL(10,7)) AS request_longitude, "
                       "'Alpha' AS city, TIMESTAMP_NTZ'2025-01-01 00:00:00' AS resolved_at")
    read = spark.sparkContext.accumulator(0)

    def counted(body):
        read.add(1)
        return body

    stream = file_stream(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema).withColumn("body", F.udf(counted, "string")("body"))
    SI.ingest_stream(stream, f"{scratch}/ck", Warehouse(spark, f"{scratch}/wh"), places, "2026-01-01 06:30:00")
    assert read.value == 10
    assert spark.read.parquet(f"{scratch}/wh/_stream_completed").count() == 2
