"""Payload validation, flattening and ingest against plain-Python versions of the rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.plans import ingest as IG
from stratus.schemas import READING_COLUMNS
from tests import brute
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def _appended_counter(rows):
    cols = READING_COLUMNS
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_ingest(spark, scale, scratch):
    want, start = brute.ingest(tables(scale))
    got = IG.incremental_ingest(spark, tables(scale), warehouse_root=scratch)
    rows = got.collect()
    assert _appended_counter(r.asDict() for r in rows) == _appended_counter(want)
    ids = sorted(r.weather_dtl_id for r in rows)
    assert ids == list(range(start, start + len(rows)))
    assert all(r.is_active for r in rows) and len({r.created_at for r in rows}) <= 1
    # The rows were committed to the partitioned staging folder.
    staged = spark.read.parquet(f"{scratch}/staging/stg_weather_detail_info")
    assert staged.count() == len(rows)
    assert "reading_date" in staged.columns


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_ingest_twice_adds_nothing(spark, scale, scratch):
    first = IG.incremental_ingest(spark, tables(scale), warehouse_root=scratch).count()
    from stratus.sinks.warehouse import Warehouse
    from stratus.sources.tables import load_table

    wh = Warehouse(spark, scratch, history=load_table(spark, tables(scale), "weather_readings"))
    # A second job over the same landed responses: the ledger skips every committed run,
    # and even without the ledger the anti join would find every key staged.
    again = IG.ingest_batch(spark, wh, load_table(spark, tables(scale), "raw_responses"),
                            load_table(spark, tables(scale), "places"), IG.DEFAULT_LOADED_AT)
    assert first > 0 and again.count() == 0
    staged = wh.read_staging().drop("reading_date")
    ledger_free = Warehouse(spark, scratch + "/other", history=staged)
    again2 = IG.ingest_batch(spark, ledger_free, load_table(spark, tables(scale), "raw_responses"),
                             load_table(spark, tables(scale), "places"), IG.DEFAULT_LOADED_AT)
    assert again2.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_replay_raw_to_staging(spark, scale, scratch):
    want, _ = brute.ingest(tables(scale), with_history=False)
    rows = IG.replay_raw_to_staging(spark, tables(scale), warehouse_root=scratch).collect()
    assert _appended_counter(r.asDict() for r in rows) == _appended_counter(want)
    assert sorted(r.weather_dtl_id for r in rows) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_run_load_outcome(spark, scale):
    responses, _, staged_rows = brute.load(tables(scale))
    checks, run_ok = brute.validate_all(responses)
    staged = {(a, b, c) for a, b, c, _ in staged_rows}
    got = {r.run_id: r for r in IG.run_load_outcome(spark, tables(scale)).collect()}
    assert got.keys() == run_ok.keys()
    for run, ok in run_ok.items():
        rs = [r for r in responses.values() if r[1] == run]
        rows = [row for r in rs for row in brute.flatten(r[5])] if ok else []
        new = [x for x in rows if (x["latitude"], x["longitude"], x["unixtimestamp"]) not in staged]
        assert (got[run].responses, got[run].run_valid, got[run].hourly_rows, got[run].new_rows) == (
            len(rs), ok, len(rows), len(new)), run


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_assign_staging_ids_repeatable(spark, scale):
    a = IG.assign_staging_ids(spark, tables(scale))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = IG.assign_staging_ids(spark, tables(scale))
        sa = sorted(tuple(r) for r in a.collect())
        sb = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sa == sb
    ids = [r[0] for r in sa]
    start = spark.read.parquet(f"{tables(scale)}/weather_readings.parquet").agg(F.max("weather_dtl_id")).first()[0] + 1
    assert sorted(ids) == list(range(start, start + len(ids)))
    assert len(ids) == IG.new_rows_anti_join(spark, tables(scale)).count()


def test_ingest_one_per_key_option(spark, scratch):
    from stratus.sinks.warehouse import Warehouse
    from stratus.sources.tables import load_table

    scale = "odd"
    wh = Warehouse(spark, scratch, history=load_table(spark, tables(scale), "weather_readings"))
    wh.create_tables()
    rows = IG.ingest_batch(spark, wh, load_table(spark, tables(scale), "raw_responses"),
                           load_table(spark, tables(scale), "places"), IG.DEFAULT_LOADED_AT, one_per_key=True)
    want, _ = brute.ingest(tables(scale))
    keys = {(w["latitude"], w["longitude"], w["unixtimestamp"]) for w in want}
    got = [(r.latitude, r.longitude, r.unixtimestamp) for r in rows.collect()]
    assert len(got) == len(set(got)) and set(got) == keys
