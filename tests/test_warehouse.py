"""Write guarantees of the warehouse: all-or-nothing appends and atomic report replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators.reports import monthly_peak_report
from stratus.plans import ingest as IG
from stratus.sinks.warehouse import MONTHLY_PEAK_TABLE, Warehouse
from stratus.sources.tables import load_table
from tests.conftest import tables

LOADED = dt.datetime(2026, 1, 1, 6, 30)


def _failing(df):
    """The same rows, but the plan raises an error on one of them while the job runs."""
    marker = F.col("weather_dtl_id") == F.lit(df.agg(F.max("weather_dtl_id")).first()[0])
    return df.withColumn("location", F.when(marker, F.raise_error(F.lit("failure for the test"))).otherwise(F.col("location")))


def test_failed_append_leaves_staging_unchanged(spark, scratch):
    hist = load_table(spark, tables("sf0.001"), "weather_readings")
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.append_staging(hist.limit(100))
    before = sorted(tuple(r) for r in wh.read_staging().collect())
    with pytest.raises(Exception):
        wh.append_staging(_failing(hist))
    assert sorted(tuple(r) for r in wh.read_staging().collect()) == before


def test_failed_refresh_keeps_old_report(spark, scratch):
    hist = load_table(spark, tables("sf0.001"), "weather_readings")
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.publish_report(MONTHLY_PEAK_TABLE, monthly_peak_report(hist), LOADED)
    old = sorted(tuple(r) for r in wh.read_report(MONTHLY_PEAK_TABLE).collect())
    bad = monthly_peak_report(hist).withColumn("location", F.raise_error(F.lit("failure for the test")))
    with pytest.raises(Exception):
        wh.publish_report(MONTHLY_PEAK_TABLE, bad, LOADED)
    assert sorted(tuple(r) for r in wh.read_report(MONTHLY_PEAK_TABLE).collect()) == old
    assert sorted(tuple(r) for r in spark.table(f"dev.{MONTHLY_PEAK_TABLE}").collect()) == old
    # A second good refresh replaces the rows and restarts the ids.
    wh.publish_report(MONTHLY_PEAK_TABLE, monthly_peak_report(hist), LOADED)
    ids = sorted(r[0] for r in wh.read_report(MONTHLY_PEAK_TABLE).select("max_temp_loc_id").collect())
    assert ids == list(range(1, len(old) + 1))


def test_create_tables_registers_existing_folders(spark, scratch):
    hist = load_table(spark, tables("sf0.001"), "weather_readings")
    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.publish_report(MONTHLY_PEAK_TABLE, monthly_peak_report(hist), LOADED)
    spark.sql(f"DROP TABLE dev.{MONTHLY_PEAK_TABLE}")
    Warehouse(spark, scratch).create_tables()
    assert spark.table(f"dev.{MONTHLY_PEAK_TABLE}").count() == wh.read_report(MONTHLY_PEAK_TABLE).count()


def test_failed_ingest_appends_nothing(spark, scratch):
    raw = load_table(spark, tables("sf0.01"), "raw_responses")
    places = load_table(spark, tables("sf0.01"), "places")
    wh = Warehouse(spark, scratch, history=load_table(spark, tables("sf0.01"), "weather_readings"))
    wh.create_tables()
    broken = raw.withColumn("body", F.when(F.col("response_id") == 1, F.raise_error(F.lit("failure for the test")))
                            .otherwise(F.col("body")))
    with pytest.raises(Exception):
        IG.ingest_batch(spark, wh, broken, places, LOADED)
    assert wh.read_staging().count() == load_table(spark, tables("sf0.01"), "weather_readings").count()
    assert IG.committed_runs(spark, wh) is None


def test_next_id_survives_a_missing_ledger_entry(spark, scratch):
    hist = load_table(spark, tables("sf0.001"), "weather_readings")
    wh = Warehouse(spark, scratch, history=hist)
    wh.create_tables()
    top = hist.agg(F.max("weather_dtl_id")).first()[0]
    assert IG.next_staging_id(spark, wh, wh.read_staging()) == top + 1
    # The ledger says batches reached `top`, but a later append committed rows up to top + 50
    # before its own ledger entry was written (a stop between the two writes).
    spark.createDataFrame([(1, top)], "run_id bigint, max_id bigint").write.parquet(f"{scratch}/_ingest_ledger")
    extra = hist.limit(50).withColumn("weather_dtl_id", F.monotonically_increasing_id() + F.lit(top + 1))
    wh.append_staging(extra.select(*hist.columns))
    real = wh.read_staging().agg(F.max("weather_dtl_id")).first()[0]
    assert real > top
    assert IG.next_staging_id(spark, wh, wh.read_staging()) == real + 1


def test_upsert_twice_equals_once(spark):
    from stratus.operators import ingest as I
    from stratus.operators.keys import next_id

    scale = "sf0.001"
    hist = load_table(spark, tables(scale), "weather_readings")
    incoming = I.incoming_readings(load_table(spark, tables(scale), "raw_responses"),
                                   load_table(spark, tables(scale), "places"))
    once = I.merge_revisions(hist, incoming, next_id(hist), LOADED).cache()
    twice = I.merge_revisions(once, incoming, next_id(once), LOADED)
    cols = [c for c in once.columns if c not in ("weather_dtl_id", "created_at")]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_refresh_publishes_reports_of_the_new_staging(spark, scratch):
    from stratus.operators.reports import daily_summary_report
    from stratus.schemas import DAILY_SUMMARY_COLUMNS, MONTHLY_PEAK_COLUMNS
    from stratus.sinks.warehouse import DAILY_SUMMARY_TABLE

    scale = "sf0.01"
    staging = IG.ingest_and_refresh_reports(spark, tables(scale), warehouse_root=scratch)
    hist_n = load_table(spark, tables(scale), "weather_readings").count()
    assert staging.count() > hist_n
    wh = Warehouse(spark, scratch, history=load_table(spark, tables(scale), "weather_readings"))
    full = wh.read_staging()
    for report, rows, cols in [(MONTHLY_PEAK_TABLE, monthly_peak_report(full), MONTHLY_PEAK_COLUMNS),
                               (DAILY_SUMMARY_TABLE, daily_summary_report(full), DAILY_SUMMARY_COLUMNS)]:
        published = wh.read_report(report)
        assert published.select(*cols).exceptAll(rows.select(*cols)).count() == 0
        assert rows.select(*cols).exceptAll(published.select(*cols)).count() == 0
        n = published.count()
        id_col = published.columns[0]
        assert sorted(r[0] for r in published.select(id_col).collect()) == list(range(1, n + 1))
        assert published.select("created_at").distinct().count() == 1
