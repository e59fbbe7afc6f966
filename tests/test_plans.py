"""Physical plans keep to the design: no cross joins, Python only where unavoidable, map-side limits."""

import pytest
from stratus.operators import reports as R
from stratus.sources.tables import load_table
from tests.conftest import tables


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_peaks_limit_before_the_shuffle(spark):
    plan = _final_plan(R.monthly_peak_report(load_table(spark, tables("sf0.01"), "weather_readings")))
    limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("description" not in line and "wind_speed" not in line for line in scans)


def test_daily_summary_broadcasts_the_day_limits(spark):
    plan = _final_plan(R.daily_summary_report(load_table(spark, tables("sf0.01"), "weather_readings")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_ingest_prunes_staging_to_batch_dates(spark, scratch):
    from stratus.operators import ingest as I
    from stratus.sinks.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    wh.create_tables()
    wh.append_staging(load_table(spark, tables("sf0.001"), "weather_readings"))
    rows = I.incoming_readings(load_table(spark, tables("sf0.001"), "raw_responses"),
                               load_table(spark, tables("sf0.001"), "places"))
    plan = I.staged_keys_for_batch(wh.read_staging(), rows)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "reading_date" in plan.split("PartitionFilters: [")[1][:200]
