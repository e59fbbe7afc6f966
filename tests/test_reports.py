"""Reports against SQL or plain Python, on the small scale and on the odd tables."""

import pytest

from stratus.plans import reports as J
from stratus.sources.tables import load_table
from tests import brute
from tests.conftest import tables
from tests.oracle import compare

CASES = [
    (J.daily_stats, J.DAILY_STATS_SQL),
    (J.daily_summary_first_tie, J.DAILY_SUMMARY_FIRST_TIE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_sql(spark, scale, job, sql):
    compare(job(spark, tables(scale)), sql, scale)


def _readings(spark, scale):
    return [r.asDict() for r in load_table(spark, tables(scale), "weather_readings").collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peaks_by_year_and_their_readings(spark, scale):
    readings = _readings(spark, scale)
    by_year = J.monthly_peak_report_year_month(spark, tables(scale)).collect()
    assert sorted(map(tuple, by_year), key=str) == sorted(brute.monthly_peaks(readings, with_year=True), key=str)
    found = [(r.weather_dtl_id, r.temperature, r.highest_temp) for r in J.readings_at_monthly_max(spark, tables(scale)).collect()]
    assert sorted(found) == sorted((r["weather_dtl_id"], r["temperature"], r["temperature"]) for r in brute.at_peak(readings))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_reports(spark, scale, scratch):
    got = J.monthly_peak_report(spark, tables(scale), warehouse_root=scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute.monthly_peaks(_readings(spark, scale)), key=str)
    J.daily_summary_report(spark, tables(scale), warehouse_root=scratch)
    table = spark.table("dev.agg_weather_details")
    n = table.count()
    ids = sorted(r[0] for r in table.select("agg_weather_dtl_id").collect())
    assert ids == list(range(1, n + 1))
    assert table.select("created_at").distinct().count() == 1
    assert table.where("NOT is_active").count() == 0
