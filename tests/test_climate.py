"""Climate and time-series jobs against their reference SQL."""

import pytest

from stratus.operators.series import moving_average_24h
from stratus.plans import climate as J
from tests.conftest import tables
from tests.oracle import compare

NAMES = [
    "hottest_points_top_k", "coldest_days_per_point", "heat_wave_runs", "frost_days_per_month",
    "point_day_completeness", "cumulative_monthly_precipitation", "condition_frequency_monthly", "wind_rose",
    "point_monthly_mean_rank", "grid_cell_daily_mean", "precipitation_rollup", "hour_of_day_temperature_profile",
    "local_date_daily_stats", "station_daily_summary", "station_monthly_climate", "daily_precipitation_totals",
    "point_history_span", "fog_risk_hours", "late_load_audit", "temperature_anomaly_zscore",
    "temperature_change_between_readings", "missing_hour_gaps", "moving_average_24h", "temperature_gap_fill",
    "condition_transition_counts",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    compare(job(spark, tables(scale)), sql, scale)


def test_trailing_mean_of_a_busy_point_takes_running_totals(spark):
    """A window that is summed anew for each of its rows takes the square of their number."""
    rows = spark.range(20_000).selectExpr(
        "id AS weather_dtl_id", "CAST(1 AS decimal(10,7)) AS latitude", "CAST(NULL AS decimal(10,7)) AS longitude",
        "id DIV 2 * 10 AS unixtimestamp", "CAST(IF(id % 5 = 0, NULL, id % 7) AS decimal(18,2)) AS temperature")
    found = moving_average_24h(rows)
    assert "RangeFrame, -" not in found._jdf.queryExecution().optimizedPlan().toString()
    means = {r["weather_dtl_id"]: (r["avg_temp_24h"], r["readings_24h"]) for r in found.collect()}
    assert len(means) == 20_000
    for at in (0, 1, 9_999, 17_279, 17_280, 19_998):
        last = at // 2 * 2 + 1
        held = [i % 7 for i in range(max(0, last + 1 - 17_280), last + 1) if i % 5]
        assert means[at] == (sum(held) / len(held), len(held))
