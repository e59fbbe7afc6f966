"""The row before each reading, on small made-up series."""

import pytest

from stratus.operators import series as S

# Made-up readings: id, latitude, longitude, time, condition, temperature.  The first point has repeats, a reading alone
# in its day and one without a time; the others lack coordinates.
DAY = 86400
READINGS = [
    (1, 10, 20, 100, "Rain", 1), (2, 10, 20, 100, "Rain", 1), (3, 10, 20, 3700, None, 2), (4, 10, 20, 7301, " rain ", 3),
    (5, 10, 20, DAY - 1, "", None), (6, 10, 20, DAY + 3599, "Snow", 4), (7, 10, 20, 4 * DAY, "Snow", 5), (8, 10, 20, 6 * DAY, "Rain", 6),
    (9, 10, 20, None, "Fog", 7), (10, None, 20, 5, "Rain", 8), (11, None, 20, 2 * DAY, "Snow", 9), (12, None, None, 3 * DAY, "Snow", 9),
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = spark.createDataFrame(
        READINGS, "weather_dtl_id long, latitude int, longitude int, unixtimestamp long, weather_group string, temperature int")
    return rows.selectExpr(
        "weather_dtl_id", "CAST(latitude AS decimal(10,7)) AS latitude", "CAST(longitude AS decimal(10,7)) AS longitude",
        "unixtimestamp", "weather_group", "CAST(temperature AS decimal(18,2)) AS temperature")


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _rows_shuffled(df) -> list[int]:
    """Rows that each exchange of a finished query wrote, in ascending order."""
    df.collect()
    found, nodes = [], [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        below = node.plan() if node.nodeName() in ("ShuffleQueryStage", "ResultQueryStage") else None
        children = node.children()
        nodes += [below] if below is not None else [children.apply(i) for i in range(children.size())]
    return sorted(found)


def test_gaps_within_and_between_days(readings):
    found = {tuple(r)[1:] for r in S.missing_hour_gaps(readings).collect()}
    assert found == {
        (20, 3700, 7301, 3601, 1), (20, 7301, DAY - 1, DAY - 7302, 21), (20, DAY + 3599, 4 * DAY, 3 * DAY - 3599, 71),
        (20, 4 * DAY, 6 * DAY, 2 * DAY, 47), (20, 5, 2 * DAY, 2 * DAY - 5, 47)}


def test_gaps_shuffle_readings_once(readings):
    """Only the ends of a day are shuffled again; no join brings the readings together with a summary of them."""
    plan = _final_plan(S.missing_hour_gaps(readings))
    assert "Join" not in plan and "Aggregate" not in plan
    assert plan.count("+- Exchange hashpartitioning(latitude") == 2 and plan.count("ReusedExchange") == 1


def test_transitions_within_and_between_days(readings):
    found = {tuple(r) for r in S.condition_transition_counts(readings).collect()}
    assert found == {
        ("fog", "rain", 1), ("rain", "rain", 1), ("rain", "none", 2), ("none", "rain", 1), ("none", "snow", 1), ("snow", "snow", 1),
        ("snow", "rain", 1), ("rain", "snow", 1)}


def test_transitions_shuffle_only_the_ends_of_a_day_again(spark):
    """Of 48 hourly readings of two days, four are the first or last of their day."""
    hourly = spark.range(48).selectExpr(
        "id AS weather_dtl_id", "CAST(1 AS decimal(10,7)) AS latitude", "CAST(2 AS decimal(10,7)) AS longitude",
        "3600 * id AS unixtimestamp", "'Rain' AS weather_group")
    found = S.condition_transition_counts(hourly)
    assert [tuple(r) for r in found.collect()] == [("rain", "rain", 47)]
    assert "Join" not in _final_plan(found)
    assert _rows_shuffled(found)[-2:] == [4, 48]


def test_repeated_ids_lose_no_reading(readings):
    """Rows equal in time and id, some in all columns: each comes out once, with a previous reading unless it is a point's first."""
    twice = readings.unionByName(readings.selectExpr(*[c for c in readings.columns if c != "temperature"], "temperature + 1 AS temperature")).unionByName(readings)
    found = S.temperature_change_between_readings(twice).collect()
    assert sorted(r["weather_dtl_id"] for r in found) == sorted(3 * [r[0] for r in READINGS])
    assert sum(r["prev_weather_dtl_id"] is None for r in found) == 3
