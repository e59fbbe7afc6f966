"""Properties: equivalent plans agree, results ignore partitioning and time zone, the codec round-trips."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import reports as R
from stratus.sources.tables import load_table
from tests.conftest import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_monthly_report_equals_window_filter_distinct(spark):
    wr = load_table(spark, tables("odd"), "weather_readings")
    composed = R.distinct_peak_days(R.filter_at_max(R.monthly_max_window(wr))).select(*R.MONTHLY_PEAK_COLUMNS)
    assert _rows(R.monthly_peak_report(wr)) == _rows(composed)


def test_daily_joins_compose_to_the_report(spark):
    wr = load_table(spark, tables("sf0.001"), "weather_readings")
    stats = R.daily_stats(wr)
    mins = R.join_min_location(stats, wr)
    both = mins.join(R.join_max_location(stats, wr).select("date_of_reading", "max_temp_latitude", "max_temp_longitude"),
                     "date_of_reading", "left")
    assert _rows(both.select(*R.DAILY_SUMMARY_COLUMNS)) == _rows(R.daily_summary_report(wr))


@pytest.mark.parametrize("partitions,zone", [("3", "Asia/Kolkata"), ("17", "America/Los_Angeles")])
def test_results_ignore_partitioning_and_time_zone(spark, partitions, zone):
    wr = load_table(spark, tables("odd"), "weather_readings")
    base = (_rows(R.monthly_peak_report(wr)), _rows(R.daily_summary_report(wr)), _rows(R.daily_stats(wr)))
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        again = (_rows(R.monthly_peak_report(wr.repartition(5))), _rows(R.daily_summary_report(wr)), _rows(R.daily_stats(wr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert again == base


_readings = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 5),
                               st.one_of(st.none(), st.sampled_from(["270.00", "275.50", "280.00"]))),
                     min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_readings)
def test_reports_match_a_plain_model(spark, items):
    """Random made-up readings: (point, day, hour, temperature) on a tiny grid with many ties."""
    import datetime as dt
    from collections import Counter
    from decimal import Decimal, ROUND_HALF_UP

    from stratus.schemas import STAGING_SCHEMA

    points = [(Decimal("1.0000000"), Decimal("2.0000000")), (Decimal("1.0000000"), Decimal("3.0000000")),
              (Decimal("4.0000000"), Decimal("2.0000000"))]
    rows = []
    for i, (p, d, h, t) in enumerate(items, start=1):
        when = dt.datetime(2024, 1 + d % 2, 1 + d, h)
        rec = {f.name: None for f in STAGING_SCHEMA.fields}
        rec.update(weather_dtl_id=i, latitude=points[p][0], longitude=points[p][1], location=f"P{p}",
                   unixtimestamp=i, date_time=when, sunrise=when, sunset=when,
                   temperature=None if t is None else Decimal(t), is_active=True, created_at=when)
        rows.append(tuple(rec[f.name] for f in STAGING_SCHEMA.fields))
    df = spark.createDataFrame(rows, STAGING_SCHEMA)

    by_day = {}
    for (p, d, h, t), r in zip(items, rows):
        by_day.setdefault(r[7].date(), []).append((points[p], None if t is None else Decimal(t)))
    want = Counter()
    for day, vals in by_day.items():
        temps = [t for _, t in vals if t is not None]
        if not temps:
            want[(day, None, None, None, None, None, None)] += 1
            continue
        avg = (sum(temps) / len(temps)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        lo, hi = min(temps), max(temps)
        for a, ta in vals:
            for b, tb in vals:
                if ta == lo and tb == hi:
                    want[(day, avg, lo, a[0], a[1], b[0], b[1])] += 1
    got = Counter(tuple(r) for r in R.daily_summary_report(df).collect())
    assert got == want

    peaks = set()
    for (p, d, h, t), r in zip(items, rows):
        if t is None:
            continue
        group = [x for x, rr in zip(items, rows) if x[0] == p and rr[7].month == r[7].month and x[3] is not None]
        if Decimal(t) == max(Decimal(x[3]) for x in group):
            peaks.add((points[p][0], points[p][1], f"P{p}", r[7].date(), Decimal(t)))
    assert set(tuple(r) for r in R.monthly_peak_report(df).collect()) == peaks
