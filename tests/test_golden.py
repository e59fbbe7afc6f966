"""Small hand-built cases for the report, payload and time-series rules (all values made up)."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from stratus.operators import climate as C
from stratus.operators import payloads as P
from stratus.operators import reports as R
from stratus.schemas import STAGING_SCHEMA

A = (D("52.5170000"), D("13.3889000"), "Alpha")
B = (D("48.1371000"), D("11.5754000"), "Bravo")
CC = (D("40.7419000"), D("-73.9893000"), "unknown")


def readings(spark, rows):
    """Staging rows from (station, 'YYYY-MM-DD HH:MM', temperature) triples."""
    out = []
    for i, (st, when, temp) in enumerate(rows, start=1):
        t = dt.datetime.strptime(when, "%Y-%m-%d %H:%M")
        epoch = int((t - dt.datetime(1970, 1, 1)).total_seconds())
        rec = {f.name: None for f in STAGING_SCHEMA.fields}
        rec.update(weather_dtl_id=i, latitude=st[0], longitude=st[1], location=st[2], unixtimestamp=epoch,
                   date_time=t, sunrise=t, sunset=t, temperature=None if temp is None else D(temp),
                   is_active=True, created_at=t)
        out.append(tuple(rec[f.name] for f in STAGING_SCHEMA.fields))
    return spark.createDataFrame(out, STAGING_SCHEMA)


REPORT_CASE = [
    (A, "2024-01-10 00:00", "270.00"), (A, "2024-01-10 01:00", "270.00"), (A, "2024-01-10 12:00", "280.00"),
    (A, "2024-01-10 13:00", "280.00"), (B, "2024-01-10 12:00", "280.00"), (A, "2024-01-11 12:00", "280.00"),
    (B, "2024-01-11 23:00", "270.01"), (B, "2025-01-10 12:00", "285.00"), (A, "2024-02-01 00:00", "260.00"),
    (B, "2024-02-01 00:00", None), (CC, "2024-03-01 00:00", None),
]


def test_monthly_peaks(spark):
    df = readings(spark, REPORT_CASE)
    got = sorted((r.location, str(r.date_of_reading), str(r.temperature)) for r in R.monthly_peak_report(df).collect())
    assert got == sorted([("Alpha", "2024-01-10", "280.00"), ("Alpha", "2024-01-11", "280.00"),
                          ("Alpha", "2024-02-01", "260.00"), ("Bravo", "2025-01-10", "285.00")])
    ym = R.monthly_peak_report(df, period="year_month").collect()
    assert len(ym) == 5 and any(r.location == "Bravo" and str(r.date_of_reading) == "2024-01-10" for r in ym)


def test_daily_summary_ties(spark):
    df = readings(spark, REPORT_CASE)
    name = {A[:2]: "A", B[:2]: "B", CC[:2]: "C", (None, None): None}
    got = {}
    for r in R.daily_summary_report(df).collect():
        k = (str(r.date_of_reading), None if r.avg_temperature is None else str(r.avg_temperature),
             None if r.min_temperature is None else str(r.min_temperature),
             name[(r.min_temp_latitude, r.min_temp_longitude)], name[(r.max_temp_latitude, r.max_temp_longitude)])
        got[k] = got.get(k, 0) + 1
    assert got == {
        ("2024-01-10", "276.00", "270.00", "A", "A"): 4,
        ("2024-01-10", "276.00", "270.00", "A", "B"): 2,
        ("2024-01-11", "275.01", "270.01", "B", "A"): 1,
        ("2024-02-01", "260.00", "260.00", "A", "A"): 1,
        ("2024-03-01", None, None, None, None): 1,
        ("2025-01-10", "285.00", "285.00", "B", "B"): 1,
    }
    first = {str(r.date_of_reading): r for r in R.daily_summary_report(df, ties="first").collect()}
    # A and B both peak at 12:00, so the smaller latitude (B) is chosen.
    assert len(first) == 5 and (first["2024-01-10"].max_temp_latitude, first["2024-01-10"].max_temp_longitude) == B[:2]


# A made-up service body with three hours: rounding, optional keys and a second weather element.
BODY = {
    "lat": 52.517, "lon": 13.3889, "timezone": "Europe/Berlin", "timezone_offset": 3600,
    "current": {"sunrise": 1706683800, "sunset": 1706716200, "temp": 999},
    "hourly": [
        {"dt": 1706742000, "temp": 275.005, "feels_like": 272.1, "pressure": 1013, "humidity": 80,
         "dew_point": 271.9, "uvi": 0, "clouds": 75, "visibility": 10000, "wind_speed": 3.6, "wind_deg": 240,
         "wind_gust": 7.2, "rain": {"1h": 0.255},
         "weather": [{"id": 500, "main": "Rain", "description": "light rain"},
                     {"id": 701, "main": "Mist", "description": "mist"}]},
        {"dt": 1706745600, "temp": 274.5, "feels_like": 271, "pressure": 1014, "humidity": 82,
         "dew_point": 271.7, "uvi": 0, "clouds": 0, "visibility": 10000, "wind_speed": 2, "wind_deg": 250,
         "weather": [{"id": 800, "main": "Clear", "description": "clear sky"}]},
        {"dt": 1706749200, "temp": None, "feels_like": 269.4, "pressure": 1014, "humidity": 90,
         "dew_point": 271.2, "uvi": 0, "clouds": 100, "visibility": 4000, "wind_speed": 1.5, "wind_deg": 10,
         "wind_gust": None, "rain": {"3h": 1.0}, "snow": {"1h": 0.4},
         "weather": [{"id": 600, "main": "Snow", "description": "light snow"}]},
    ],
}


def raw_of(spark, bodies, status=200):
    rows = [(i, 1, 1, D("52.5170365"), D("13.3888599"), 1, 0, "u", status, b, dt.datetime(2024, 2, 1))
            for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, "response_id bigint, run_id bigint, location_id bigint, "
                                       "request_latitude decimal(10,7), request_longitude decimal(10,7), days_back int, "
                                       "dt bigint, url string, status int, body string, fetched_at timestamp_ntz")


def test_payload_flatten(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = P.flatten_hourly_readings(raw_of(spark, [json.dumps(BODY)])).orderBy("unixtimestamp").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = [(str(r.date_time), r.temperature, r.wind_gust, r.rain_volume_mm, r.snow_volume_mm, r.condition_id)
           for r in rows]
    assert got == [
        ("2024-01-31 23:00:00", D("275.01"), D("7.20"), D("0.26"), D("0.00"), 500),
        ("2024-02-01 00:00:00", D("274.50"), D("0.00"), D("0.00"), D("0.00"), 800),
        ("2024-02-01 01:00:00", None, None, D("0.00"), D("0.40"), 600),
    ]
    assert {str(r.sunrise) for r in rows} == {"2024-01-31 06:50:00"}
    assert {(r.latitude, r.longitude) for r in rows} == {(D("52.5170000"), D("13.3889000"))}


def _variant(mutate):
    body = json.loads(json.dumps(BODY))
    mutate(body)
    return json.dumps(body)


@pytest.mark.parametrize("mutate,reasons", [
    (lambda b: b.update(hourly=[]), []),
    (lambda b: b["hourly"][0].update(temp=-1.005), []),
    (lambda b: b["hourly"][0].pop("visibility"), ["missing_key"]),
    (lambda b: b["current"].pop("sunrise"), ["missing_key"]),
    (lambda b: b["hourly"][0].update(weather=[]), ["empty_weather"]),
    (lambda b: b["hourly"][1].update(rain=None), ["null_key"]),
    (lambda b: b["hourly"][1].update(dt=None), ["null_key"]),
    (lambda b: b["hourly"][0].update(pressure=1013.5), ["not_integer"]),
    (lambda b: b.update(timezone="x" * 101), ["too_long"]),
    (lambda b: b.pop("hourly"), ["missing_key"]),
])
def test_payload_variants(spark, mutate, reasons):
    r = P.validate_payloads(raw_of(spark, [_variant(mutate)])).first()
    assert list(r.reasons) == reasons and r.valid == (not reasons)


def test_payload_rejects_broken_bodies(spark):
    # Made up for the test: a deliberately truncated body, an error body and a JSON array.
    bodies = [json.dumps(BODY)[:200], '{"cod": "400", "message": "wrong latitude"}', "[1, 2]"]
    got = {r.response_id: list(r.reasons) for r in P.validate_payloads(raw_of(spark, bodies)).collect()}
    assert got == {1: ["json"], 2: ["missing_key"], 3: ["json"]}
    got = {r.response_id: list(r.reasons) for r in P.validate_payloads(raw_of(spark, bodies, status=429)).collect()}
    assert set(map(tuple, got.values())) == {("status",)}


def test_negative_half_rounds_away_from_zero(spark):
    body = _variant(lambda b: b["hourly"][0].update(temp=-1.005))
    r = P.flatten_hourly_readings(raw_of(spark, [body])).orderBy("unixtimestamp").first()
    assert r.temperature == D("-1.01")


def test_heat_wave_runs(spark):
    days = ["2024-07-01", "2024-07-02", "2024-07-03", "2024-07-05", "2024-07-06", "2024-07-07", "2024-07-08"]
    temps = ["303.15", "305.00", "304.00", "310.00", "303.20", "299.00", "306.00"]
    rows = [(A, f"{d} 12:00", t) for d, t in zip(days, temps)] + [(A, "2024-07-02 03:00", None), (B, "2024-07-01 12:00", "320.00")]
    got = [(str(r.start_date), str(r.end_date), r.days, str(r.peak_temperature))
           for r in C.heat_wave_runs(readings(spark, rows)).collect()]
    assert got == [("2024-07-01", "2024-07-03", 3, "305.00")]
