"""Plain-Python versions of payload validation, flattening and ingest, for comparison.

Numbers are parsed as tagged text so that "written with a decimal point or
exponent" and exact half-away-from-zero rounding can be checked directly.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import duckdb

EPOCH = dt.datetime(1970, 1, 1)
MISSING = object()


class Num:
    def __init__(self, text: str, is_float: bool):
        self.text, self.is_float = text, is_float

    @property
    def dec(self) -> Decimal:
        return Decimal(self.text)


def parse(body):
    try:
        return json.loads(body, parse_float=lambda s: Num(s, True), parse_int=lambda s: Num(s, False))
    except Exception:
        return MISSING


def get(obj, *path):
    cur = obj
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or len(cur) <= p:
                return MISSING
            cur = cur[p]
        else:
            if not isinstance(cur, dict) or p not in cur:
                return MISSING
            cur = cur[p]
    return cur


HOURLY_KEYS = ["dt", "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
               "visibility", "wind_speed", "wind_deg", "weather"]


def reasons(status, body):
    if status != 200:
        return ["status"]
    doc = parse(body)
    if not isinstance(doc, dict):
        return ["json"]
    out = set()
    for path in [("lat",), ("lon",), ("timezone",), ("timezone_offset",), ("current", "sunrise"), ("current", "sunset")]:
        v = get(doc, *path)
        if v is MISSING:
            out.add("missing_key")
        elif v is None and path in [("lat",), ("lon",), ("current", "sunrise"), ("current", "sunset")]:
            out.add("null_key")
    hourly = get(doc, "hourly")
    if not isinstance(hourly, list):
        out.add("missing_key")
        hourly = []
    tz_off = get(doc, "timezone_offset")
    if isinstance(tz_off, Num) and tz_off.is_float:
        out.add("not_integer")
    tz = get(doc, "timezone")
    if isinstance(tz, str) and len(tz) > 100:
        out.add("too_long")
    for h in hourly:
        for k in HOURLY_KEYS:
            if get(h, k) is MISSING:
                out.add("missing_key")
        if get(h, "dt") is None:
            out.add("null_key")
        for k in ("rain", "snow"):
            if isinstance(h, dict) and k in h and h[k] is None:
                out.add("null_key")
        w = get(h, "weather")
        if isinstance(w, list) and len(w) == 0:
            out.add("empty_weather")
        elif w is not MISSING and not (isinstance(w, list) and len(w) == 0):
            for k in ("id", "main", "description"):
                if get(h, "weather", 0, k) is MISSING:
                    out.add("missing_key")
        for k in ("pressure", "humidity", "clouds", "visibility", "wind_deg"):
            v = get(h, k)
            if isinstance(v, Num) and v.is_float:
                out.add("not_integer")
        v = get(h, "weather", 0, "id")
        if isinstance(v, Num) and v.is_float:
            out.add("not_integer")
        m = get(h, "weather", 0, "main")
        if isinstance(m, str) and len(m) > 1000:
            out.add("too_long")
        d = get(h, "weather", 0, "description")
        if isinstance(d, str) and len(d) > 5000:
            out.add("too_long")
    return sorted(out)


def r2(v):
    if v is None or v is MISSING:
        return None
    return v.dec.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def r7(v):
    return None if v is None else v.dec.quantize(Decimal("0.0000001"), rounding=ROUND_HALF_UP)


def ival(v):
    return None if v is None else int(v.text)


def ts(v):
    return None if v is None else EPOCH + dt.timedelta(seconds=int(v.text))


def optional(h, *path):
    v = get(h, *path)
    if v is MISSING:
        return Decimal("0.00")
    return r2(v)


def flatten(body):
    doc = parse(body)
    rows = []
    for pos, h in enumerate(doc["hourly"]):
        rain = Decimal("0.00") if get(h, "rain") is MISSING else optional(h, "rain", "1h")
        snow = Decimal("0.00") if get(h, "snow") is MISSING else optional(h, "snow", "1h")
        rows.append(dict(
            hourly_pos=pos, latitude=r7(doc["lat"]), longitude=r7(doc["lon"]), timezone=doc["timezone"],
            timezone_offset=ival(doc["timezone_offset"]), unixtimestamp=ival(h["dt"]), date_time=ts(h["dt"]),
            sunrise=ts(doc["current"]["sunrise"]), sunset=ts(doc["current"]["sunset"]),
            temperature=r2(h["temp"]), temp_feels_like=r2(h["feels_like"]), atm_pressure_hpa=ival(h["pressure"]),
            humidity_percent=ival(h["humidity"]), dew_point=r2(h["dew_point"]), uv_index=r2(h["uvi"]),
            clouds_percent=ival(h["clouds"]), visibility_meters=ival(h["visibility"]), wind_speed=r2(h["wind_speed"]),
            wind_deg=ival(h["wind_deg"]), wind_gust=optional(h, "wind_gust"),
            condition_id=ival(h["weather"][0]["id"]), weather_group=h["weather"][0]["main"],
            description=h["weather"][0]["description"], rain_volume_mm=rain, snow_volume_mm=snow,
        ))
    return rows


def load(tables_dir):
    con = duckdb.connect()
    raw = con.sql(f"SELECT response_id, run_id, request_latitude, request_longitude, status, body, fetched_at "
                  f"FROM read_parquet('{tables_dir}/raw_responses.parquet')").fetchall()
    responses = {}
    for r in raw:
        responses.setdefault(r[0], r)
    places = con.sql(
        f"SELECT request_latitude, request_longitude, city FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"request_latitude, request_longitude ORDER BY resolved_at DESC, place_id DESC) rn "
        f"FROM read_parquet('{tables_dir}/places.parquet')) WHERE rn = 1").fetchall()
    names = {(a, b): c for a, b, c in places}
    staged = con.sql(f"SELECT latitude, longitude, unixtimestamp, weather_dtl_id "
                     f"FROM read_parquet('{tables_dir}/weather_readings.parquet')").fetchall()
    return responses, names, staged


def validate_all(responses):
    out = {rid: reasons(r[4], r[5]) for rid, r in responses.items()}
    run_ok = {}
    for rid, r in responses.items():
        run_ok[r[1]] = run_ok.get(r[1], True) and not out[rid]
    return out, run_ok


def ingest(tables_dir, with_history=True):
    """Rows the incremental ingest appends (without ids), in run order, and the first id."""
    responses, names, staged_rows = load(tables_dir)
    checks, run_ok = validate_all(responses)
    staged = {(a, b, c) for a, b, c, _ in staged_rows if a is not None and b is not None} if with_history else set()
    start = (max((r[3] for r in staged_rows), default=0) + 1) if with_history else 1
    by_run = {}
    for rid, r in responses.items():
        if run_ok[r[1]]:
            by_run.setdefault(r[1], []).append(r)
    appended = []
    for run in sorted(by_run):
        new = []
        for r in by_run[run]:
            name = names.get((r[2], r[3]))
            for row in flatten(r[5]):
                if (row["latitude"], row["longitude"], row["unixtimestamp"]) not in staged:
                    row["location"] = name if name is not None else "unknown"
                    new.append(row)
        for row in new:
            staged.add((row["latitude"], row["longitude"], row["unixtimestamp"]))
        appended.extend(new)
    return appended, start


def at_peak(readings, with_year=False):
    """Readings (dicts) at the highest temperature of their grid point and month."""
    def group(r):
        time = r["date_time"]
        return r["latitude"], r["longitude"], time and time.month, time and with_year and time.year

    known = [r for r in readings if r["temperature"] is not None]
    highest = {}
    for r in known:
        highest[group(r)] = max(highest.get(group(r), r["temperature"]), r["temperature"])
    return [r for r in known if r["temperature"] == highest[group(r)]]


def monthly_peaks(readings, with_year=False):
    """The distinct rows of the monthly peak report."""
    return {(r["latitude"], r["longitude"], r["location"], r["date_time"] and r["date_time"].date(), r["temperature"])
            for r in at_peak(readings, with_year)}
