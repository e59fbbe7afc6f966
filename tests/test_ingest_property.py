"""Random landed batches (made up for the test) ingest exactly as the plain-Python rules say."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.plans import ingest as IG
from stratus.schemas import READING_COLUMNS
from tests import brute

GRID = [(52.517, 13.3889), (48.1371, 11.5754), (40.7419, -73.9893)]
DAY = 1706745600  # 2024-02-01 00:00 UTC

hour = st.fixed_dictionaries(
    {"h": st.integers(0, 5), "temp": st.one_of(st.none(), st.decimals("250", "300", places=3))},
    optional={"wind_gust": st.one_of(st.none(), st.decimals("0", "20", places=1)),
              "rain": st.sampled_from([{"1h": 0.5}, {"3h": 1.0}, None])},
)
response = st.fixed_dictionaries({
    "point": st.integers(0, 2), "hours": st.lists(hour, max_size=4),
    "bad": st.booleans(), "copies": st.integers(1, 2),
})
batch = st.lists(st.tuples(st.integers(1, 4), response), min_size=1, max_size=8)
history = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5)), max_size=5)


def _body(resp):
    lat, lon = GRID[resp["point"]]
    hourly = []
    for h in resp["hours"]:
        el = {"dt": DAY + 3600 * h["h"], "temp": None if h["temp"] is None else float(h["temp"]),
              "feels_like": 270, "pressure": 1000, "humidity": 50, "dew_point": 260, "uvi": 0, "clouds": 10,
              "visibility": 10000, "wind_speed": 2, "wind_deg": 90,
              "weather": [{"id": 800, "main": "Clear", "description": "clear sky"}]}
        if "wind_gust" in h:
            el["wind_gust"] = None if h["wind_gust"] is None else float(h["wind_gust"])
        if "rain" in h:
            el["rain"] = h["rain"]
        if resp["bad"]:
            el.pop("visibility")
        hourly.append(el)
    return json.dumps({"lat": lat, "lon": lon, "timezone": "UTC", "timezone_offset": 0,
                       "current": {"sunrise": DAY, "sunset": DAY + 36000}, "hourly": hourly})


def _write_tables(folder, runs, hist):
    raw = {k: [] for k in ["response_id", "run_id", "location_id", "request_latitude", "request_longitude",
                           "days_back", "dt", "url", "status", "body", "fetched_at"]}
    rid = 0
    for run_id, resp in runs:
        rid += 1
        lat, lon = GRID[resp["point"]]
        for _ in range(resp["copies"]):
            for k, v in [("response_id", rid), ("run_id", run_id), ("location_id", run_id),
                         ("request_latitude", Decimal(str(lat)).quantize(Decimal("0.0000001"))),
                         ("request_longitude", Decimal(str(lon)).quantize(Decimal("0.0000001"))),
                         ("days_back", 1), ("dt", DAY), ("url", "u"), ("status", 200), ("body", _body(resp)),
                         ("fetched_at", dt.datetime(2024, 2, 2, 0, 0, rid))]:
                raw[k].append(v)
    d7, d2 = pa.decimal128(10, 7), pa.decimal128(18, 2)
    raw_schema = pa.schema([("response_id", pa.int64()), ("run_id", pa.int64()), ("location_id", pa.int64()),
                            ("request_latitude", d7), ("request_longitude", d7), ("days_back", pa.int32()),
                            ("dt", pa.int64()), ("url", pa.string()), ("status", pa.int32()), ("body", pa.string()),
                            ("fetched_at", pa.timestamp("us"))])
    pq.write_table(pa.table(raw, schema=raw_schema), f"{folder}/raw_responses.parquet")
    pq.write_table(pa.table({"place_id": [1], "request_latitude": [Decimal("52.5170000")],
                             "request_longitude": [Decimal("13.3889000")], "city": ["Alpha"],
                             "resolved_at": [dt.datetime(2024, 1, 1)]},
                            schema=pa.schema([("place_id", pa.int64()), ("request_latitude", d7),
                                              ("request_longitude", d7), ("city", pa.string()),
                                              ("resolved_at", pa.timestamp("us"))])), f"{folder}/places.parquet")
    wr = {c: [] for c in ["weather_dtl_id"] + READING_COLUMNS + ["is_active", "created_at"]}
    for i, (p, h) in enumerate(hist, start=1):
        lat, lon = GRID[p]
        t = DAY + 3600 * h
        row = {c: None for c in wr}
        row.update(weather_dtl_id=10 * i, latitude=Decimal(str(lat)).quantize(Decimal("0.0000001")),
                   longitude=Decimal(str(lon)).quantize(Decimal("0.0000001")), unixtimestamp=t,
                   date_time=dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t),
                   sunrise=dt.datetime(2024, 2, 1), sunset=dt.datetime(2024, 2, 1), is_active=True,
                   created_at=dt.datetime(2024, 2, 1))
        for c in wr:
            wr[c].append(row[c])
    types = {"weather_dtl_id": pa.int64(), "latitude": d7, "longitude": d7, "location": pa.string(),
             "timezone": pa.string(), "timezone_offset": pa.int32(), "unixtimestamp": pa.int64(),
             "date_time": pa.timestamp("us"), "sunrise": pa.timestamp("us"), "sunset": pa.timestamp("us"),
             "atm_pressure_hpa": pa.int32(), "humidity_percent": pa.int32(), "clouds_percent": pa.int32(),
             "visibility_meters": pa.int32(), "wind_deg": pa.int32(), "condition_id": pa.int32(),
             "weather_group": pa.string(), "description": pa.string(), "is_active": pa.bool_(),
             "created_at": pa.timestamp("us")}
    schema = pa.schema([(c, types.get(c, d2)) for c in wr])
    pq.write_table(pa.table(wr, schema=schema), f"{folder}/weather_readings.parquet")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch, history)
def test_random_batches_ingest_by_the_rules(spark, runs, hist):
    folder = tempfile.mkdtemp(prefix="ingest-case-")
    _write_tables(folder, runs, hist)
    want, start = brute.ingest(folder)
    rows = IG.incremental_ingest(spark, folder, warehouse_root=os.path.join(folder, "wh")).collect()
    got = Counter(tuple(r[c] for c in READING_COLUMNS) for r in rows)
    assert got == Counter(tuple(w[c] for c in READING_COLUMNS) for w in want)
    assert sorted(r.weather_dtl_id for r in rows) == list(range(start, start + len(rows)))
