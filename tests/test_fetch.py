"""Sending requests once, landing their replies, and the chain from locations to reports."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from stratus.operators.places import grid_point_moves
from stratus.plans import fetch
from stratus.schemas import READING_COLUMNS
from stratus.sinks.warehouse import DAILY_SUMMARY_TABLE, MONTHLY_PEAK_TABLE, Warehouse
from stratus.sources import http
from stratus.sources.replies import ReplyLog
from stratus.sources.tables import load_table
from tests import brute
from tests.conftest import tables

AS_OF = dt.datetime(2026, 1, 1, 6, 30)


def recorded(spark, scale, name, keys, sent):
    """A service that answers with recorded replies and counts the requests it gets."""
    replies = load_table(spark, tables(scale), name)
    status = F.col("status") if "status" in replies.columns else F.lit(200).alias("status")
    replies = replies.groupBy(*keys).agg(F.min_by(F.struct(status, "body"), "reply_id").alias("r")).select(
        *keys, "r.*", F.lit("2026-01-01 06:31:00").cast("timestamp_ntz").alias("fetched_at"))

    def service(requests):
        sent.append(requests.count())
        return requests.join(replies, keys, "left")

    return service


def test_requests_are_sent_until_a_reply_lands(spark, scratch):
    log, answered, attempts = ReplyLog(spark, scratch, ["url"]), {"a"}, []

    def service(requests):
        attempts.append(sorted(r.url for r in requests.collect()))
        reply = F.when(F.col("url").isin(list(answered)), F.lit(500))  # a bad reply is a reply, too
        return requests.select("url", reply.alias("status"), F.lit("x").alias("body"), F.lit(str(AS_OF)).cast("timestamp_ntz").alias("fetched_at"))

    requests = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "url string")
    log.send_missing(requests.where("url < 'c'"), service)
    answered.update("bc")
    log.send_missing(requests, service)
    log.send_missing(requests, service)
    assert attempts == [["a", "b"], ["b", "c"]]
    assert {r.url: (r.times_sent, r.status) for r in log.outcome().collect()} == {"a": (1, 500), "b": (2, 500), "c": (1, 500)}


def test_failed_attempt_lands_nothing(spark, scratch):
    log = ReplyLog(spark, scratch, ["url"])
    requests = spark.createDataFrame([("a",), ("b",)], "url string")

    def reply(requests):
        return requests.withColumns({"status": F.lit(200), "body": F.lit("{}"), "fetched_at": F.lit(str(AS_OF)).cast("timestamp_ntz")})

    with pytest.raises(Exception):
        log.send_missing(requests, lambda r: reply(r).withColumn("body", F.when(F.col("url") == "b", F.raise_error(F.lit("stopped for the test")))))
    assert log.send_missing(requests, reply).count() == 2
    assert {r.times_sent for r in log.outcome().collect()} == {2}


def test_http_transport_retries_and_keeps_credentials_apart(monkeypatch):
    seen, replies = [], [429, None, 404]

    def urlopen(url, timeout):
        seen.append(url)
        code = replies.pop(0)
        raise urllib.error.URLError("down") if code is None else urllib.error.HTTPError(url, code, "", {}, io.BytesIO(b"no"))

    monkeypatch.setattr(http.urllib.request, "urlopen", urlopen)
    send = http.http_transport(api_key="made-up", backoff=0)
    assert send("https://a.example/?dt=1") == (404, "no") and seen == ["https://a.example/?dt=1&appid=made-up"] * 3
    replies[:] = [None] * 4
    assert send("https://a.example/") == (None, None)


def test_http_service_sends_from_tasks(spark):
    requests = spark.range(20).selectExpr("string(id) AS url")
    service = http.http_service(lambda: lambda url: (None, None) if url == "7" else (200, url * 2), partitions=3)
    assert {r.url: (r.status, r.body) for r in service(requests).collect()} == {
        str(i): (None, None) if i == 7 else (200, str(i) * 2) for i in range(20)}


def _expected(scale):
    """Readings that the run appends, by a plain loop over the locations."""
    con, folder = duckdb.connect(), tables(scale)
    replies, cities = {}, {}
    for url, status, body in con.sql(f"SELECT url, status, body FROM '{folder}/weather_replies.parquet' ORDER BY reply_id").fetchall():
        replies.setdefault(url, (status, body))
    for lat, lon, body in con.sql(f"SELECT request_latitude, request_longitude, body FROM '{folder}/geocoder_replies.parquet' ORDER BY reply_id").fetchall():
        cities.setdefault((lat, lon), json.loads(body).get("address", {}).get("city"))
    staged = set(con.sql(f"SELECT latitude, longitude, unixtimestamp FROM '{folder}/weather_readings.parquet'").fetchall())
    plain = lambda x: format(x.normalize(), "f")
    appended = []
    for _, lat, lon in con.sql(f"SELECT location_id, request_latitude, request_longitude FROM '{folder}/locations.parquet' ORDER BY 1").fetchall():
        if lat is None or lon is None:
            continue
        base = f"https://api.wx-archive.example/v1/hourly-history?lat={plain(lat)}&lon={plain(lon)}&dt="
        run = [replies.get(f"{base}{1767249000 - 86400 * day}") for day in range(1, 6)]
        if any(r is None or brute.reasons(*r) for r in run):
            continue
        new = [row for r in run for row in brute.flatten(r[1]) if (row["latitude"], row["longitude"], row["unixtimestamp"]) not in staged]
        for row in new:
            row["location"] = cities.get((lat, lon)) or "unknown"
            staged.add((row["latitude"], row["longitude"], row["unixtimestamp"]))
        appended += new
    return appended


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_locations_to_reports(spark, scale, scratch):
    sent, asked = [], []
    history = load_table(spark, tables(scale), "weather_readings")

    def run():
        return fetch.locations_to_reports(
            spark, scratch, load_table(spark, tables(scale), "locations"), history, recorded(spark, scale, "weather_replies", ["url"], sent),
            recorded(spark, scale, "geocoder_replies", ["request_latitude", "request_longitude"], asked), AS_OF)

    report, want, warehouse = sorted(map(tuple, run().collect()), key=str), _expected(scale), Warehouse(spark, scratch)
    staged = Counter(tuple(r[c] for c in READING_COLUMNS) for r in warehouse.read_appended().collect())
    assert staged == Counter(tuple(r[c] for c in READING_COLUMNS) for r in want) and want
    assert report == sorted(brute.monthly_peaks([r.asDict() for r in history.collect()] + want), key=str)
    daily = warehouse.read_report(DAILY_SUMMARY_TABLE)
    assert daily.select("date_of_reading").distinct().count() == history.unionByName(
        warehouse.read_appended().select(history.columns)).select(F.to_date("date_time")).distinct().count()
    # Again: only requests that got no reply are sent, nothing is appended and the reports are the same.
    first = list(sent)
    assert sorted(map(tuple, run().collect()), key=str) == report
    assert sum(staged.values()) == warehouse.read_appended().count()
    assert sum(sent[len(first):]) < first[0] / 20 and len(asked) <= 2
    assert len(warehouse.versions(MONTHLY_PEAK_TABLE)) == 2


def test_moves_of_a_grid_point_and_back(spark):
    """Made-up bodies: location 1 moves and moves back, its late and its invalid responses included."""
    def body(lat, **changes):
        return json.dumps({"lat": lat, "lon": 5, "timezone": "UTC", "timezone_offset": 0, "hourly": [],
                           "current": {"dt": 1, "sunrise": 1, "sunset": 2}} | changes)

    day = 86400
    rows = [(1, 1, 10 * day, 200, body(1.5)), (1, 2, 9 * day, 200, body(1.50)), (1, 1, 11 * day, 200, body(1.6)),
            (1, 1, 11 * day, 200, body(1.7)), (1, 1, 12 * day, 200, body(9, current={})), (1, 1, 12 * day, 500, body(9)),
            (1, 1, 13 * day, 200, body(1.5)), (2, 1, 10 * day, 200, body(3)), (2, 1, 11 * day, 200, body(3))]
    landed = spark.createDataFrame([(i, i, *r) for i, r in enumerate(reversed(rows))],
                                   "response_id long, run_id long, location_id long, days_back int, dt long, status int, body string")
    moves = [(r.location_id, r.requested_at.day, float(r.previous_latitude), float(r.latitude)) for r in grid_point_moves(landed).collect()]
    assert sorted(moves) == [(1, 13, 1.5, 1.6), (1, 15, 1.6, 1.5)]
