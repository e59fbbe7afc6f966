"""Feed-monitoring and staging-maintenance jobs against plain-Python versions of their rules."""

import math
from collections import Counter

import duckdb
import pytest

from stratus.plans import estimates as E
from stratus.plans import ingest as IG
from stratus.schemas import NATURAL_KEY, STAGING_COLUMNS
from tests import brute
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def _raw_rows(scale):
    return duckdb.connect().sql(
        f"SELECT response_id, run_id, location_id, request_latitude, request_longitude, days_back, dt, url, status, body, "
        f"fetched_at FROM read_parquet('{tables(scale)}/raw_responses.parquet')").fetchall()


def _checked(scale):
    raw = {}
    for r in _raw_rows(scale):
        raw.setdefault(r[0], r)
    reasons = {rid: brute.reasons(r[8], r[9]) for rid, r in raw.items()}
    run_ok = {}
    for rid, r in raw.items():
        run_ok[r[1]] = run_ok.get(r[1], True) and not reasons[rid]
    return raw, reasons, run_ok


@pytest.mark.parametrize("scale", SCALES)
def test_new_rows_anti_join(spark, scale):
    raw, reasons, _ = _checked(scale)
    _, _, staged_rows = brute.load(tables(scale))
    staged = {(a, b, c) for a, b, c, _ in staged_rows}
    want = Counter()
    for rid, r in raw.items():
        if not reasons[rid]:
            for row in brute.flatten(r[9]):
                key = (row["latitude"], row["longitude"], row["unixtimestamp"])
                if key not in staged:
                    want[(rid,) + key] += 1
    got = Counter(tuple(r) for r in IG.new_rows_anti_join(spark, tables(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_upsert_revised_readings(spark, scale, scratch):
    raw, reasons, run_ok = _checked(scale)
    _, names, _ = brute.load(tables(scale))
    winners = {}
    for rid, r in raw.items():
        if run_ok[r[1]]:
            name = names.get((r[3], r[4]))
            for row in brute.flatten(r[9]):
                key = (row["latitude"], row["longitude"], row["unixtimestamp"])
                rank = (r[10], rid, row["hourly_pos"])
                if key not in winners or rank > winners[key][0]:
                    winners[key] = (rank, row, name if name is not None else "unknown")
    cols = ["latitude", "longitude", "location", "unixtimestamp", "temperature", "wind_gust", "rain_volume_mm", "condition_id"]
    staged = duckdb.connect().sql(
        f"SELECT {', '.join(cols)} FROM read_parquet('{tables(scale)}/weather_readings.parquet')").fetchall()
    want = Counter(s for s in staged if (s[0], s[1], s[3]) not in winners)
    for key, (_, row, name) in winners.items():
        want[(row["latitude"], row["longitude"], name, row["unixtimestamp"], row["temperature"], row["wind_gust"],
              row["rain_volume_mm"], row["condition_id"])] += 1
    got = Counter(tuple(r) for r in IG.upsert_revised_readings(spark, tables(scale), warehouse_root=scratch).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_staging_dedup_compaction(spark, scale, scratch):
    rows = duckdb.connect().sql(
        f"SELECT {', '.join(STAGING_COLUMNS)} FROM read_parquet('{tables(scale)}/weather_readings.parquet')").fetchall()
    first = {}
    for r in rows:
        key = tuple(r[STAGING_COLUMNS.index(name)] for name in NATURAL_KEY)
        if key not in first or r[0] < first[key][0]:
            first[key] = r
    got = sorted(tuple(r) for r in IG.staging_dedup_compaction(spark, tables(scale), warehouse_root=scratch).collect())
    assert got == sorted(first.values(), key=lambda t: t)


def test_median_estimate_within_bound(spark):
    scale = "sf0.01"
    vals = {}
    for la, lo, t in duckdb.connect().sql(
            f"SELECT latitude, longitude, temperature FROM read_parquet('{tables(scale)}/weather_readings.parquet') "
            f"WHERE temperature IS NOT NULL ORDER BY temperature").fetchall():
        vals.setdefault((la, lo), []).append(t)
    for r in E.approx_point_temperature_median(spark, tables(scale)).collect():
        v = vals[(r.latitude, r.longitude)]
        assert r.n == len(v)
        target = math.ceil(0.5 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.median_estimate]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1
