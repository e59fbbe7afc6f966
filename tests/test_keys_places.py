"""Key, text-codec, location and estimate jobs."""

import math

import pytest

from stratus.plans import estimates as E
from tests.conftest import tables
from tests.oracle import duck


def test_estimates_within_bounds(spark):
    scale = "sf0.01"
    con = duck(scale)
    got = {r[0]: r[1] for r in E.approx_distinct_points_per_day(spark, tables(scale)).collect()}
    exact = dict(con.sql("SELECT CAST(date_time AS DATE), count(DISTINCT (latitude, longitude)) FROM weather_readings "
                         "WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
    est, rows = E.approx_distinct_natural_keys(spark, tables(scale)).first()
    keys, n = con.sql("SELECT count(DISTINCT (latitude, longitude, unixtimestamp)), count(*) FROM weather_readings").fetchall()[0]
    assert rows == n and abs(est - keys) <= 0.05 * keys
    values = {}
    for (y, m, t) in con.sql("SELECT year(date_time), month(date_time), temperature FROM weather_readings "
                             "WHERE temperature IS NOT NULL ORDER BY 3").fetchall():
        values.setdefault((y, m), []).append(t)
    for r in E.approx_temperature_quantiles_monthly(spark, tables(scale)).collect():
        vals = values[(r.year, r.month)]
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_name_conflicts_brute_force(spark, scale):
    import unicodedata

    from stratus.plans import climate

    names = {}
    for la, lo, loc in duck(scale).sql(
            "SELECT DISTINCT latitude, longitude, location FROM weather_readings WHERE location IS NOT NULL").fetchall():
        names.setdefault((la, lo), set()).add(loc)
    want = {}
    for key, ns in names.items():
        if len(ns) > 1:
            norm = {unicodedata.normalize("NFC", n.strip()).casefold() for n in ns} - {"unknown"}
            want[key] = (sorted(ns, key=lambda x: [ord(ch) for ch in x]), len(norm))
    got = {(r[0], r[1]): (list(r[2]), r[3]) for r in climate.location_name_conflicts(spark, tables(scale)).collect()}
    assert got == want
