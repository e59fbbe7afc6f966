"""Comparison of a Spark result with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tests.conftest import tables

TABLE_NAMES = ("locations", "places", "raw_responses", "weather_readings")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(scale)}/{t}.parquet')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df_rows, float_digits: int) -> Counter:
    return Counter(tuple(_norm(x, float_digits) for x in r) for r in df_rows)


def compare(spark_df, sql: str, scale: str, float_digits: int = 6) -> tuple[int, int]:
    """Assert equal multisets; returns (rows, distinct rows)."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], float_digits)
    con = duck(scale)
    exp_rel = con.sql(sql)
    exp_cols = exp_rel.columns
    assert [c.lower() for c in exp_cols] == [c.lower() for c in cols], (exp_cols, cols)
    want = rows_of(exp_rel.fetchall(), float_digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}")
    return sum(got.values()), len(got)
