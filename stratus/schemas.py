"""Table schemas of the weather model.

Coordinates are ``decimal(10,7)``, measures ``decimal(18,2)`` (reports compare
them for equality, so never floating point) and times ``timestamp_ntz`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORD = T.DecimalType(10, 7)
MEASURE = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

NATURAL_KEY = ["latitude", "longitude", "unixtimestamp"]

# The 25 reading columns of the staging table, in table order, with types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("latitude", COORD),
    ("longitude", COORD),
    ("location", T.StringType()),
    ("timezone", T.StringType()),
    ("timezone_offset", T.IntegerType()),
    ("unixtimestamp", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("sunrise", T.TimestampNTZType()),
    ("sunset", T.TimestampNTZType()),
    ("temperature", MEASURE),
    ("temp_feels_like", MEASURE),
    ("atm_pressure_hpa", T.IntegerType()),
    ("humidity_percent", T.IntegerType()),
    ("dew_point", MEASURE),
    ("uv_index", MEASURE),
    ("clouds_percent", T.IntegerType()),
    ("visibility_meters", T.IntegerType()),
    ("wind_speed", MEASURE),
    ("wind_deg", T.IntegerType()),
    ("wind_gust", MEASURE),
    ("condition_id", T.IntegerType()),
    ("weather_group", T.StringType()),
    ("description", T.StringType()),
    ("rain_volume_mm", MEASURE),
    ("snow_volume_mm", MEASURE),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]

# Staging table: surrogate id, the readings, then the audit columns.
STAGING_FIELDS: list[tuple[str, T.DataType]] = (
    [("weather_dtl_id", T.LongType())]
    + READING_FIELDS
    + [("is_active", T.BooleanType()), ("created_at", T.TimestampNTZType())]
)
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

# Text columns and their longest allowed length in the staging table.
TEXT_LIMITS = {"location": 500, "timezone": 100, "weather_group": 1000, "description": 5000}

MONTHLY_PEAK_COLUMNS = ["latitude", "longitude", "location", "date_of_reading", "temperature"]
DAILY_SUMMARY_COLUMNS = [
    "date_of_reading",
    "avg_temperature",
    "min_temperature",
    "min_temp_latitude",
    "min_temp_longitude",
    "max_temp_latitude",
    "max_temp_longitude",
]

RAW_RESPONSE_COLUMNS = [
    "response_id", "run_id", "location_id", "request_latitude", "request_longitude",
    "days_back", "dt", "url", "status", "body", "fetched_at",
]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_SCHEMA = struct_of(STAGING_FIELDS)
READING_SCHEMA = struct_of(READING_FIELDS)
