"""Expressions over weather-service JSON bodies.

A body is parsed once with ``try_parse_json`` and cast once, with
``try_variant_get``, to a struct holding exactly the keys the model reads, each
leaf kept as VARIANT.  That single cast replaces dozens of per-field lookups,
and it keeps the distinctions the payload rules need:

* an absent key is a SQL NULL field, while an explicit JSON ``null`` is a
  variant null (``is_variant_null``), so an absent ``wind_gust`` can mean 0
  while an explicit null stays NULL;
* numbers keep the digits as written (275.005 rounds to 275.01, not to the
  nearest double), and a literal with a decimal point or exponent is stored as
  DECIMAL or DOUBLE rather than as an integer type;
* a body that is not a JSON object casts to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys every hourly element must carry.
HOURLY_REQUIRED = [
    "dt", "temp", "feels_like", "pressure", "humidity", "dew_point",
    "uvi", "clouds", "visibility", "wind_speed", "wind_deg", "weather",
]
# Keys the first weather element must carry.
WEATHER_REQUIRED = ["id", "main", "description"]
# Integer fields of an hourly element; a decimal point or exponent is rejected.
HOURLY_INTEGERS = ["pressure", "humidity", "clouds", "visibility", "wind_deg"]
# Longest allowed text of the stored text fields.
MAX_TIMEZONE, MAX_GROUP, MAX_DESCRIPTION = 100, 1000, 5000

_HOURLY_FIELDS = HOURLY_REQUIRED[:-1] + ["wind_gust", "weather", "rain", "snow"]
DOC_TYPE = (
    "struct<lat variant, lon variant, timezone variant, timezone_offset variant, "
    "current struct<sunrise variant, sunset variant>, "
    "hourly array<struct<" + ", ".join(f"{k} variant" for k in _HOURLY_FIELDS) + ">>>"
)
WEATHER_TYPE = "array<struct<id variant, main variant, description variant>>"


def parse_document(body: Column | str) -> Column:
    """The typed document of a body: NULL when the body is not a JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(b), "$", DOC_TYPE)


def weather_list(h: str) -> str:
    """SQL: the element's ``weather`` as a typed array (NULL if absent, null or not an array)."""
    return f"try_variant_get({h}.weather, '$', '{WEATHER_TYPE}')"


def first_weather(h: str) -> str:
    return f"get({weather_list(h)}, 0)"


def is_vnull(expr: str) -> str:
    """SQL: the value is present and an explicit JSON null."""
    return f"coalesce(is_variant_null({expr}), false)"


def non_integer(expr: str) -> str:
    """SQL: a number written with a decimal point or an exponent."""
    t = f"schema_of_variant({expr})"
    return f"coalesce({t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT'), false)"


def longer_than(expr: str, limit: int) -> str:
    return f"coalesce(length(try_variant_get({expr}, '$', 'string')) > {limit}, false)"


def one_hour_value(expr: str) -> str:
    """SQL: the ``1h`` member of a ``rain`` or ``snow`` object, as VARIANT."""
    return f"try_variant_get({expr}, \"$['1h']\", 'variant')"


def as_measure(expr: str) -> Column:
    """A decimal measure rounded half away from zero to 2 places, from the number as written."""
    return F.expr(f"CAST({expr} AS DECIMAL(18,2))")


def measure_or_zero(expr: str) -> Column:
    """As :func:`as_measure`, but 0 when the value is absent."""
    return F.expr(f"CASE WHEN {expr} IS NULL THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST({expr} AS DECIMAL(18,2)) END")


def one_hour_or_zero(parent: str) -> Column:
    """Last-hour volume: 0 when the object or its ``1h`` key is absent; an explicit null stays NULL."""
    inner = one_hour_value(parent)
    return F.expr(
        f"CASE WHEN {parent} IS NULL OR {inner} IS NULL THEN CAST(0 AS DECIMAL(18,2)) "
        f"ELSE CAST({inner} AS DECIMAL(18,2)) END"
    )
