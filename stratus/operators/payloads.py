"""Validation and flattening of landed weather-service responses.

A landed response is one row of ``raw_responses``: request metadata plus the
HTTP status and body.  Rows with the same ``response_id`` are repeated
deliveries of one response.  A run (``run_id``) asks for one location's
previous five days; it loads only if all of its responses are valid.

Repeated deliveries are identical rows, so they are removed with a hash
``distinct`` on the raw rows, partitioned by run: the same exchange then serves
the window that decides whether a whole run is valid, and each body is parsed
once, after the copies are gone.  Jobs that need only small columns (the
validation report, the rejection summary) check rows before the exchange and
shuffle only ids and reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import payload as P
from stratus.functions.time import epoch_to_utc

# Rejection codes, in the sorted order they are reported in.
REASON_CODES = ["empty_weather", "missing_key", "not_integer", "null_key", "too_long"]


def _element_flags() -> str:
    """SQL lambda body giving, for one element ``e`` (hourly ``e.h`` with its typed weather
    list ``e.w``), a struct of failed checks."""
    h, w = "e.h", "e.w"
    w0 = f"get({w}, 0)"
    missing = " OR ".join(f"{h}.{k} IS NULL" for k in P.HOURLY_REQUIRED)
    first_missing = " OR ".join(f"{w0}.{k} IS NULL" for k in P.WEATHER_REQUIRED)
    missing = f"({missing}) OR ({h}.weather IS NOT NULL AND coalesce(size({w}), 1) <> 0 AND ({first_missing}))"
    nulls = " OR ".join(P.is_vnull(f"{h}.{k}") for k in ["dt", "rain", "snow"])
    empty = f"coalesce(size({w}) = 0, false)"
    not_int = " OR ".join(P.non_integer(f"{h}.{k}") for k in P.HOURLY_INTEGERS)
    not_int += " OR " + P.non_integer(f"{w0}.id")
    too_long = f"{P.longer_than(w0 + '.main', P.MAX_GROUP)} OR {P.longer_than(w0 + '.description', P.MAX_DESCRIPTION)}"
    return (
        f"named_struct('missing', {missing}, 'nulls', {nulls}, 'empty', {empty}, "
        f"'not_int', {not_int}, 'too_long', {too_long})"
    )


def with_payload_reasons(raw: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``doc`` (the typed body) and ``reasons`` (failed check codes) to each row.

    ``['status']`` when the status is not 200; else ``['json']`` when the body
    is not a JSON object; else the sorted codes of failed checks.  An empty
    ``hourly`` array is valid.  This is a narrow transformation.
    """
    # The parse sits in a one-row generator: filters on columns derived from
    # ``doc`` cannot be pushed below a generator, so they never re-inline
    # (and re-run) the parse for each reference.
    df = raw.select("*", F.explode(F.array(P.parse_document(body))).alias("doc"))
    elements = f"transform(doc.hourly, h -> named_struct('h', h, 'w', {P.weather_list('h')}))"
    df = df.withColumn("_flags", F.expr(f"transform({elements}, e -> {_element_flags()})"))

    def any_flag(name: str) -> str:
        return f"coalesce(exists(_flags, f -> f.{name}), false)"

    top = ["doc.lat", "doc.lon", "doc.timezone", "doc.timezone_offset", "doc.current.sunrise", "doc.current.sunset"]
    missing = " OR ".join(f"{k} IS NULL" for k in top) + f" OR doc.hourly IS NULL OR {any_flag('missing')}"
    nulls = " OR ".join(P.is_vnull(k) for k in ["doc.lat", "doc.lon", "doc.current.sunrise", "doc.current.sunset"])
    nulls = f"{nulls} OR {any_flag('nulls')}"
    empty = any_flag("empty")
    not_int = f"{P.non_integer('doc.timezone_offset')} OR {any_flag('not_int')}"
    too_long = f"{P.longer_than('doc.timezone', P.MAX_TIMEZONE)} OR {any_flag('too_long')}"
    checks = [("empty_weather", empty), ("missing_key", missing), ("not_integer", not_int),
              ("null_key", nulls), ("too_long", too_long)]
    codes = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in checks)
    reasons = F.when(F.col(status) != 200, F.array(F.lit("status"))).when(
        F.col("doc").isNull(), F.array(F.lit("json"))
    ).otherwise(F.expr(f"filter(array({codes}), x -> x IS NOT NULL)"))
    return df.select("*", F.explode(F.array(reasons)).alias("reasons")).drop("_flags")


def distinct_responses(df: DataFrame) -> DataFrame:
    """One row per ``response_id``.

    Repeated deliveries of a response are identical rows, so a plain
    ``distinct`` removes them: a hash aggregation with map-side partial
    aggregation.
    """
    return df.distinct()


def checked_responses(raw: DataFrame, by_run: bool = True) -> DataFrame:
    """Distinct responses, parsed, with their ``reasons`` (and their run's ``run_valid``).

    With ``by_run``, the raw rows are hash-partitioned by ``run_id`` once; the
    ``distinct`` that removes repeated deliveries and the window that combines
    a run's responses both reuse that partitioning, so the whole check costs
    one exchange of the raw rows and parses each body once.  A run holds a few
    responses, so no window partition grows with the data.
    """
    if not by_run:
        return with_payload_reasons(distinct_responses(raw))
    deduped = distinct_responses(raw.repartition("run_id"))
    checked = with_payload_reasons(deduped)
    return checked.withColumn(
        "run_valid", F.bool_and(F.size("reasons") == 0).over(Window.partitionBy("run_id"))
    )



def response_reasons(raw: DataFrame, extra: tuple[str, ...] = (), by_run: bool = False) -> DataFrame:
    """``response_id``, ``run_id``, ``extra`` columns and ``reasons``, one row per response.

    Each delivered row is checked where it lies, then only these small columns
    are deduplicated, so bodies never cross an exchange.  With ``by_run`` the
    small rows are hash-partitioned by ``run_id``, which the deduplication and
    any later per-run window both reuse.
    """
    small = with_payload_reasons(raw).select("response_id", "run_id", *extra, "reasons")
    if by_run:
        small = small.repartition("run_id")
    return small.distinct()


def validate_payloads(raw: DataFrame) -> DataFrame:
    """One row per response: ``response_id, run_id, valid, run_valid, reasons``."""
    checked = response_reasons(raw, by_run=True)
    run_ok = F.bool_and(F.size("reasons") == 0).over(Window.partitionBy("run_id"))
    return checked.select(
        "response_id", "run_id", (F.size("reasons") == 0).alias("valid"), run_ok.alias("run_valid"), "reasons",
    )


def flatten_hourly(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per element of ``hourly`` of each (valid) response.

    ``responses`` must carry ``doc``, the typed body.  Header fields repeat on
    every element.  Decimals round half away from zero to 2 places from the
    number as written.  An absent ``wind_gust``, ``rain`` or ``snow`` (or one
    without ``1h``) gives 0; an explicit null gives NULL.  The condition is
    taken from the first ``weather`` element.  ``hourly_pos`` is the element's
    position, which with ``response_id`` identifies a row.
    """
    keep = keep or []
    exploded = responses.select(
        *keep,
        F.expr("CAST(doc.lat AS DECIMAL(10,7))").alias("latitude"),
        F.expr("CAST(doc.lon AS DECIMAL(10,7))").alias("longitude"),
        F.expr("CAST(doc.timezone AS STRING)").alias("timezone"),
        F.expr("CAST(doc.timezone_offset AS INT)").alias("timezone_offset"),
        F.expr("CAST(doc.current.sunrise AS BIGINT)").alias("_sunrise"),
        F.expr("CAST(doc.current.sunset AS BIGINT)").alias("_sunset"),
        F.posexplode("doc.hourly").alias("hourly_pos", "h"),
    ).withColumn("_w0", F.expr(P.first_weather("h")))
    return exploded.select(
        *keep,
        "latitude", "longitude", "timezone", "timezone_offset",
        F.expr("CAST(h.dt AS BIGINT)").alias("unixtimestamp"),
        epoch_to_utc(F.expr("CAST(h.dt AS BIGINT)")).alias("date_time"),
        epoch_to_utc("_sunrise").alias("sunrise"),
        epoch_to_utc("_sunset").alias("sunset"),
        P.as_measure("h.temp").alias("temperature"),
        P.as_measure("h.feels_like").alias("temp_feels_like"),
        F.expr("CAST(h.pressure AS INT)").alias("atm_pressure_hpa"),
        F.expr("CAST(h.humidity AS INT)").alias("humidity_percent"),
        P.as_measure("h.dew_point").alias("dew_point"),
        P.as_measure("h.uvi").alias("uv_index"),
        F.expr("CAST(h.clouds AS INT)").alias("clouds_percent"),
        F.expr("CAST(h.visibility AS INT)").alias("visibility_meters"),
        P.as_measure("h.wind_speed").alias("wind_speed"),
        F.expr("CAST(h.wind_deg AS INT)").alias("wind_deg"),
        P.measure_or_zero("h.wind_gust").alias("wind_gust"),
        F.expr("CAST(_w0.id AS INT)").alias("condition_id"),
        F.expr("CAST(_w0.main AS STRING)").alias("weather_group"),
        F.expr("CAST(_w0.description AS STRING)").alias("description"),
        P.one_hour_or_zero("h.rain").alias("rain_volume_mm"),
        P.one_hour_or_zero("h.snow").alias("snow_volume_mm"),
        "hourly_pos",
    )


FLATTENED_COLUMNS = [
    "response_id", "request_latitude", "request_longitude", "latitude", "longitude",
    "timezone", "timezone_offset", "unixtimestamp", "date_time", "sunrise", "sunset",
    "temperature", "temp_feels_like", "atm_pressure_hpa", "humidity_percent", "dew_point",
    "uv_index", "clouds_percent", "visibility_meters", "wind_speed", "wind_deg", "wind_gust",
    "condition_id", "weather_group", "description", "rain_volume_mm", "snow_volume_mm",
]


def valid_responses(raw: DataFrame, runs_must_be_valid: bool = False) -> DataFrame:
    """Distinct parsed responses that pass validation (optionally: whose whole run does).

    Carries every ``raw_responses`` column except ``body``, plus ``doc``,
    ``reasons`` (and ``run_valid`` when runs must be valid).
    """
    checked = checked_responses(raw, by_run=runs_must_be_valid).drop("body")
    if runs_must_be_valid:
        checked = checked.where("run_valid")
    return checked.where(F.size("reasons") == 0)


def flatten_hourly_readings(raw: DataFrame) -> DataFrame:
    """Typed hourly rows of every valid response, with request coordinates kept."""
    keep = ["response_id", "request_latitude", "request_longitude"]
    return flatten_hourly(valid_responses(raw), keep=keep).select(*FLATTENED_COLUMNS)


def quarantine_rejected_runs(raw: DataFrame) -> DataFrame:
    """Every response of each rejected run, with its own reasons (empty if it was valid)."""
    checked = checked_responses(raw).drop("doc")
    return checked.where(~F.col("run_valid")).select(
        "response_id", "run_id", "location_id", "status", "body", "fetched_at", "reasons"
    )


def retry_rejected_requests(raw: DataFrame) -> DataFrame:
    """The requests to send again for every rejected run, one per run and day offset.

    ``retry_reason`` is 'status' when any response for the request came back
    with a non-200 status, else 'payload'.
    """
    checked = checked_responses(raw).drop("doc", "body")
    return (
        checked.where(~F.col("run_valid"))
        .groupBy("run_id", "days_back")
        .agg(
            F.first("location_id").alias("location_id"),
            F.first("request_latitude").alias("request_latitude"),
            F.first("request_longitude").alias("request_longitude"),
            F.first("dt").alias("dt"),
            F.first("url").alias("url"),
            F.max((F.col("status") != 200).cast("int")).alias("_bad_status"),
        )
        .select(
            "run_id", "days_back", "location_id", "request_latitude", "request_longitude", "dt", "url",
            F.when(F.col("_bad_status") == 1, F.lit("status")).otherwise(F.lit("payload")).alias("retry_reason"),
        )
    )


def payload_rejection_summary(raw: DataFrame) -> DataFrame:
    """Rejected responses per landing year, month and reason, with the runs affected."""
    per_response = response_reasons(raw, extra=("fetched_at",)).withColumnRenamed("fetched_at", "first_fetched")
    return (
        per_response.select(
            "response_id", "run_id",
            F.year("first_fetched").alias("year"), F.month("first_fetched").alias("month"),
            F.explode("reasons").alias("reason"),
        )
        .groupBy("year", "month", "reason")
        .agg(F.countDistinct("response_id").alias("responses"), F.countDistinct("run_id").alias("runs"))
    )


def http_status_daily_summary(raw: DataFrame) -> DataFrame:
    """Landed rows, distinct responses and distinct requests per landing day and status."""
    return (
        raw.select(F.to_date("fetched_at").alias("landing_date"), "status", "response_id", "location_id", "dt")
        .groupBy("landing_date", "status")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.countDistinct("response_id").alias("responses"),
            F.countDistinct("location_id", "dt").alias("distinct_requests"),
        )
    )


def coordinate_snap_drift(raw: DataFrame) -> DataFrame:
    """Distance between the requested point and the grid point the service answered for."""
    from stratus.functions.geo import haversine_km

    ok = valid_responses(raw).where(
        F.col("request_latitude").isNotNull() & F.col("request_longitude").isNotNull()
    )
    resp = ok.select(
        "response_id", "request_latitude", "request_longitude",
        F.expr("CAST(doc.lat AS DECIMAL(10,7))").alias("response_latitude"),
        F.expr("CAST(doc.lon AS DECIMAL(10,7))").alias("response_longitude"),
    )
    return resp.withColumn(
        "distance_km",
        haversine_km(F.col("request_latitude"), F.col("request_longitude"),
                     F.col("response_latitude"), F.col("response_longitude")),
    )


def location_feed_freshness(locations: DataFrame, raw: DataFrame, readings: DataFrame) -> DataFrame:
    """Per monitored location: how its feed is doing and how fresh its staged readings are.

    Responses, runs and rejected runs come from the landed responses (checked
    once, one exchange by run); the grid point is the one the service answered
    with in the location's latest valid response; ``last_reading`` and
    ``readings`` come from staging for that grid point.  Every step is an
    aggregate with partial aggregation or a join of per-location or per-point
    tables, so a busy location or grid point is reduced before any shuffle.
    """
    checked = checked_responses(raw).drop("body")
    per_location = checked.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(~F.col("run_valid"), F.col("run_id"))).alias("rejected_runs"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
        F.max_by(
            F.when(F.size("reasons") == 0, F.struct(
                F.expr("CAST(doc.lat AS DECIMAL(10,7))").alias("lat"),
                F.expr("CAST(doc.lon AS DECIMAL(10,7))").alias("lon"))),
            F.when(F.size("reasons") == 0, F.struct("fetched_at", "response_id")),
        ).alias("_grid"),
    ).select("*", F.col("_grid.lat").alias("grid_latitude"), F.col("_grid.lon").alias("grid_longitude")).drop("_grid")
    per_point = readings.groupBy(
        F.col("latitude").alias("grid_latitude"), F.col("longitude").alias("grid_longitude")
    ).agg(F.max("date_time").alias("last_reading"), F.count(F.lit(1)).alias("readings"))
    return (
        locations.select("location_id", "request_latitude", "request_longitude")
        .join(per_location, "location_id", "left")
        .join(per_point, ["grid_latitude", "grid_longitude"], "left")
        .select(
            "location_id", "request_latitude", "request_longitude",
            F.coalesce("responses", F.lit(0)).alias("responses"), F.coalesce("runs", F.lit(0)).alias("runs"),
            F.coalesce("rejected_runs", F.lit(0)).alias("rejected_runs"), "last_fetched_at", "last_status",
            "grid_latitude", "grid_longitude", "last_reading", F.coalesce("readings", F.lit(0)).alias("readings"),
        )
    )


def run_completion_latency(raw: DataFrame, days: int = 5) -> DataFrame:
    """Per run: when its first response landed, when it became complete, and repeated deliveries.

    A run is complete once every day offset 1 to ``days`` has a response; it
    completes at the earliest time by which all offsets have one (the latest of
    the offsets' first landings).  ``completion_seconds`` is the time from the
    first landing to completion, in whole seconds, rounded down; NULL while
    the run is incomplete.  Two aggregations with partial aggregation (per run
    and offset, then per run); a run holds a handful of rows.
    """
    per_day = raw.groupBy("run_id", "days_back").agg(
        F.min("fetched_at").alias("_first_at"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("response_id").alias("_responses"),
        F.first("location_id", ignorenulls=True).alias("_location"),
    )
    in_range = F.col("days_back").between(1, days)
    runs = per_day.groupBy("run_id").agg(
        F.first("_location", ignorenulls=True).alias("location_id"),
        F.sum("_responses").alias("responses"),
        (F.sum("_rows") - F.sum("_responses")).alias("redeliveries"),
        F.count_distinct(F.when(in_range, F.col("days_back"))).alias("_days"),
        F.min("_first_at").alias("first_landed_at"),
        F.max(F.when(in_range, F.col("_first_at"))).alias("_last_first"),
    )
    complete = F.col("_days") == days
    micros = F.expr("timestampdiff(MICROSECOND, first_landed_at, _last_first)")
    return runs.select(
        "run_id", "location_id", "responses", "redeliveries",
        F.col("_days").cast("int").alias("days_present"), complete.alias("complete"), "first_landed_at",
        F.when(complete, F.col("_last_first")).alias("completed_at"),
        F.when(complete, F.floor(micros / F.lit(1_000_000.0)).cast("bigint")).alias("completion_seconds"),
    )
