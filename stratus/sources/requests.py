"""Planning weather-service requests for monitored locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://api.wx-archive.example/v1/hourly-history"


def plain_decimal(c: Column) -> Column:
    """Decimal as plain text without trailing zeros or a trailing point (47.8123456, 9.654321, -3)."""
    s = c.cast("string")
    s = F.when(F.instr(s, ".") > 0, F.regexp_replace(s, "0+$", "")).otherwise(s)
    return F.regexp_replace(s, "[.]$", "")


def request_url(latitude: Column, longitude: Column, dt: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """URL of the request for one coordinate and epoch time."""
    return F.concat(
        F.lit(base_url + "?lat="), plain_decimal(latitude), F.lit("&lon="), plain_decimal(longitude),
        F.lit("&dt="), dt.cast("string"),
    )


def _epoch(as_of) -> int:
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return int(as_of.timestamp())
    return int(as_of)


def lookback_requests(locations: DataFrame, as_of, days: int = 5,
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per location with both coordinates, for each of ``as_of`` minus 1 to ``days`` days.

    Today is never requested and the time of day is kept.  The URL carries no
    credential; a transport adds one when it sends the request.
    """
    epoch = _epoch(as_of)
    located = locations.where(F.col("request_latitude").isNotNull() & F.col("request_longitude").isNotNull())
    out = located.select(
        "location_id", "request_latitude", "request_longitude",
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_back"),
    ).withColumn("dt", (F.lit(epoch) - F.lit(86400) * F.col("days_back")).cast("bigint"))
    url = request_url(F.col("request_latitude"), F.col("request_longitude"), F.col("dt"), base_url)
    return out.withColumn("url", url).select(
        "location_id", "request_latitude", "request_longitude", F.col("days_back").cast("int"), "dt", "url"
    )


def run_responses(requests: DataFrame, replies: DataFrame, as_of, days: int = 5) -> DataFrame:
    """The landed replies of planned requests as rows of ``raw_responses``, one run per location.

    ``requests`` are those of :func:`lookback_requests`.  Locations that share
    a URL share its reply.  The ids hold the planning time in minutes, the
    location and the day offset, so they are the same in every attempt, and
    the runs of one planning time follow each other in order of ``location_id``.
    """
    if days > 7:
        raise ValueError("a response id has room for 7 days a run")
    run = F.shiftleft(F.lit(_epoch(as_of) // 60).cast("bigint"), 34) + F.col("location_id")
    return requests.join(replies.select("url", "status", "body", "fetched_at"), "url").withColumn("run_id", run).select(
        (F.col("run_id") * 8 + F.col("days_back")).alias("response_id"), "run_id", "location_id", "request_latitude",
        "request_longitude", "days_back", "dt", "url", "status", "body", "fetched_at",
    )


def complete_runs(responses: DataFrame, days: int = 5) -> DataFrame:
    """Responses of the runs that have a reply for every day offset."""
    partial = responses.groupBy("run_id").agg(F.count_distinct("days_back").alias("_days")).where(F.col("_days") < days)
    return responses.join(partial.select("run_id"), "run_id", "left_anti")
