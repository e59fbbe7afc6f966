"""Upkeep of the staging history: hours to fetch again and one name per grid point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.places import UNKNOWN_PLACE
from stratus.sources.requests import DEFAULT_BASE_URL, request_url

POINT = ["latitude", "longitude"]
HOURS_PER_DAY = 24


def gap_requests(readings: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per grid point and UTC date with missing hours, between the point's first and last date.

    Each day's hours are collected as bits of one number, so a busy point is
    reduced before the shuffle.  Dates without any reading follow the last date
    that has one.  Readings without coordinates or time take no part.
    """
    located = readings.where("latitude IS NOT NULL AND longitude IS NOT NULL AND date_time IS NOT NULL")
    days = located.groupBy(*POINT, F.to_date("date_time").alias("_day")).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(date_time))"))).alias("_covered")
    )
    following = F.lead("_day").over(Window.partitionBy(*POINT).orderBy("_day"))
    last = F.coalesce(F.date_sub(following, 1), F.col("_day"))
    dates = days.withColumn("_last", last).select(
        *POINT, "_covered", F.posexplode(F.sequence("_day", "_last")).alias("_after", "request_date")
    )
    missing = HOURS_PER_DAY - F.when(F.col("_after") == 0, F.col("_covered")).otherwise(0)
    noon = (F.unix_date("request_date").cast("bigint") * 86400 + 43200).alias("dt")
    planned = dates.select(*POINT, "request_date", missing.cast("int").alias("missing_hours"), noon).where("missing_hours > 0")
    return planned.withColumn("url", request_url(F.col("latitude"), F.col("longitude"), F.col("dt"), base_url))


def unify_names(readings: DataFrame) -> DataFrame:
    """Readings whose ``location`` is the name most used for their grid point.

    Names count without surrounding white space; missing, blank and 'unknown'
    ones don't count.  Equally frequent names are decided by code point, and a
    point without any name gets 'unknown'.  Readings without coordinates keep
    their name.
    """
    name = F.regexp_replace("location", r"(?U)^\s+|\s+$", "")
    known = readings.select(*POINT, name.alias("_name")).where(
        (F.col("_name") != "") & (F.lower("_name") != UNKNOWN_PLACE)
    )
    counted = known.groupBy(*POINT, "_name").count()
    chosen = counted.groupBy(*POINT).agg(F.min_by("_name", F.struct(-F.col("count"), F.col("_name"))).alias("_chosen"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    named = F.when(located, F.coalesce("_chosen", F.lit(UNKNOWN_PLACE))).otherwise(F.col("location"))
    return readings.join(chosen, POINT, "left").withColumn("location", named).select(*readings.columns)
