"""Reverse geocoding of requested coordinates into the places cache.

Each distinct valid coordinate is one request, answered with a JSON object
whose ``address`` may name a ``city``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.geo import valid_coordinates
from stratus.sources.requests import plain_decimal

COORDINATE = ["request_latitude", "request_longitude"]
DEFAULT_GEOCODER_URL = "https://geocoder.example/reverse?format=json"


def geocode_requests(locations: DataFrame, base_url: str = DEFAULT_GEOCODER_URL) -> DataFrame:
    """One request (coordinate and ``url``) for every distinct valid coordinate of ``locations``."""
    latitude, longitude = (F.col(c) for c in COORDINATE)
    url = F.concat(F.lit(f"{base_url}&lat="), plain_decimal(latitude), F.lit("&lon="), plain_decimal(longitude))
    return locations.where(valid_coordinates(latitude, longitude)).select(*COORDINATE).distinct().withColumn("url", url)


def places_from_replies(replies: DataFrame) -> DataFrame:
    """The places cache: the city of each landed reply, NULL where it names none."""
    city = F.when(F.col("status") == 200, F.get_json_object("body", "$.address.city"))
    return replies.select(
        F.abs(F.xxhash64(*COORDINATE)).alias("place_id"), *COORDINATE, city.alias("city"), F.col("fetched_at").alias("resolved_at"))
