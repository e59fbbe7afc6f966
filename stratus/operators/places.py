"""Monitored locations and the geocoding cache.

``places`` caches the geocoder's answer per requested coordinate.  It can hold
several answers for one coordinate; the latest (by ``resolved_at``, then
``place_id``) wins.  All reductions use aggregates with map-side partial
aggregation, so a coordinate with many answers never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.geo import valid_coordinates
from stratus.functions.time import epoch_to_utc
from stratus.functions.unicode import nfc
from stratus.operators.payloads import with_payload_reasons
from stratus.operators.series import previous_row

REQUEST_KEY = ["request_latitude", "request_longitude"]
UNKNOWN_PLACE = "unknown"


def latest_places(places: DataFrame) -> DataFrame:
    """One row per requested coordinate: the latest answer's ``city`` and ``resolved_at``."""
    order = F.struct("resolved_at", "place_id")
    return places.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("city", "resolved_at", "place_id"), order).alias("_latest")
    ).select(*REQUEST_KEY, "_latest.city", "_latest.resolved_at", "_latest.place_id")


def clean_city(c):
    """Trim, collapse inner white space and apply Unicode NFC; keep case; NULL when blank."""
    t = F.regexp_replace(c, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    return F.when(t.isNull() | (t == ""), F.lit(None).cast(T.StringType())).otherwise(nfc(t))


def places_latest_resolution(places: DataFrame) -> DataFrame:
    """The geocoding cache reduced to one cleaned city name per requested coordinate."""
    latest = latest_places(places)
    return latest.select(*REQUEST_KEY, clean_city(F.col("city")).alias("city"), "resolved_at")


def place_names(places: DataFrame) -> DataFrame:
    """Requested coordinate to stored city name (as stored, may be NULL)."""
    return latest_places(places).select(*REQUEST_KEY, F.col("city").alias("place_city"))


def name_by_request(df: DataFrame, places: DataFrame) -> DataFrame:
    """Attach ``location``: the city of the row's request coordinates, else 'unknown'.

    A left join against the per-coordinate table, which is small (it grows with
    the monitored locations) and is broadcast when its measured size allows.
    """
    names = place_names(places)
    return df.join(names, REQUEST_KEY, "left").withColumn(
        "location", F.coalesce(F.col("place_city"), F.lit(UNKNOWN_PLACE))
    ).drop("place_city")


def enrich_location(locations: DataFrame, places: DataFrame) -> DataFrame:
    """Each monitored location with both coordinates, named from the geocoding cache."""
    located = locations.where(F.col("request_latitude").isNotNull() & F.col("request_longitude").isNotNull())
    return name_by_request(located.select("location_id", *REQUEST_KEY), places).select(
        "location_id", *REQUEST_KEY, "location"
    )


def validate_locations(locations: DataFrame) -> DataFrame:
    """Per location: NULL or out-of-range coordinates, or coordinates registered earlier under another id."""
    lat, lon = F.col("request_latitude"), F.col("request_longitude")
    first_id = locations.where(lat.isNotNull() & lon.isNotNull()).groupBy(*REQUEST_KEY).agg(
        F.min("location_id").alias("_first_id")
    )
    df = locations.join(first_id, REQUEST_KEY, "left")
    null_c = lat.isNull() | lon.isNull()
    out_of_range = ~null_c & ~(lat.between(-90, 90) & lon.between(-180, 180))
    dup = F.col("_first_id").isNotNull() & (F.col("_first_id") < F.col("location_id"))
    reasons = F.filter(
        F.array(
            F.when(null_c, F.lit("null_coordinate")),
            F.when(out_of_range, F.lit("out_of_range")),
            F.when(dup, F.lit("duplicate_coordinate")),
        ),
        lambda x: x.isNotNull(),
    )
    return df.select("location_id", reasons.alias("reasons")).select(
        "location_id", (F.size("reasons") == 0).alias("valid"), "reasons"
    )


def locations_pending_geocode(locations: DataFrame, places: DataFrame) -> DataFrame:
    """Valid requested coordinates the cache cannot name yet, with the ids that use them."""
    lat, lon = F.col("request_latitude"), F.col("request_longitude")
    candidates = locations.where(valid_coordinates(lat, lon)).groupBy(*REQUEST_KEY).agg(
        F.sort_array(F.collect_set("location_id")).alias("location_ids")
    )
    named = latest_places(places).where(F.col("city").isNotNull()).select(*REQUEST_KEY)
    return candidates.join(named, REQUEST_KEY, "left_anti")


def grid_point_moves(responses: DataFrame) -> DataFrame:
    """Each change of the grid point that the service answers a location with.

    Valid responses count, in the order in which their runs asked for them,
    whenever they landed.  If the responses of one time disagree, the smallest
    coordinates count.  Bodies are read where they lie and only coordinates
    are shuffled, a location's history being split by day.
    """
    valid = with_payload_reasons(responses).where(F.size("reasons") == 0).select(
        "location_id", epoch_to_utc(F.col("dt") + 86400 * F.col("days_back")).alias("requested_at"),
        F.expr("struct(CAST(doc.lat AS DECIMAL(10,7)) AS latitude, CAST(doc.lon AS DECIMAL(10,7)) AS longitude)").alias("point"))
    points = valid.groupBy("location_id", "requested_at").agg(F.min("point").alias("point"))
    moves = previous_row(points, ["requested_at"], ["point"], F.to_date("requested_at"), ["location_id"])
    return moves.where(F.col("prev_point") != F.col("point")).select(
        "location_id", "requested_at", F.col("prev_point.latitude").alias("previous_latitude"),
        F.col("prev_point.longitude").alias("previous_longitude"), "point.latitude", "point.longitude")
