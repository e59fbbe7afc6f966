"""Spatial operators on great-circle distance, without cross joins.

Points are placed on the unit sphere as 3-D vectors and bucketed into cubes of
side ``s``.  Two points whose cube indices differ by more than one along some
axis are at least ``s`` apart as a chord, so looking only at the 27 cubes
around a point finds every neighbour closer than that bound.  The nearest
neighbour search starts with small cubes and doubles their side for the
queries not yet settled, so each round is an equi-join on cube ids and dense
areas never meet distant ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.geo import EARTH_RADIUS_KM, haversine_km
from stratus.operators.graph import connected_components
from stratus.session import materialize

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    p = F.radians(lat.cast("double"))
    l = F.radians(lon.cast("double"))
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def _cube(df: DataFrame, lat: str, lon: str, side: float, prefix: str) -> DataFrame:
    xyz = unit_vector(F.col(lat), F.col(lon))
    return df.select("*", *[F.floor(c / F.lit(side)).cast("bigint").alias(f"{prefix}{a}") for c, a in zip(xyz, "xyz")])


def chord_to_km(chord: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, chord / 2))


def neighbourhood(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    """Each row repeated for the 27 cubes around its own (columns ``_cx, _cy, _cz``)."""
    cubed = _cube(df, lat, lon, side, "_o")
    offs = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    return cubed.select("*", F.explode(offs).alias("_off")).select(
        *[c for c in cubed.columns if c not in ("_ox", "_oy", "_oz")],
        (F.col("_ox") + F.col("_off")[0]).alias("_cx"),
        (F.col("_oy") + F.col("_off")[1]).alias("_cy"),
        (F.col("_oz") + F.col("_off")[2]).alias("_cz"),
    )


def nearest_point(queries: DataFrame, candidates: DataFrame, qid: str,
                  start_km: float = 50.0) -> DataFrame:
    """For each query row (``qid``, ``q_lat``, ``q_lon``), the nearest candidate (``latitude``, ``longitude``).

    Ties go to the smaller latitude, then longitude.  Returns ``qid``,
    ``latitude``, ``longitude``, ``distance_km``; queries with no candidate
    anywhere give no row.  Each round settles the queries whose best distance is
    below the round's bound; the rest retry with cubes twice as large, and the
    last round's cubes cover the whole sphere.
    """
    side = 2 * math.sin(start_km / (2 * EARTH_RADIUS_KM))
    pending = queries.select(qid, "q_lat", "q_lon")
    cands = materialize(candidates.select("latitude", "longitude").distinct(), "candidate-points")
    results = []
    while True:
        last = side >= 2.0
        around = neighbourhood(pending, "q_lat", "q_lon", side)
        cubed = _cube(cands, "latitude", "longitude", side, "_c")
        pairs = around.join(cubed, ["_cx", "_cy", "_cz"]).withColumn(
            "_d", haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("latitude"), F.col("longitude"))
        )
        best = pairs.groupBy(qid).agg(F.min(F.struct("_d", "latitude", "longitude")).alias("_b")).select(
            qid, F.col("_b._d").alias("distance_km"), F.col("_b.latitude").alias("latitude"),
            F.col("_b.longitude").alias("longitude"),
        )
        bound = chord_to_km(side)
        settled = best if last else best.where(F.col("distance_km") < F.lit(bound))
        settled = materialize(settled, "nearest-points")
        results.append(settled)
        if last:
            break
        pending = materialize(pending.join(settled.select(qid), qid, "left_anti"), "unsettled-points")
        if pending.isEmpty():
            break
        side = min(side * 2, 2.0)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(qid, "latitude", "longitude", "distance_km")


def proximity_components(points: DataFrame, link_km: float = 25.0) -> DataFrame:
    """Connected components of points linked by great-circle distance at most ``link_km``.

    Points are bucketed into cubes whose diagonal is one link long, so all
    points of a cube are linked to each other without being compared.  Only
    points of different cubes at most two cube steps apart are compared (a
    link can span at most that many), giving links between cubes.  Components
    of the cube graph take few rounds even for long chains, and are named by
    their smallest point (latitude, then longitude).

    Returns ``latitude, longitude, component_latitude, component_longitude,
    component_size``.
    """
    chord = 2 * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    side = chord / math.sqrt(3)
    nodes = _cube(points.select("latitude", "longitude").distinct(), "latitude", "longitude", side, "_c")
    nodes = materialize(nodes.withColumn("_cell", F.struct("_cx", "_cy", "_cz")), "points")
    cells = nodes.groupBy("_cell").agg(F.min(F.struct("latitude", "longitude")).alias("_label"))

    steps = F.array(*[F.lit(v) for v in range(-2, 3)])
    probe = nodes.select(
        F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), F.col("_cell").alias("_from"),
        F.explode(steps).alias("_dx"), "_cx", "_cy", "_cz",
    ).select("*", F.explode(steps).alias("_dy")).select("*", F.explode(steps).alias("_dz")).select(
        "_plat", "_plon", "_from",
        F.struct((F.col("_cx") + F.col("_dx")).alias("_cx"), (F.col("_cy") + F.col("_dy")).alias("_cy"),
                 (F.col("_cz") + F.col("_dz")).alias("_cz")).alias("_cell"),
    ).where(F.col("_cell") > F.col("_from"))
    pairs = probe.join(nodes.select("latitude", "longitude", "_cell"), "_cell")
    links = pairs.where(
        haversine_km(F.col("_plat"), F.col("_plon"), F.col("latitude"), F.col("longitude")) <= F.lit(link_km)
    ).select(F.col("_from").alias("a"), F.col("_cell").alias("b"))
    reached = connected_components(links).select(F.col("id").alias("_cell"), "component")
    cells = cells.join(reached, "_cell", "left").withColumn("component", F.coalesce("component", "_cell"))
    lowest = cells.groupBy("component").agg(F.min("_label").alias("_label"))
    labels = cells.drop("_label").join(lowest, "component").drop("component")
    labelled = nodes.join(labels, "_cell")
    sizes = labelled.groupBy("_label").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "_label").select(
        "latitude", "longitude",
        F.col("_label.latitude").alias("component_latitude"), F.col("_label.longitude").alias("component_longitude"),
        "component_size",
    )
