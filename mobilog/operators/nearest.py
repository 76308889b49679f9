"""Nearest known street of points that no other rule could name.

Points on the sphere are looked up by where they lie in space: a unit vector falls
into a cube of a grid, and whatever is closer than the cube's edge lies in that
cube or one next to it.  That holds at the poles and across the 180th meridian
as anywhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.functions.columns import valid_point
from mobilog.session import stored

EARTH_KM = 6371.0
NAMES = ["province", "city", "region", "street"]


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), F.lit(2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(size: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / size).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_streets(points: DataFrame, dimension: DataFrame, first_size: float = 1 / 512, growth: int = 4) -> DataFrame:
    """(latitude, longitude, province, city, district, street, distance_km) for each of the distinct ``points``.

    The street comes from the geo dimension's rows with a usable point, however
    far it is.  Among streets at the same distance it is the smallest by
    province, city, region and street, nulls last.  Without any usable street
    all but the point is null.

    Points are first looked up in cubes with an edge of ``first_size`` Earth radii.
    Those whose nearest street there might be beaten by one outside go on to
    cubes ``growth`` times as large, until the cubes span the Earth.
    """
    order = [part for name in NAMES for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    streets = dimension.where(valid_point()).groupBy("latitude", "longitude").agg(F.min(F.struct(*order)).alias("name"))
    streets = stored(streets, "street-points")
    left = stored(points.select("latitude", "longitude"), "unnamed-points")
    found, size, last = [], first_size, False
    while not last and not left.isEmpty():
        last = size >= 2
        near = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        around = left.select("latitude", "longitude", *(c.alias(n) for n, c in zip("xyz", _cube(size), strict=True)))
        for axis in "xyz":
            around = around.withColumn("step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        known = streets.select(F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"), "name",
                               *(c.alias(n) for n, c in zip("xyz", _cube(size), strict=True)))
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon"))
        best = around.join(known, ["x", "y", "z"]).groupBy("latitude", "longitude").agg(F.min(F.struct(away.alias("km"), "name")).alias("best"))
        # Streets closer than the cube's edge cannot lie outside; the margin is for rounding.
        reach = math.inf if last else 2 * EARTH_KM * math.asin(size / 2) * (1 - 1e-9)
        best = stored(best.where(F.col("best.km") <= reach), "nearest-streets")
        found.append(best)
        left = stored(left.join(best, ["latitude", "longitude"], "left_anti"), "unnamed-points")
        size *= growth
    rows = left.select("latitude", "longitude", *(F.lit(None).cast("string").alias(n) for n in ("province", "city", "district", "street")),
                       F.lit(None).cast("double").alias("distance_km"))
    for best in found:
        name = F.col("best.name")
        rows = rows.unionByName(best.select("latitude", "longitude", name["province"].alias("province"), name["city"].alias("city"),
                                            name["region"].alias("district"), name["street"].alias("street"), F.col("best.km").alias("distance_km")))
    return rows
