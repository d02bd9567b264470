"""Joins by distance on the globe.

Places are points on the unit sphere, cut into cubes. Straight-line distances in
space grow with great-circle distances, so cubes need no special care at the poles
or the 180th meridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.session import stored

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
STEP = 2     # each level cuts a cube's edges into 4
LEVELS = 9   # the smallest cubes have edges of about 50 m
MARGIN = 1e-9


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance (haversine) between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    inner = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(inner)))


def with_point(places: DataFrame) -> DataFrame:
    """``places`` with the point x, y, z of its latitude and longitude, moved to lie between 0 and 2."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon) + 1, "y": F.cos(lat) * F.sin(lon) + 1, "z": F.sin(lat) + 1})


def cube(level: int) -> Column:
    """The cube of a point, as a struct of three whole numbers; level 0 has one cube for all."""
    side = 2.0 ** (1 - STEP * level)
    return F.struct(*[F.least(F.floor(F.col(a) / side), F.lit(2 ** (STEP * level) - 1)).cast("int").alias(a) for a in AXES])


def reach(level: int) -> tuple[Column, Column]:
    """The least and the greatest distance from the point to any point of its candidate ``cube``."""
    side = 2.0 ** (1 - STEP * level)
    near, far = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        low = F.col(f"cube.{a}") * side
        high = low + side
        near += F.pow(F.greatest(low - F.col(a), F.col(a) - high, F.lit(0.0)), 2)
        far += F.pow(F.greatest(F.col(a) - low, high - F.col(a)), 2)
    return F.sqrt(near) - MARGIN, F.sqrt(far) + MARGIN


def within_count(rows: DataFrame, key: str, distance: str, count: int) -> DataFrame:
    """Adds ``limit``: the smallest distance within which a key's rows hold ``count`` in ``n``, or NULL."""
    upto = Window.partitionBy(key).orderBy(distance).rangeBetween(Window.unboundedPreceding, 0)
    reached = rows.withColumn("_upto", F.sum("n").over(upto))
    return reached.withColumn("limit", F.min(F.when(F.col("_upto") >= count, F.col(distance))).over(
        Window.partitionBy(key))).drop("_upto")


def nearest_places(asked: DataFrame, places: DataFrame, key: str, count: int = 10) -> DataFrame:
    """(key, n, total, km): the nearest of ``places`` for each row of ``asked``, with equally far ones.

    ``asked`` has ``key``, latitude and longitude; ``places`` latitude, longitude,
    the number ``n`` of things at the place and any ``total`` of theirs. For each row
    of ``asked``, the places that are no farther than its ``count`` nearest things.

    All rows start with the cube that holds the globe. At each level the cubes
    left for a row are replaced by the filled cubes within them. Those that begin beyond a distance
    within which enough things are sure to lie are dropped. So a row keeps a
    handful of cubes, be it in a dense city or far from everything.
    """
    located = stored(with_point(places).withColumns({f"cube_{i}": cube(i) for i in range(LEVELS + 1)}), "places")
    left = stored(with_point(asked.select(key, "latitude", "longitude")).withColumn("cube", cube(0)), "asked")
    for level in range(1, LEVELS + 1):
        filled = located.groupBy(F.col(f"cube_{level - 1}").alias("cube"), F.col(f"cube_{level}").alias("inner")).agg(F.sum("n").alias("n"))
        near, far = reach(level)
        inner = left.join(stored(filled, "cubes"), "cube").withColumn("cube", F.col("inner")).drop("inner")
        left = within_count(inner.withColumns({"near": near, "far": far}), key, "far", count).filter(
            F.col("limit").isNull() | (F.col("near") <= F.col("limit"))).drop("near", "far", "limit", "n")
        left = stored(left, "left")
    candidates = left.select(key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "cube").join(
        located.select(F.col(f"cube_{LEVELS}").alias("cube"), "latitude", "longitude", "n", "total"), "cube")
    measured = candidates.withColumn("km", distance_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")))
    return within_count(measured, key, "km", count).filter(F.col("limit").isNull() | (F.col("km") <= F.col("limit"))).select(
        key, "n", "total", "km")


def cold_business_predictions(businesses: DataFrame, train: DataFrame, count: int = 10) -> DataFrame:
    """For each business without ratings the mean of the mean ratings of the nearest rated ones."""
    means = stored(train.groupBy("business_id").agg(F.avg("stars").alias("mean")), "business-means")
    located = businesses.select("business_id", "latitude", "longitude")
    cold = located.join(means, "business_id", "left_anti")
    places = located.join(means, "business_id").groupBy("latitude", "longitude").agg(
        F.count("mean").alias("n"), F.sum("mean").alias("total"))
    near = nearest_places(cold, places, "business_id", count).groupBy("business_id").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("km").alias("farthest_km"))
    return cold.select("business_id").join(near, "business_id", "left").select(
        "business_id", (F.col("total") / F.col("n")).alias("prediction"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_neighbors"), "farthest_km")


def cubes_around(km: float) -> tuple[Column, Column]:
    """The cube of a point, and all cubes that points within ``km`` of it can lie in.

    The cubes are eight times as wide as the distance, so most points reach one or two.
    """
    chord = 2 * math.sin(km / EARTH_KM / 2) + MARGIN
    side = 8 * chord
    own = F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])
    lists = [F.sequence(F.floor((F.col(a) - chord) / side), F.floor((F.col(a) + chord) / side)) for a in AXES]
    around = F.flatten(F.transform(lists[0], lambda x: F.flatten(F.transform(lists[1], lambda y: F.transform(
        lists[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    return own, around
