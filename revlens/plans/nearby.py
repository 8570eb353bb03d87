"""Competitors of a business: open ones of the same kind close by.

Places are points on a sphere in space, and space is cut into cubes.  A business looks for others in the
cubes within its reach, which are its own and up to seven neighbours.  Poles and the 180-degree
meridian need no care, since cubes know neither.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.lists import nonblank_items
from revlens.sources import tables

EARTH_KM = 6371.0
RADIUS_KM = 2.0
#: Businesses of one category and cube that one group of the join compares with their surroundings.
BLOCK = 1000


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places in the struct columns ``a`` and ``b``."""
    def half(name: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(f"{a}.{name}") - F.col(f"{b}.{name}")) / 2), 2)

    square = half("latitude") + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * half("longitude")
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(square)))


def nearby_competitors(businesses: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """``business_id, competitors, nearest_km, mean_stars`` for every open business with a place and categories.

    Businesses meet by cube and category.  A pair with several common categories counts at the
    first of them only.  The businesses of a crowded cube are dealt out in blocks, so a dense city
    centre is compared by many tasks.
    """
    chord = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9) + 1e-6
    side = 2 * chord  # so that a reach touches two cubes at most in each direction
    kinds = F.array_distinct(nonblank_items(F.lower("categories")))
    places = businesses.where((F.col("is_open") == 1) & F.col("categories").isNotNull()
                              & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        F.struct("business_id", "stars", "latitude", "longitude", F.array_sort(kinds).alias("kinds")).alias("place"))

    level = F.cos(F.radians("place.latitude")) * EARTH_KM
    position = [level * F.cos(F.radians("place.longitude")), level * F.sin(F.radians("place.longitude")),
                F.sin(F.radians("place.latitude")) * EARTH_KM]

    def cubes(reach: float) -> Column:
        """All cubes within ``reach`` in each direction, as structs."""
        axes = [F.sequence(F.floor((p - reach) / side), F.floor((p + reach) / side)) for p in position]
        return reduce(lambda cells, axis: F.flatten(F.transform(cells, lambda cell: F.transform(
            axis, lambda at: F.concat(cell, F.array(at))))), axes, F.array(F.array().cast("array<bigint>")))

    def by_cube(name: str, reach: float) -> DataFrame:
        spread = places.select(F.col("place").alias(name), F.explode(cubes(reach)).alias("cube"))
        return spread.select("*", F.explode(f"{name}.kinds").alias("kind"))

    owners = by_cube("a", 0.0)
    crowds = owners.groupBy("cube", "kind").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    owners = owners.join(crowds, ["cube", "kind"]).withColumn(
        "block", F.pmod(F.xxhash64("a.business_id"), F.col("blocks")).cast("int")).drop("blocks")
    others = by_cube("b", chord).join(crowds, ["cube", "kind"]).select(
        "b", "cube", "kind", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = owners.join(others, ["cube", "kind", "block"]).where(
        (F.col("a.business_id") != F.col("b.business_id"))
        & (F.col("kind") == F.array_min(F.array_intersect("a.kinds", "b.kinds")))).select(
        F.col("a.business_id").alias("business_id"), F.col("b.stars").alias("stars"), distance_km("a", "b").alias("km"))
    found = pairs.where(F.col("km") <= radius_km).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("competitors"), F.min("km").alias("nearest_km"), F.avg("stars").alias("mean_stars"))
    return places.select("place.business_id").join(found, "business_id", "left").fillna(0, ["competitors"])


def nearby_competitors_job(spark: SparkSession, source: str, radius_km: float = RADIUS_KM) -> DataFrame:
    return nearby_competitors(tables.businesses(spark, source), radius_km)


#: Compares all pairs.
NEARBY_COMPETITORS_SQL = f"""
WITH open AS (
  SELECT business_id, stars, latitude, longitude,
    list_filter(list_transform(string_split(lower(categories), ','), lambda x: trim(x)), lambda x: x <> '') AS kinds
  FROM businesses
  WHERE is_open = 1 AND categories IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.business_id, b.stars,
    2 * {EARTH_KM} * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
  FROM open a JOIN open b ON a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds)),
found AS (
  SELECT business_id, count(*) AS competitors, min(km) AS nearest_km, avg(stars) AS mean_stars
  FROM pairs WHERE km <= {RADIUS_KM} GROUP BY business_id)
SELECT business_id, coalesce(competitors, 0) AS competitors, nearest_km, mean_stars
FROM open LEFT JOIN found USING (business_id)
"""
