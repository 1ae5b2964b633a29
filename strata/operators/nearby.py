"""Pairs of places within a distance on a sphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, radius: float = EARTH_RADIUS) -> Column:
    """Distance along the surface between two points in degrees (haversine); exactly 0 for equal ones."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_pairs(places: DataFrame, key: str, within: float, lat: str = "lat", lon: str = "lon", radius: float = EARTH_RADIUS) -> DataFrame:
    """``a, b, distance`` for each two keys at most ``within`` apart, the smaller key first.

    ``places`` has one row per key; rows without a position are left out. Space is cut into cubes with sides of that
    distance, so that near places lie in the same cube or in neighbouring ones, at the poles and the date line too. Each pair
    meets in one cube only: one of its places stands there, and the other visits.
    """
    rows = places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(key).alias("key"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    phi, theta = F.radians("lat"), F.radians("lon")
    # A chord is no longer than its arc. The little extra makes up for rounding.
    side = within * (1 + 1e-9) + 1e-6
    x, y, z = (F.floor(radius * c / side) for c in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)))
    placed = rows.select("key", "lat", "lon", F.array(x, y, z).alias("cube"))
    steps = F.array(*(F.array(*map(F.lit, (i, j, k))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    visits = placed.withColumn("step", F.explode(steps)).select(
        F.col("key").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.zip_with("cube", "step", lambda c, s: c + s).alias("cube"))
    met = visits.join(placed, "cube").where(F.col("a") < F.col("key"))
    return met.select("a", F.col("key").alias("b"), great_circle(*map(F.col, ("lat_a", "lon_a", "lat", "lon")), radius).alias("distance")).where(
        F.col("distance") <= within)
