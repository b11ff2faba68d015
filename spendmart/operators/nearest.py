"""The nearest place on the globe, for many points at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: Sides of the cubes that the globe (of radius 1) is cut into, from coarse to fine.  Powers of two nest exactly.
SIDES = [1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512]
AXES = ["x", "y", "z"]


def on_globe(latitude: Column, longitude: Column) -> list[Column]:
    """x, y and z of a place on a globe of radius 1."""
    lat, lon = F.radians(latitude.cast("double")), F.radians(longitude.cast("double"))
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def cube(side: float) -> Column:
    """The cube that holds x, y, z, as its three numbers."""
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def distance_to(box: Column, side: float, axis: Callable[[Column], Column]) -> Column:
    """Distance from x, y, z to a cube, where ``axis`` turns the distance from its middle along one axis into a part."""
    parts = [axis(F.abs(F.col(a) - (box[a] + 0.5) * side)) for a in AXES]
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_places(points: DataFrame, places: DataFrame, tie_m: float = 1.0) -> DataFrame:
    """``points`` and ``places`` (latitude, longitude) -> latitude, longitude, near_latitude, near_longitude.

    One row per distinct point, by great-circle distance.  Places less than ``tie_m`` metres
    farther than the nearest tie; the lowest latitude wins, then the lowest longitude.  Without
    places there are no rows.  Coordinates must be present and valid.

    Each point descends through ever smaller cubes that hold places.  A cube is left out once
    its nearest corner lies beyond the farthest corner of another, so a point meets only the
    places around its nearest one, however many there are.
    """
    places = places.distinct().select(F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), *on_globe(F.col("latitude"), F.col("longitude")))
    own = Window.partitionBy("latitude", "longitude")
    slack = 2 * tie_m / EARTH_RADIUS_M

    first = [r["cube"] for r in places.select(cube(SIDES[0]).alias("cube")).distinct().collect()]  # at most 5 * 5 * 5
    tops = F.array(*[F.struct(*[F.lit(c[a]).alias(a) for a in AXES]) for c in first]).cast("array<struct<x:bigint,y:bigint,z:bigint>>")
    found = points.distinct().select("latitude", "longitude", *on_globe(F.col("latitude"), F.col("longitude")), F.explode(tops).alias("cube"))
    for side, finer in zip(SIDES, [*SIDES[1:], None]):
        half = side / 2
        found = (
            found.withColumn("least", distance_to(F.col("cube"), side, lambda d: F.greatest(d - half, F.lit(0.0))))
            .withColumn("reach", F.min(distance_to(F.col("cube"), side, lambda d: d + half)).over(own))
            .where(F.col("least") <= F.col("reach") + slack)
            .drop("least", "reach")
        )
        if finer:
            inside = places.select(cube(side).alias("cube"), cube(finer).alias("finer")).distinct()
            found = found.join(inside, "cube").drop("cube").withColumnRenamed("finer", "cube")
    ends = places.select(cube(SIDES[-1]).alias("cube"), "near_latitude", "near_longitude", *[F.col(a).alias(f"near_{a}") for a in AXES])
    apart = [F.col(a) - F.col(f"near_{a}") for a in AXES]
    chord = F.sqrt(sum((d * d for d in apart[1:]), apart[0] * apart[0]))
    metres = 2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))
    return (
        found.join(ends, "cube")
        .withColumn("metres", metres)
        .withColumn("nearest", F.min("metres").over(own))
        .where(F.col("metres") < F.col("nearest") + tie_m)
        .groupBy("latitude", "longitude")
        .agg(F.min(F.struct("near_latitude", "near_longitude")).alias("near"))
        .select("latitude", "longitude", "near.*")
    )
