"""Each point's nearest other point on the globe, by cells searched in growing rings.

Points on the unit sphere fall into cells of a cubic grid. A point looks for others in its
own cell and the 26 around it; whatever is found within one cell's width is nearest for
certain. Points without such a neighbour try again with cells four times as wide. As they
have nobody near, few of them share a cell, so a round's work stays in proportion to the
number of points, however crowded some places are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelake.session import ensure_checkpoint_dir

EARTH_KM = 6371.0

#: Widths of cells, as parts of the globe's radius: 60 cm at first, the whole globe at last.
WIDTHS = [4.0 ** (1 - k) for k in reversed(range(14))]

#: Most points that the fullest cell may hold in the first round.
CROWDED = 256

#: Distances closer than this, in km, count as equal.
DIGITS = 9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface, the same in both directions and across the 180th meridian."""
    apart = F.abs(lon1 - lon2)
    apart = F.least(apart, 360 - apart)
    a = F.sin(F.radians(F.abs(lat1 - lat2)) / 2) ** 2
    a += F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(apart) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _cells(width: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(value / width).alias(name) for name, value in place.items()]


def _first_width(points: DataFrame) -> int:
    """The widest cells of which none is crowded, or the narrowest; counts all widths in one pass."""
    levels = F.array(*[F.struct(F.lit(k).alias("level"), *_cells(width)) for k, width in enumerate(WIDTHS)])
    fullest = points.select(F.inline(levels)).groupBy("level", "x", "y", "z").count().groupBy("level").agg(F.max("count").alias("n"))
    return max([row["level"] for row in fullest.collect() if row["n"] <= CROWDED], default=0)  # a row per width


def nearest_points(points: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """``(key, nearest, distance_km)`` for every row with a latitude and a longitude on the globe.

    Of equally near points the one with the smallest key is taken; a single point gets nulls.
    Other rows get no row and are nobody's neighbour. Keys must be unique and not null.
    """
    ensure_checkpoint_dir(points.sparkSession)
    on_globe = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    # One name per place: the poles have no longitude, and both sides of the 180th meridian are one.
    lon = F.when(F.abs(latitude) == 90, 0.0).when(F.col(longitude) == -180, 180.0).otherwise(F.col(longitude) + 0.0)
    points = points.where(on_globe).select(F.col(key).alias("id"), (F.col(latitude) + 0.0).alias("lat"), lon.alias("lon"))
    points = points.checkpoint()
    places = points.groupBy("lat", "lon").agg(F.min("id").alias("first"), F.count("*").alias("n")).checkpoint()

    # Points that share a place are nearest to each other.
    shared = points.join(places.where("n > 1"), ["lat", "lon"])
    others = shared.where("id <> first").groupBy("lat", "lon").agg(F.min("id").alias("second"))
    shared = shared.join(others, ["lat", "lon"])
    at_zero = shared.select("id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest"), F.lit(0.0).alias("km"))
    found = [at_zero]

    waiting = places.where("n = 1")
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    for level in range(_first_width(places), len(WIDTHS)):
        width = WIDTHS[level]
        targets = places.select(*_cells(width), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("first").alias("to"))
        asked = waiting.select("lat", "lon", F.col("first").alias("id"), *_cells(width))
        for axis in ("x", "y", "z"):
            asked = asked.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        km = F.round(great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")), DIGITS)
        met = asked.join(targets, ["x", "y", "z"]).where("id <> to").select("id", F.struct(km.alias("km"), "to").alias("other"))
        best = met.groupBy("id").agg(F.min("other").alias("other"))
        if level < len(WIDTHS) - 1:
            # A straight line of one cell's width stays within the cells around; a millimetre covers rounding.
            best = best.where(2 * F.sin(F.col("other.km") / (2 * EARTH_KM)) < width - 2e-10)
        best = best.select("id", F.col("other.to").alias("nearest"), F.col("other.km").alias("km")).checkpoint()
        found.append(best)
        waiting = waiting.join(best.select(F.col("id").alias("first")), "first", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return points.select("id").join(whole, "id", "left").select(F.col("id").alias(key), "nearest", F.col("km").alias("distance_km"))
