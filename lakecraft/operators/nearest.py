"""The nearest of many targets on a sphere, without comparing all pairs.

Places are put into cells of a cubic grid around the sphere, by their
coordinates in space. There the poles and the 180th meridian are places like
any other. A place is compared with the targets in its own cell and the 26
around it: whatever lies nearer than a cell's width must be there. So a
target found within that width is the nearest one. Places without such a target
go on to a grid of wider cells, until a cell holds the whole sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.workspace import work_root

EARTH_KM = 6371.0
_WIDER = 4


def degrees(text: Column, most: int) -> Column:
    """The text as a number of degrees from -most to most, else null."""
    number = text.try_cast("double")
    return F.when(number.between(-most, most), number)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, radius: float = EARTH_KM) -> Column:
    """Great-circle distance between places given in degrees (haversine formula)."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along)))


def _cell(width: float, around: bool = False) -> Column:
    """The cell of a place, or with ``around`` a row for each cell that touches it, as text."""
    lat, lon = F.radians("_lat"), F.radians("_lon")
    axes = [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    if not around:
        return F.concat_ws(":", *axes)
    steps = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    return F.explode(F.transform(steps, lambda s: F.concat_ws(":", *[axis + s[i] for i, axis in enumerate(axes)])))


def nearest_target(places: DataFrame, key: str, lat: str, lon: str, is_target: Column, radius: float = EARTH_KM) -> DataFrame:
    """Per place: key, nearest_id and distance_km, for the nearest other place that is a target.

    ``key`` is unique. At equal distance the smallest key counts. Places without a latitude or longitude are no
    targets and have nulls, as all have where there is no other target. Places at one spot are searched for once.
    """
    work_root(places.sparkSession)
    # At a pole every longitude is the same place, and so are 180 and -180 degrees.
    at_pole, east = F.abs(F.col(lat)) == 90, F.col(lon)
    spot = places.select(
        F.col(key).alias("_id"), (F.col(lat) + 0.0).alias("_lat"), F.when(at_pole, 0.0).when(east == 180, -180.0).otherwise(east + 0.0).alias("_lon"), is_target.alias("_target")
    )
    known = spot.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull()).checkpoint()

    # With the two smallest targets at a spot, every place there has one other than itself.
    spotted = known.where("_target")
    targets = spotted.groupBy("_lat", "_lon").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    others = spotted.join(targets.where("_n > 1"), ["_lat", "_lon"]).where("_id <> _first")
    targets = targets.join(others.groupBy("_lat", "_lon").agg(F.min("_id").alias("_second")), ["_lat", "_lon"], "left").checkpoint()
    spots = known.select("_lat", "_lon").distinct().join(targets, ["_lat", "_lon"], "left")
    open_spots = spots.where(F.coalesce("_n", F.lit(0)) < 2).select("_lat", "_lon").checkpoint()

    # Cells that would hold one target each if these were spread evenly, made finer as they never are.
    width = min(2.0, math.sqrt(4 * math.pi / max(1, targets.count())) / _WIDER)
    here = targets.select(F.col("_lat").alias("_to_lat"), F.col("_lon").alias("_to_lon"), F.col("_first").alias("_to"), "_lat", "_lon")
    found = None
    while True:
        far = distance_km(F.col("_lat"), F.col("_lon"), F.col("_to_lat"), F.col("_to_lon"), radius)
        asked = open_spots.withColumn("_cell", _cell(width, True))
        met = asked.join(here.select("_to_lat", "_to_lon", "_to", _cell(width).alias("_cell")), "_cell")
        best = (
            met.where((F.col("_lat") != F.col("_to_lat")) | (F.col("_lon") != F.col("_to_lon")))
            .groupBy("_lat", "_lon").agg(F.min(F.struct(far.alias("km"), F.col("_to").alias("id"))).alias("_best"))
        )
        # The arc over a chord of one cell's width; a little less, as coordinates are rounded.
        sure = math.inf if width >= 2 else 2 * radius * math.asin(width / 2) * (1 - 1e-9)
        best = best.where(F.col("_best.km") <= sure).checkpoint()
        found = best if found is None else found.union(best)
        if width >= 2:
            break
        open_spots = open_spots.join(best, ["_lat", "_lon"], "left_anti").checkpoint()
        if open_spots.isEmpty():
            break
        width = min(2.0, width * _WIDER)

    around = spots.join(found, ["_lat", "_lon"], "left")
    other = F.when(F.col("_first") != F.col("_id"), F.col("_first")).otherwise(F.col("_second"))
    answered = known.join(around, ["_lat", "_lon"]).select(
        F.col("_id").alias(key),
        F.coalesce(other, F.col("_best.id")).alias("nearest_id"),
        F.when(other.isNotNull(), 0.0).otherwise(F.col("_best.km")).alias("distance_km"),
    )
    unknown = spot.where(F.col("_lat").isNull() | F.col("_lon").isNull())
    return answered.union(unknown.select(F.col("_id").alias(key), F.lit(None).cast(known.schema["_id"].dataType), F.lit(None).cast("double")))
