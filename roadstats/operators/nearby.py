"""Pairs of places within a short distance of each other, joined by grid cells.

The globe is cut into bands of latitude as high as the radius, and each band
into cells about as wide, so cells grow in degrees towards the poles and close
the circle at 180 degrees.  A place lies in one cell and looks for others in
the cells that its radius can reach; the exact distance decides.  The join is
on equal cells, so Spark splits a crowded cell like any skewed key.  It is a
merge join: a place becomes about ten rows here, which Spark's size estimates
leave out, so it would collect and broadcast far more than it expects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Keeps rounding of the band and cell limits from hiding a pair at exactly the radius.
SLACK = 1.000001


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres (haversine)."""
    half = lambda x: F.sin(F.radians(x) / 2) * F.sin(F.radians(x) / 2)
    chord = half(lat_b - lat_a) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_b - lon_a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cells_in(band: Column, height: float) -> Column:
    """Number of cells that go round the globe in a band of latitude."""
    middle = F.radians((band + 0.5) * height - 90)
    return F.greatest(F.lit(1), F.floor(F.lit(360 / height) * F.cos(middle))).cast("long")


def _cell(lon: Column, cells: Column) -> Column:
    """Cell that a longitude falls in; not yet closed to a circle."""
    return F.floor((lon + 180) / 360 * cells)


def places_within(places: DataFrame, others: DataFrame, radius_m: float, lat: str = "lat", lon: str = "lon", prefix: str = "near_") -> DataFrame:
    """Every row of ``places`` with every row of ``others`` at most ``radius_m`` away.

    Columns of ``others`` get ``prefix``.  Latitudes must lie within 90 and
    longitudes within 180 degrees.  A place that is on both sides meets itself.
    """
    angle = radius_m / EARTH_RADIUS_M * SLACK
    height = math.degrees(angle)
    cosine = F.cos(F.radians(lat))
    #: The farthest in longitude that the radius reaches; all the way round where it touches a pole.
    reach = F.when(F.abs(lat) + height >= 90, 360.0).otherwise(F.degrees(F.asin(F.least(F.lit(math.sin(angle)) / cosine, F.lit(1.0)))) * SLACK)
    own = F.floor((F.col(lat) + 90) / height)
    band = F.explode(F.sequence(own - 1, own + 1)).alias("_band")
    looking = places.select("*", reach.alias("_reach"), band).withColumn("_cells", _cells_in(F.col("_band"), height))
    first, last = _cell(F.col(lon) - F.col("_reach"), F.col("_cells")), _cell(F.col(lon) + F.col("_reach"), F.col("_cells"))
    reached = F.sequence(first, F.least(last, first + F.col("_cells") - 1))
    looking = looking.select("*", F.explode(reached).alias("_cell")).withColumn("_cell", F.pmod("_cell", "_cells")).drop("_reach", "_cells")

    lying = others.select(*[F.col(c).alias(prefix + c) for c in others.columns]).withColumn("_band", F.floor((F.col(prefix + lat) + 90) / height))
    cells = _cells_in(F.col("_band"), height)
    lying = lying.withColumn("_cell", F.pmod(_cell(F.col(prefix + lon), cells), cells))
    close = distance_m(F.col(lat), F.col(lon), F.col(prefix + lat), F.col(prefix + lon)) <= radius_m
    return looking.join(lying.hint("merge"), ["_band", "_cell"]).where(close).drop("_band", "_cell")
