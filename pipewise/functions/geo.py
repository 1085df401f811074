"""Local metric grid <-> WGS84 around each network's centre (equirectangular)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_DEGREE = 111320.0


def lat_of(y: Column, center_lat: Column) -> Column:
    return center_lat + y / F.lit(METRES_PER_DEGREE)


def lon_of(x: Column, center_lat: Column, center_lon: Column) -> Column:
    return center_lon + x / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(center_lat)))


def x_of(lon: Column, center_lat: Column, center_lon: Column) -> Column:
    return (lon - center_lon) * F.lit(METRES_PER_DEGREE) * F.cos(F.radians(center_lat))


def y_of(lat: Column, center_lat: Column) -> Column:
    return (lat - center_lat) * F.lit(METRES_PER_DEGREE)


def round6(c: Column) -> Column:
    return F.round(c, 6)
