"""Scopes: which enriched segments a report, list or scenario looks at.

A scope is one network (or every network of the catalogue), a set of 3-year
grades, an exact material, a latest install year and an optional WGS84 box.
Grades are never recomputed inside a scope.  Scopes of many planning
requests are evaluated in one join (``request_scopes``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewise.functions import geo
from pipewise.session import small_side

KEY = ["network_id", "segment_id"]
DEFAULT_MAX_YEAR = 2100


@dataclass(frozen=True)
class Scope:
    """Filters of a read query.  ``network=None`` means every catalogue network."""

    network: str | None = None
    grades: tuple = ()
    material: str | None = None
    max_install_year: int | None = DEFAULT_MAX_YEAR
    bbox: tuple | None = None
    ignore_grades: bool = False

    def kept_grades(self) -> tuple:
        return tuple(sorted({int(g) for g in self.grades if g is not None and 1 <= int(g) <= 5}))

    def without_grades(self) -> "Scope":
        return Scope(self.network, self.grades, self.material, self.max_install_year, self.bbox, True)


def check_bbox(bbox) -> tuple:
    """A box must be four numbers [lon, lat, lon, lat]."""
    if bbox is None or len(bbox) != 4 or any(v is None for v in bbox):
        raise ValueError("bbox must be four numbers: lon_min, lat_min, lon_max, lat_max")
    try:
        return tuple(float(v) for v in bbox)
    except (TypeError, ValueError):
        raise ValueError("bbox must be four numbers: lon_min, lat_min, lon_max, lat_max") from None


def local_box(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column,
              center_lat: Column, center_lon: Column) -> list[Column]:
    """Order the corners, then convert them to the network's local grid."""
    lon_lo, lon_hi = F.least(lon_a, lon_b), F.greatest(lon_a, lon_b)
    lat_lo, lat_hi = F.least(lat_a, lat_b), F.greatest(lat_a, lat_b)
    return [
        geo.x_of(lon_lo, center_lat, center_lon).alias("x_min"),
        geo.y_of(lat_lo, center_lat).alias("y_min"),
        geo.x_of(lon_hi, center_lat, center_lon).alias("x_max"),
        geo.y_of(lat_hi, center_lat).alias("y_max"),
    ]


def in_box(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
    """Either endpoint inside the box, bounds included; null coordinates never inside."""
    def inside(x: str, y: str) -> Column:
        return F.coalesce(F.col(x).between(x_min, x_max) & F.col(y).between(y_min, y_max), F.lit(False))
    return inside("x1", "y1") | inside("x2", "y2")


def scope_networks(networks: DataFrame, scope: Scope) -> DataFrame:
    """The requested networks of a scope; an unknown network is an error."""
    if scope.network is None:
        return networks.select("network_id")
    found = networks.filter(F.col("network_id") == scope.network).select("network_id")
    if found.limit(1).count() == 0:
        raise ValueError(f"unknown network: {scope.network!r}")
    return found


def scope_filter(enriched: DataFrame, networks: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Enriched rows of the scope's network(s) that pass every filter of ``scope``."""
    wanted = scope_networks(networks, scope)
    rows = enriched.join(F.broadcast(wanted), "network_id", "left_semi")
    grades = scope.kept_grades()
    if grades and not scope.ignore_grades and "grade_h3" in enriched.columns:
        rows = rows.filter(F.col("grade_h3").isin(list(grades)))
    if scope.material:
        rows = rows.filter(F.col("material") == F.lit(scope.material))
    max_year = DEFAULT_MAX_YEAR if scope.max_install_year is None else scope.max_install_year
    rows = rows.filter(F.col("install_year") <= F.lit(int(max_year)))
    if scope.bbox is not None:
        lon_a, lat_a, lon_b, lat_b = check_bbox(scope.bbox)
        centres = networks.select(
            "network_id",
            *local_box(F.lit(lon_a), F.lit(lat_a), F.lit(lon_b), F.lit(lat_b),
                       F.col("center_lat"), F.col("center_lon")),
        )
        rows = rows.join(F.broadcast(centres), "network_id").filter(
            in_box(F.col("x_min"), F.col("y_min"), F.col("x_max"), F.col("y_max"))
        ).drop("x_min", "y_min", "x_max", "y_max")
    return rows


def request_scopes(enriched: DataFrame, requests: DataFrame, networks: DataFrame,
                   ignore_grades: bool = False) -> DataFrame:
    """Scoped enriched rows of many requests at once, tagged with ``request_id``.

    ``requests`` holds validated requests (network_id, grades, material,
    max_install_year, bbox) and may have columns of its own, which are kept.  Requests are broadcast
    where they are few, so segments stay where they are read.
    """
    req = requests.join(F.broadcast(networks.select("network_id", "center_lat", "center_lon")), "network_id")
    kept = F.filter(F.coalesce(F.col("grades"), F.array()), lambda g: (g >= 1) & (g <= 5))
    box = F.col("bbox")
    req = req.select(
        *[c for c in requests.columns if c not in ("grades", "material", "max_install_year", "bbox")],
        kept.alias("__grades"),
        F.col("material").alias("__material"),
        F.coalesce(F.col("max_install_year"), F.lit(DEFAULT_MAX_YEAR)).alias("__max_year"),
        F.col("bbox").isNotNull().alias("__has_box"),
        *[
            F.when(box.isNotNull(), c).alias(name)
            for c, name in zip(
                local_box(box[0], box[1], box[2], box[3], F.col("center_lat"), F.col("center_lon")),
                ["x_min", "y_min", "x_max", "y_max"],
            )
        ],
    )
    joined = enriched.join(small_side(req), "network_id")
    grade_ok = (F.size("__grades") == 0) | F.coalesce(F.array_contains("__grades", F.col("grade_h3")), F.lit(False))
    if ignore_grades or "grade_h3" not in enriched.columns:
        grade_ok = F.lit(True)
    cond = (
        grade_ok
        & (F.col("__material").isNull() | (F.col("__material") == "") | (F.col("material") == F.col("__material")))
        & F.coalesce(F.col("install_year") <= F.col("__max_year"), F.lit(False))
        & (~F.col("__has_box") | in_box(F.col("x_min"), F.col("y_min"), F.col("x_max"), F.col("y_max")))
    )
    return joined.filter(cond).drop("__grades", "__material", "__max_year", "__has_box",
                                    "x_min", "y_min", "x_max", "y_max")
