"""Spatial join of alert geometries to county centroids.

The join is an equi-join on grid cells: each polygon is paired only with counties in the cells its
bounding box overlaps, and only centroids inside the box get the exact point-in-polygon test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from stormstock.functions import geometry
from stormstock.functions.json_values import is_missing
from stormstock.operators import alert_rules
from stormstock.scale.staging import with_pushdown_barrier

_COUNTIES_PER_CELL = 4


@dataclass(frozen=True)
class _GridAxis:
    """A grid axis of equal-width cells spanning the minimum to maximum county coordinate."""

    low: float
    high: float
    cells: int

    def cell_of(self, coordinate: Column) -> Column:
        """Return a coordinate's cell index, clamped so that no geometry extends beyond the grid."""
        width = (self.high - self.low) / self.cells or 1.0
        position = greatest((coordinate - self.low) / width, lit(0.0))
        return floor(least(position, lit(self.cells - 1.0)))

    def each_cell(self, min_col: str, max_col: str) -> Column:
        return explode(sequence(self.cell_of(col(min_col)), self.cell_of(col(max_col))))


def _build_grid(counties: DataFrame) -> tuple[_GridAxis, _GridAxis]:
    bounds = [
        agg_func(name)
        for name in ("longitude", "latitude")
        for agg_func in (F.min, F.max)
    ]
    count, west, east, south, north = (
        counties.agg(F.count("*"), *bounds).fillna(0.0).first()
    )
    cells_per_axis = math.isqrt(count // _COUNTIES_PER_CELL) + 1
    return _GridAxis(west, east, cells_per_axis), _GridAxis(
        south, north, cells_per_axis
    )


def _extract_polygons_with_bbox(snapshots: DataFrame) -> DataFrame:
    """Explode readable alerts with valid geometry into one row per polygon and its bounding box."""
    alert_columns = ["file_id", "feature_index", "alert_id", "same_codes"]
    files = snapshots.select("file_id", "file_name", "content")
    alert_geometry = col("feature.geometry")
    geometries = (
        alert_rules.parse_readable_features(files, feature_keys=["geometry"])
        .filter(~is_missing(alert_geometry))
        .select(
            *alert_columns, geometry.extract_polygons(alert_geometry).alias("polygons")
        )
    )
    exterior_ring = get("rings", 0)
    bbox = {
        "west": array_min(exterior_ring.x),
        "east": array_max(exterior_ring.x),
        "south": array_min(exterior_ring.y),
        "north": array_max(exterior_ring.y),
    }
    polygons = (
        with_pushdown_barrier(geometries, "polygons")
        .filter(geometry.are_well_formed(col("polygons")))
        .select(*alert_columns, explode("polygons").alias("rings"))
    )
    return with_pushdown_barrier(polygons.withColumns(bbox), *bbox)


def find_covered_counties(snapshots: DataFrame, counties: DataFrame) -> DataFrame:
    """Return one row per readable alert and county whose centroid lies in the alert's geometry.

    ``is_listed`` is false when the county is missing from the alert's ``same_codes``.
    """
    x_axis, y_axis = _build_grid(counties)
    x = col("longitude")
    y = col("latitude")
    fips = col("county_fips")
    centroids = counties.withColumns(
        {"column": x_axis.cell_of(x), "row": y_axis.cell_of(y)}
    )
    in_bbox = x.between(col("west"), col("east")) & y.between(
        col("south"), col("north")
    )
    code_variants = array(fips, concat(lit("0"), fips))
    is_listed = arrays_overlap("same_codes", code_variants).eqNullSafe(True)
    return (
        _extract_polygons_with_bbox(snapshots)
        .withColumn("column", x_axis.each_cell("west", "east"))
        .withColumn("row", y_axis.each_cell("south", "north"))
        .join(centroids, ["column", "row"])
        .filter(when(in_bbox, geometry.polygon_contains(col("rings"), x, y)))
        .select(
            "file_id", "feature_index", fips, "alert_id", is_listed.alias("is_listed")
        )
        .distinct()
    )
