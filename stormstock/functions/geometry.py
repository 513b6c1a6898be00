"""Planar geometry for GeoJSON polygons, in degrees. A ring is an array of ``struct<x, y>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    exists,
    forall,
    get,
    lit,
    struct,
    transform,
    try_divide,
    try_element_at,
    try_variant_get,
    when,
)

from stormstock.functions.json_values import number_value, string_value

_RINGS = "array<array<array<variant>>>"


def extract_polygons(geometry: Column) -> Column:
    """Extract the polygons of a Polygon or MultiPolygon variant, each as an array of rings.

    Returns null for other geometry types. Malformed arrays and coordinates become null.
    """

    def parse_point(coords: Column) -> Column:
        x = number_value(get(coords, 0))
        y = number_value(get(coords, 1))
        return when(array_size(coords) == 2, struct(x.alias("x"), y.alias("y")))

    geom_type = string_value(try_variant_get(geometry, "$.type", "variant"))
    polygons = when(
        geom_type == "Polygon",
        array(try_variant_get(geometry, "$.coordinates", _RINGS)),
    ).when(
        geom_type == "MultiPolygon",
        try_variant_get(geometry, "$.coordinates", f"array<{_RINGS}>"),
    )
    return transform(
        polygons, lambda rings: transform(rings, lambda r: transform(r, parse_point))
    )


def are_well_formed(polygons: Column) -> Column:
    """Return true only if every ring is closed and has at least four points."""

    def is_valid_ring(ring: Column) -> Column:
        return (
            (array_size(ring) >= 4)
            & forall(ring, lambda point: point.x.isNotNull() & point.y.isNotNull())
            & (get(ring, 0) == try_element_at(ring, lit(-1)))
        )

    return forall(polygons, lambda rings: forall(rings, is_valid_ring))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Check whether the ring contains the point, using eastward ray casting (even-odd rule)."""

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = get(ring, index + 1)
        crossing_x = start.x + try_divide(
            (y - start.y) * (end.x - start.x), end.y - start.y
        )
        return ((start.y > y) != (end.y > y)) & (x < crossing_x)

    return array_size(F.filter(ring, ray_crosses_edge)) % 2 == 1


def polygon_contains(rings: Column, x: Column, y: Column) -> Column:
    """Check whether the point is inside the exterior (first) ring and outside all holes."""
    holes = F.slice(rings, 2, array_size(rings))
    is_in_hole = exists(holes, lambda hole: ring_contains(hole, x, y))
    return ring_contains(get(rings, 0), x, y) & ~is_in_hole
