"""County-to-area lookups and county adjacency edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

UNLISTED_AREA = "unlisted"


def with_listed_area(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add each row's area, dropping rows whose county is not in ``counties``."""
    return df.join(counties.select("county_fips", "area"), "county_fips")


def with_area(df: DataFrame, counties: DataFrame) -> DataFrame:
    """Add each row's area, defaulting to ``UNLISTED_AREA`` for unmatched counties."""
    areas = counties.select("county_fips", "area")
    return df.join(areas, "county_fips", "left").fillna({"area": UNLISTED_AREA})


def build_border_edges(borders: DataFrame) -> DataFrame:
    """Return distinct edges between adjacent counties in both directions, excluding self-loops."""
    county = col("county_fips")
    neighbor = col("neighbor_fips")
    edges = borders.select(county, neighbor).union(borders.select(neighbor, county))
    return edges.filter(county != neighbor).distinct()


def build_intra_area_edges(borders: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the border edges between counties in the same area, with that ``area``."""
    neighbor_areas = counties.select(col("county_fips").alias("neighbor_fips"), "area")
    edges = with_listed_area(build_border_edges(borders), counties)
    return edges.join(neighbor_areas, ["neighbor_fips", "area"], "left_semi")
