"""Shortest distance, in county border crossings, from each critical facility to safe stock.

Facilities and alerts are first aggregated by county, so the search runs once per resource type
over the county adjacency graph, whose size is independent of both inputs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, pmod, sequence

from stormstock.functions import scoring
from stormstock.operators import weather
from stormstock.operators.geography import build_border_edges
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.scale.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

_ROUTES_SCHEMA = (
    "resource_type string, county_fips string, crossings int, source_fips string"
)
_RESOURCE_COUNTY_KEYS = ["resource_type", "county_fips"]


def compute_relief_distance(
    facilities: DataFrame, active_alerts: DataFrame, borders: DataFrame
) -> DataFrame:
    """Find each CRITICAL facility's nearest alert-free county with STABLE stock of its resource.

    A route can end in a county under extreme weather but cannot pass through one. If no route
    exists, ``crossings`` and ``source_fips`` are null.
    """
    rank = col("highest_severity_rank")
    status = scoring.supply_status(scoring.days_of_supply())
    alerted_counties = checkpoint(weather.aggregate_county_ranks(active_alerts))
    blocked_counties = alerted_counties.where(rank == scoring.EXTREME_RANK)
    edges = build_border_edges(borders).join(
        blocked_counties, "county_fips", "left_anti"
    )
    county_supply = (
        facilities.groupBy(*_RESOURCE_COUNTY_KEYS)
        .agg(
            bool_or(status == "STABLE").alias("is_stocked"),
            bool_or(status == "CRITICAL").alias("is_short"),
        )
        .join(alerted_counties, "county_fips", "left")
        .select(
            *_RESOURCE_COUNTY_KEYS,
            "is_short",
            (col("is_stocked") & rank.isNull()).alias("is_source"),
        )
    )
    return (
        facilities.where(status == "CRITICAL")
        .join(
            broadcast_if_small(_find_routes(county_supply, edges)),
            _RESOURCE_COUNTY_KEYS,
            "left",
        )
        .select(
            "facility_id", "county_fips", "resource_type", "crossings", "source_fips"
        )
    )


def _find_routes(places: DataFrame, roads: DataFrame) -> DataFrame:
    """Hash resource types into one bucket per core and search each with a copy of the edges."""
    num_buckets = places.sparkSession.sparkContext.defaultParallelism
    bucketed = places.withColumn(
        "hand", pmod(F.hash("resource_type"), lit(num_buckets))
    )
    replicated_edges = roads.withColumn(
        "hand", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        bucketed.groupBy("hand")
        .cogroup(replicated_edges.groupBy("hand"))
        .applyInPandas(_search_per_resource, _ROUTES_SCHEMA)
    )


def _search_per_resource(places: pd.DataFrame, roads: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for county, neighbor in zip(roads.county_fips, roads.neighbor_fips):
        adjacency[county].append(neighbor)
    return pd.DataFrame(
        (resource, *route)
        for resource, counties in places.groupby("resource_type")
        for route in _multi_source_bfs(counties, adjacency)
    )


def _multi_source_bfs(
    counties: pd.DataFrame, adjacency: dict[str, list[str]]
) -> Iterator[tuple[str, int, str]]:
    """Yield ``(county, distance, nearest source)`` for each reachable county with a shortage."""
    frontier = {county: county for county in counties.county_fips[counties.is_source]}
    remaining_targets = set(counties.county_fips[counties.is_short])
    visited, distance = set(), 0
    while frontier and remaining_targets:
        reached = remaining_targets.intersection(frontier)
        yield from ((county, distance, frontier[county]) for county in reached)
        remaining_targets -= reached
        visited.update(frontier)
        next_frontier = {}
        for county, source in frontier.items():
            for neighbor in adjacency[county]:
                if neighbor not in visited:
                    next_frontier[neighbor] = min(
                        source, next_frontier.get(neighbor, source)
                    )
        frontier, distance = next_frontier, distance + 1
