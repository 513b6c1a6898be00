"""Plan minimum-cost transfers that cover each area's shortages from its own surplus.

Spark handles the large-scale step: aggregating facilities to one need and one offer per county
and resource. Each (area, resource) group is then a min-cost flow problem over that area's
counties, and the groups are solved in parallel.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    least,
    sort_array,
    zeroifnull,
)

from stormstock.operators.geography import build_intra_area_edges, with_listed_area
from stormstock.operators.transfers import POOL_KEYS, with_need_and_offer
from stormstock.scale.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

COUNTY_TRANSFERS_SCHEMA = (
    "area string, resource_type string, from_fips string, to_fips string, units bigint, "
    "crossings int"
)

Neighbors = Mapping[str, Sequence[str]]


class _AugmentingPath(NamedTuple):
    """A residual-graph path that adds flow on ``crossed`` edges and cancels it on ``undone``."""

    source: str
    target: str
    crossed: list[tuple[str, str]]
    undone: list[tuple[str, str]]


def compute_county_balances(scores: DataFrame, counties: DataFrame) -> DataFrame:
    """Sum needed and offered units by resource for each county in ``counties``."""
    totals = (
        with_need_and_offer(scores)
        .groupBy("county_fips", "resource_type")
        .agg(F.sum("need").alias("need"), F.sum("offer").alias("offer"))
    )
    return with_listed_area(totals, counties)


def plan_min_cost_transfers(
    balances: DataFrame, counties: DataFrame, borders: DataFrame
) -> DataFrame:
    """Plan county-to-county transfers that maximize units moved, then minimize border crossings."""
    pools = (
        balances.groupBy(*POOL_KEYS)
        .agg(least(F.max("need"), F.max("offer")).alias("movable"))
        .where(col("movable") > 0)
        .select(*POOL_KEYS)
    )
    adjacency_lists = (
        build_intra_area_edges(borders, counties)
        .groupBy("county_fips")
        .agg(sort_array(collect_list("neighbor_fips")).alias("neighbors"))
    )
    area_graphs = counties.join(adjacency_lists, "county_fips", "left").select(
        "area", "county_fips", coalesce("neighbors", array()).alias("neighbors")
    )
    return (
        pools.join(area_graphs, "area")
        .join(balances, [*POOL_KEYS, "county_fips"], "left")
        .fillna(0, ["need", "offer"])
        # The data is small but compute-heavy, so don't let its size determine the partition count.
        .repartition(balances.sparkSession.sparkContext.defaultParallelism, *POOL_KEYS)
        .groupBy(*POOL_KEYS)
        .applyInPandas(_plan_pool, COUNTY_TRANSFERS_SCHEMA)
    )


def summarize_transfer_plan(balances: DataFrame, transfers: DataFrame) -> DataFrame:
    """Sum needed, offered and moved units and cost for each area and resource with a shortage."""
    transfer_costs = transfers.select(
        *POOL_KEYS, "units", (col("units") * col("crossings")).alias("cost")
    )
    sum_columns = {
        "needed_units": "need",
        "offered_units": "offer",
        "moved_units": "units",
        "unit_crossings": "cost",
    }
    return (
        balances.unionByName(transfer_costs, allowMissingColumns=True)
        .groupBy(*POOL_KEYS)
        .agg(
            *[
                zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_columns.items()
            ]
        )
        .where(col("needed_units") > 0)
    )


def _plan_pool(pool: tuple, counties: pd.DataFrame) -> pd.DataFrame:
    """Plan one pool: meet demand within each county at zero cost, then solve the remaining flow."""
    neighbors, surplus, transfers = {}, {}, []
    for row in counties.sort_values("county_fips").itertuples():
        neighbors[row.county_fips] = list(row.neighbors)
        surplus[row.county_fips] = row.offer - row.need
        if local_units := min(row.offer, row.need):
            transfers.append((row.county_fips, row.county_fips, local_units, 0))
    transfers.extend(
        _decompose_flow(neighbors, _solve_min_cost_flow(neighbors, surplus))
    )
    return pd.DataFrame([(*pool, *transfer) for transfer in transfers])


def _solve_min_cost_flow(neighbors: Neighbors, surplus: dict[str, int]) -> Counter:
    """Compute flow per directed edge by successive shortest paths. Canceling flow costs -1."""
    flow = Counter()
    while paths := _find_augmenting_paths(neighbors, surplus, flow):
        for source, target, forward_edges, canceled_edges in paths:
            units = min(
                surplus[source],
                -surplus[target],
                *[flow[edge] for edge in canceled_edges],
            )
            surplus[source] -= units
            surplus[target] += units
            flow.update(dict.fromkeys(forward_edges, units))
            flow.subtract(dict.fromkeys(canceled_edges, units))
    return flow


def _find_augmenting_paths(
    neighbors: Neighbors, surplus: dict[str, int], flow: Counter
) -> list[_AugmentingPath]:
    """Find a shortest path from a surplus county to each deficit county tied for lowest cost."""
    costs = {county: 0 for county, units in surplus.items() if units > 0}
    predecessors, queue = {}, deque(costs)
    while queue:
        node = queue.popleft()
        for neighbor in neighbors[node]:
            new_cost = costs[node] + (-1 if flow.get((neighbor, node)) else 1)
            if new_cost < costs.get(neighbor, math.inf):
                costs[neighbor], predecessors[neighbor] = new_cost, node
                queue.append(neighbor)

    def reconstruct_path(target: str) -> _AugmentingPath:
        current = target
        forward_edges = []
        canceled_edges = []
        while current in predecessors:
            previous = predecessors[current]
            if flow[current, previous]:
                canceled_edges.append((current, previous))
            else:
                forward_edges.append((previous, current))
            current = previous
        return _AugmentingPath(current, target, forward_edges, canceled_edges)

    deficit_costs = {
        county: cost for county, cost in costs.items() if surplus[county] < 0
    }
    min_cost = min(deficit_costs.values(), default=0)
    return [
        reconstruct_path(county)
        for county, cost in deficit_costs.items()
        if cost == min_cost
    ]


def _decompose_flow(
    neighbors: Neighbors, flow: Counter
) -> Iterator[tuple[str, str, int, int]]:
    """Decompose edge flows into ``(source, target, units, crossings)`` transfers."""
    net_outflow, delivered = Counter(), Counter()
    for (node, neighbor), units in flow.items():
        net_outflow[node] += units
        net_outflow[neighbor] -= units
    for source in neighbors:
        while net_outflow[source] > 0:
            path, node = [], source
            while net_outflow[node] >= 0:
                path.append(
                    next(
                        (node, neighbor)
                        for neighbor in neighbors[node]
                        if flow[node, neighbor]
                    )
                )
                node = path[-1][1]
            units = min(
                net_outflow[source], -net_outflow[node], *[flow[edge] for edge in path]
            )
            flow.subtract(dict.fromkeys(path, units))
            net_outflow.subtract({source: units, node: -units})
            delivered[source, node, len(path)] += units
    for (source, target, path_length), units in delivered.items():
        yield source, target, units, path_length
