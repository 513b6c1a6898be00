"""Naive reference implementations of graph algorithms, written for clarity over speed."""

from __future__ import annotations

import itertools
from collections import defaultdict


def build_adjacency(edges) -> dict:
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    return neighbors


def distances(neighbors: dict, start, may_enter=lambda node: True) -> dict:
    hop_counts, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in filter(may_enter, neighbors.get(node, ())):
            if neighbor not in hop_counts:
                hop_counts[neighbor] = hop_counts[node] + 1
                queue.append(neighbor)
    return hop_counts


def find_connected_components(neighbors: dict, nodes, may_enter=lambda node: True):
    unvisited = set(nodes)
    while unvisited:
        component = set(distances(neighbors, unvisited.pop(), may_enter))
        unvisited -= component
        yield component


def solve_min_cost_flow(supply: dict, demand: dict, costs: dict) -> tuple[int, int]:
    """Return the maximum flow and its minimum cost, using negative cycle cancelling.

    Each unit that flows from the start node through a sender and a receiver and back earns a
    reward larger than any route's cost, so the minimum-cost circulation also maximizes flow.
    """
    total_supply = sum(supply.values())
    reward = sum(costs.values()) + 1
    arcs = {("start", ("from", src)): (units, 0) for src, units in supply.items()}
    arcs |= {(("to", dst), "start"): (units, -reward) for dst, units in demand.items()}
    arcs |= {
        (("from", src), ("to", dst)): (total_supply, cost)
        for (src, dst), cost in costs.items()
    }
    arcs |= {(head, tail): (0, -cost) for (tail, head), (_, cost) in arcs.items()}
    residual_capacity = {arc: units for arc, (units, _) in arcs.items()}
    while cycle := _find_negative_cycle(
        {arc: cost for arc, (_, cost) in arcs.items() if residual_capacity[arc]}
    ):
        units = min(residual_capacity[arc] for arc in cycle)
        for tail, head in cycle:
            residual_capacity[tail, head] -= units
            residual_capacity[head, tail] += units
    flows = {
        (src, dst): residual_capacity[("to", dst), ("from", src)] for src, dst in costs
    }
    return sum(flows.values()), sum(
        units * costs[route] for route, units in flows.items()
    )


def _find_negative_cycle(costs: dict) -> list:
    distance = dict.fromkeys(itertools.chain(*costs), 0)
    predecessor = {}
    relaxed_node = None
    for _ in distance:
        relaxed_node = None
        for (tail, head), cost in costs.items():
            if distance[tail] + cost < distance[head]:
                distance[head], predecessor[head], relaxed_node = (
                    distance[tail] + cost,
                    tail,
                    head,
                )
        if relaxed_node is None:
            break
    path = []
    while relaxed_node is not None and relaxed_node not in path:
        path.append(relaxed_node)
        relaxed_node = predecessor[relaxed_node]
    return (
        [(predecessor[node], node) for node in path[path.index(relaxed_node) :]]
        if path
        else []
    )
