"""Connected components for graphs of any diameter.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which halves long paths on each iteration. The small-star step is generalized:
edges are hashed into buckets of bounded size, and components are computed within each bucket.
A large component is never collected into a single task, and high-degree nodes span buckets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint_iteration,
    checkpoint_with_aggregate,
)
from stormstock.scale.tasks import ship_module_to_executors
from stormstock.session import SLICE_ROWS

ship_module_to_executors(__name__)


def with_component(df: DataFrame, node: Column, links: DataFrame) -> DataFrame:
    """Add a ``component`` column: the minimum node ID, by code point, in the node's component.

    ``links`` is an edge list with two string columns. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    roots = _build_star_forest(links).toDF("_node", "_root")
    return df.join(roots, node == col("_node"), "left").select(
        *df.columns, coalesce("_root", node).alias("component")
    )


def _build_star_forest(links: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the minimum node in its component."""
    links, edge_count = checkpoint_with_aggregate(
        links.toDF("one", "other")
        .filter(col("one") != col("other"))
        .select(
            greatest("one", "other").alias("child"),
            least("one", "other").alias("parent"),
        )
        .distinct(),
        count("*"),
    )
    num_buckets = max(1, math.ceil(edge_count / SLICE_ROWS.of(links.sparkSession)))
    # This pass leaves each node at most one parent per bucket, so its parents then fit in one bucket.
    links = checkpoint_iteration(_small_star(links, num_buckets, "child", "parent"))
    while num_buckets > 1 and not _is_star_forest(links):
        links = checkpoint_iteration(
            _small_star(_large_star(links), num_buckets, "child")
        )
    return links


def _small_star(links: DataFrame, num_buckets: int, *key_columns: str) -> DataFrame:
    """Run the small-star step: hash edges into buckets and convert each bucket to a star forest."""
    bucketed = links.withColumn(
        "bucket", pmod(xxhash64(*key_columns), lit(num_buckets))
    )
    return bucketed.groupBy("bucket").applyInArrow(
        _edges_to_stars, "child string, parent string"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its parent's minimum parent, if any."""
    grandparents = (
        links.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return links.join(broadcast_if_small(grandparents), "parent", "left").select(
        "child", coalesce("grandparent", "parent").alias("parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    return (
        links.unpivot([], ["child", "parent"], "role", "node")
        .groupBy("node")
        .agg(
            bool_or(col("role") == "child").alias("has_parent"),
            count("*").alias("links"),
        )
        .filter(col("has_parent") & (col("links") > 1))
        .isEmpty()
    )


def _edges_to_stars(links: pa.Table) -> pa.Table:
    """Return one edge from each non-root node to the minimum node reachable within ``links``."""
    nodes = (
        pa.chunked_array(links["child"].chunks + links["parent"].chunks).unique().sort()
    )
    child_idx, parent_idx = (
        pc.index_in(links[column], nodes).to_numpy() for column in ("child", "parent")
    )
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[child_idx], roots[parent_idx]):
        endpoint_roots = roots[child_idx], roots[parent_idx]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"child": nodes.take(non_root_idx), "parent": nodes.take(roots[non_root_idx])}
    )
