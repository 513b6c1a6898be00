"""Tests for the skew-handling utilities that spread a hot key across multiple tasks."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from stormstock.operators import risk
from stormstock.scale.components import with_component
from stormstock.scale.ordered import (
    OrderedGroups,
    has_skewed_group,
    in_skewed_group,
    max_before,
    min_before,
    over_group,
    sum_before,
)
from stormstock.scale.percentiles import exact_percentiles, with_percentiles
from stormstock.scale.staging import checkpoint_iteration, checkpoint_with_size
from stormstock.session import SLICE_ROWS
from tests.support import plain_graphs
from tests.support.frames import (
    assert_same_rows,
    create_df,
    hour,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tests.support.plain_rules import group_rows

ROW_SCHEMA = "key string, at timestamp, id bigint, value int"


def make_skewed_rows(num_rows: int) -> list[tuple]:
    """Generate rows where about half share one hot key and many have tied timestamps."""
    rng = Random(3)
    return [
        (
            rng.choice(["hot", f"cold {rng.randrange(num_rows // 10)}"]),
            hour(rng.randrange(50)),
            row_id,
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("slice_rows", [10, 300, 10**6])
def test_group_aggregates_match_window_functions_for_any_slice_size(spark, slice_rows):
    df = create_df(spark, ROW_SCHEMA, make_skewed_rows(3000))
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("at", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(preceding_window)),
            "max": F.max("value").over(preceding_window),
            "min": F.min("value").over(preceding_window),
            "total": F.sum("value").over(group_window),
        }
    ).withColumn("peak_sum", F.max("sum").over(preceding_window))
    with settings(spark, {SLICE_ROWS.key: str(slice_rows)}):
        groups = OrderedGroups.of(df, ["key"], ["at", "id"]).with_aggregates(
            sum=sum_before("value"),
            max=max_before("value"),
            min=min_before("value"),
            total=over_group(F.sum, "value"),
        )
        result_df = groups.with_aggregates(peak_sum=max_before("sum")).rows
        assert_same_rows(
            result_df.select(expected_df.columns), collect_tuples(expected_df)
        )


def test_only_skewed_group_is_split_into_balanced_slices(spark):
    with settings(spark, {SLICE_ROWS.key: "1000"}):
        groups = OrderedGroups.of(
            create_df(spark, ROW_SCHEMA, make_skewed_rows(40_000)),
            ["key"],
            ["at", "id"],
        )
    slice_sizes = Counter(
        collect_tuples(groups.sliced.filter(groups.is_cut).drop("at", "id", "value"))
    )
    assert {key for key, _ in slice_sizes} == {"hot"}
    assert len(slice_sizes) > 10 and max(slice_sizes.values()) < 2500


def test_skew_detection_flags_large_group_but_not_many_small_groups(spark):
    df = create_df(spark, ROW_SCHEMA, make_skewed_rows(40_000))
    with settings(spark, {SLICE_ROWS.key: "1000"}):
        assert has_skewed_group(df, ["key"])
        assert not has_skewed_group(df.filter(col("key") != "hot"), ["key"])


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_every_row_is_classified_as_skewed_or_non_skewed(spark, hot_key):
    df = create_df(spark, ROW_SCHEMA, make_skewed_rows(40_000)).replace(
        {"hot": hot_key}
    )
    with settings(spark, {SLICE_ROWS.key: "1000"}):
        is_skewed = in_skewed_group(df, ["key"])
        skewed_df = df.filter(is_skewed)
        non_skewed_df = df.filter(~is_skewed)
        assert non_skewed_df.filter(in_skewed_group(non_skewed_df, ["key"])).isEmpty()
    assert set(collect_tuples(skewed_df.select("key"))) == {(hot_key,)}
    assert skewed_df.count() + non_skewed_df.count() == 40_000


@pytest.mark.parametrize("slice_rows", [10, 10**6])
def test_percentiles_are_exact(spark, slice_rows):
    non_null_rows = [row for row in make_skewed_rows(2000) if row[3] is not None]
    fractions = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = [
        (
            key,
            len(rows),
            *np.quantile([row[3] for row in rows], [*fractions.values()]).tolist(),
        )
        for key, rows in group_rows(non_null_rows, itemgetter(0)).items()
    ]
    df = create_df(spark, ROW_SCHEMA, non_null_rows)
    with settings(spark, {SLICE_ROWS.key: str(slice_rows)}):
        assert_same_rows(
            exact_percentiles(df, ["key"], col("value"), fractions), expected
        )
        enriched_df = with_percentiles(df, ["key"], "value", "id", fractions)
        assert_same_rows(
            enriched_df.select("key", "value_count", *fractions).distinct(), expected
        )


def test_connected_components_of_long_chain_star_cycle_and_isolated_node(
    spark, tight_limits
):
    node_ids = [f"n{i}" for i in Random(5).sample(range(1500), 1500)] + [
        "é",
        "\U0001f32a",
    ]
    chain = node_ids[:1000]
    star = node_ids[1000:1498]
    cycle = node_ids[1499:]
    edges = [*zip(chain, chain[1:]), *[(max(star), spoke) for spoke in star]]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    nodes_df = create_df(spark, "node string", [(node_id,) for node_id in node_ids])
    result_df = with_component(
        nodes_df, col("node"), create_df(spark, "a string, b string", edges)
    )
    expected = plain_graphs.find_connected_components(
        plain_graphs.build_adjacency(edges), node_ids
    )
    assert_same_rows(
        result_df,
        [(node, min(component)) for component in expected for node in component],
    )


@pytest.mark.parametrize("spokes", [2, 17, 400])
def test_edges_of_max_id_node_form_one_component_regardless_of_partitioning(
    spark, tight_limits, spokes
):
    edges_df = create_df(
        spark, "a string, b string", [("z", f"n{spoke:03}") for spoke in range(spokes)]
    )
    components_df = with_component(edges_df, col("b"), edges_df).select("component")
    assert collect_tuples(components_df) == [("n000",)] * spokes


def test_size_estimate_does_not_grow_across_iterations(spark):
    df = spark.range(100)
    for _ in range(5):
        df = checkpoint_iteration(df.join(df, "id"))
    assert "sizeInBytes=800.0 B" in get_physical_plan(df, "cost")


def test_checkpoint_size_includes_string_bytes(spark):
    checkpoint = checkpoint_with_size(
        create_df(spark, "id bigint, note string", [(1, "é" * 500), (2, None)])
    )
    assert checkpoint.row_count == 2 and 1000 < checkpoint.byte_count < 1100
    assert checkpoint_with_size(checkpoint.rows.limit(0)).byte_count == 0


def create_skewed_facilities_df(spark):
    county_fips = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    facilities_df = spark.range(60_000, numPartitions=8).withColumn(
        "county_fips", county_fips
    )
    ranks_df = facilities_df.groupBy("county_fips").agg(
        F.max("id").alias("highest_severity_rank")
    )
    return risk.with_weather(facilities_df, ranks_df)


def test_small_summary_is_broadcast_to_avoid_shuffling_facilities(spark):
    plan = get_physical_plan(create_skewed_facilities_df(spark))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skew_join_splits_hot_county_above_broadcast_threshold(spark, tight_limits):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = create_skewed_facilities_df(spark)
        assert len(joined_df.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)
