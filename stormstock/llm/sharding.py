"""Partition documents into size-balanced shards, each covering one region of the metadata space.

The shards are the leaves of a k-d tree. All nodes of a level are split in parallel, each at the
exact weighted median of its widest dimension, without sorting a whole node in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    floor,
    get,
    greatest,
    lit,
    log1p,
    nanvl,
    row_number,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from stormstock.llm.columns import unique_column_name, with_lookup
from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint_iteration,
    checkpoint_with_aggregate,
)

# A group may be split across shards if it exceeds this fraction of the target shard size.
_WHOLE_GROUP_SHARE = 0.01
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def assign_shards(
    docs: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    target_bytes: int,
    together: Column | str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` column, deriving the shard count from ``target_bytes`` per shard.

    A node is split until it holds one shard's worth of bytes. If it covers an odd number of shards,
    its bytes are divided proportionally. Numeric dimensions are log-scaled and others are hashed;
    each is normalised by its global range. Nulls sort first, and the first of equally wide
    dimensions is chosen. A hash breaks ties at the split point, so skewed values are split like
    any other.

    Rows with the same ``together`` key are co-located using their minimum coordinates. Such a
    group can be split only if it exceeds both 1% of the target size and the largest row. Shard
    sizes deviate from the mean by at most that threshold, or the size of one id's rows in a group.
    """
    if target_bytes < 1 or not dimensions:
        raise ValueError("Sharding needs a positive target and at least one dimension.")
    group_key = xxhash64(together)
    member_key = xxhash64("doc_id")
    doc_points = docs.select(
        group_key.alias("group"),
        member_key.alias("member"),
        array(*[_coordinate(docs, col_name) for col_name in dimensions]).alias("place"),
        greatest(size.cast("long"), lit(1)).alias("bytes"),
    )
    groups, stats = checkpoint_with_aggregate(
        doc_points.groupBy("group").agg(
            F.min("place").alias("place"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest_row"),
        ),
        struct(
            zeroifnull(F.sum("bytes")).alias("bytes"),
            zeroifnull(F.max("largest_row")).alias("largest_row"),
            array(*map(_extent, range(len(dimensions)))).alias("extents"),
        ),
    )
    is_large = col("bytes") > max(stats.largest_row, target_bytes * _WHOLE_GROUP_SHARE)
    large_groups = groups.filter(is_large).select("group", "place")
    large_group_rows = doc_points.drop("place").join(
        broadcast_if_small(large_groups), "group"
    )
    points = groups.filter(~is_large).select(
        "group", lit(0).alias("member"), "place", "bytes"
    )
    points = points.union(
        large_group_rows.groupBy("group", "member", "place").agg(F.sum("bytes"))
    )

    shard_count = max(1, math.ceil(stats.bytes / target_bytes))
    points = points.withColumns({"node": lit(0), "shards": lit(shard_count)})
    for _ in range((shard_count - 1).bit_length()):
        points = _split(points, stats.extents)

    member_col = unique_column_name(docs, "_unit")
    keyed_docs = with_lookup(
        docs,
        group_key,
        large_groups,
        lambda matched: {member_col: when(matched.isNull(), 0).otherwise(member_key)},
    )
    leaves = points.select(struct("group", "member"), "node")
    join_key = struct(group_key.alias("group"), col(member_col).alias("member"))
    return with_lookup(keyed_docs, join_key, leaves, lambda leaf: {"shard": leaf}).drop(
        member_col
    )


def number_slots(sharded_docs: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based row number within each shard, ordered by ``doc_id``.

    Null ids sort first, and duplicate ids get consecutive slots. All columns are shuffled, so drop
    text columns first.
    """
    run_col = unique_column_name(sharded_docs, "_run")
    partitioned, runs = _split_into_runs(
        sharded_docs, "shard", ["doc_id"], lit(1), run_col
    )
    index_in_run = (
        row_number().over(Window.partitionBy("shard", run_col).orderBy("doc_id")) - 1
    )
    join_key = struct("shard", run_col)
    offsets = runs.select(join_key, "before")
    return with_lookup(
        partitioned, join_key, offsets, lambda offset: {"slot": offset + index_in_run}
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, with rows in slot order."""
    sort_cols = ["shard", "doc_id"]
    sorted_docs = sharded_docs.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _coordinate(docs: DataFrame, col_name: str) -> Column:
    if isinstance(docs.schema[col_name].dataType, NumericType):
        value = nanvl(col(col_name).cast("double"), lit(None))
        return signum(value) * log1p(F.abs(value))
    return when(col(col_name).isNotNull(), xxhash64(col_name).cast("double"))


def _extent(axis: int) -> Column:
    return zeroifnull(F.max(col("place")[axis]) - F.min(col("place")[axis]))


def _split(points: DataFrame, global_extents: Sequence[float]) -> DataFrame:
    """Assign every point to a child node. A node's id is the first shard it covers."""
    widths = array(
        *[_extent(axis) / (extent or 1) for axis, extent in enumerate(global_extents)]
    )
    widest_axis = array_position(widths, array_max(widths)) - 1
    split_axes = points.groupBy("node").agg(widest_axis.cast("int").alias("axis"))
    sort_key = struct(get("place", "axis").alias("value"), "group", "member")
    ranked = points.join(broadcast_if_small(split_axes), "node").withColumn(
        "rank", sort_key
    )
    ranked, runs = _split_into_runs(ranked, "node", ["rank"], col("bytes"), "run")

    lower_shards = floor(col("shards") / 2).cast("int")
    split_offset = col("total") * (lower_shards / col("shards"))
    run_window = (
        Window.partitionBy("node", "run").orderBy("rank").rowsBetween(*_PRECEDING_ROWS)
    )
    offset = col("before")
    medians = (
        ranked.join(broadcast_if_small(runs), ["node", "run"])
        .filter(
            (split_offset > 0)
            & (offset <= split_offset)
            & (split_offset < offset + col("weight"))
        )
        .withColumn("before", offset + zeroifnull(F.sum("bytes").over(run_window)))
        .filter((offset <= split_offset) & (split_offset < offset + col("bytes")))
        .select(
            "node",
            col("rank").alias("median"),
            (offset + col("bytes") / 2 > split_offset).alias("median_is_upper"),
        )
    )
    is_median = col("rank") == col("median")
    is_upper = (col("rank") > col("median")) | (is_median & col("median_is_upper"))
    shard_offset = when(is_upper, lower_shards).otherwise(0)
    child_shards = when(~is_upper, lower_shards).otherwise(col("shards") - shard_offset)
    return (
        ranked.join(broadcast_if_small(medians), "node", "left")
        .withColumns({"node": col("node") + shard_offset, "shards": child_shards})
        .select(*points.columns)
    )


def _split_into_runs(
    df: DataFrame, key_col: str, sort_cols: Sequence[str], weight: Column, run_col: str
) -> tuple[DataFrame, DataFrame]:
    """Range-partition each key's rows into numbered runs, each contained in one partition.

    Returns the partitioned rows and per-run statistics: the run's ``weight``, the cumulative
    weight ``before`` it and the ``total`` for its key.
    """
    partitioned = df.repartitionByRange(key_col, *sort_cols).withColumn(
        run_col, spark_partition_id()
    )
    partitioned = checkpoint_iteration(partitioned)
    key_window = Window.partitionBy(key_col)
    preceding_weight = F.sum("weight").over(
        key_window.orderBy(run_col).rowsBetween(*_PRECEDING_ROWS)
    )
    runs = partitioned.groupBy(key_col, run_col).agg(F.sum(weight).alias("weight"))
    totals = {
        "before": zeroifnull(preceding_weight),
        "total": F.sum("weight").over(key_window),
    }
    return partitioned, runs.withColumns(totals)
