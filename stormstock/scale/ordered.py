"""Skew-tolerant running and whole-group aggregates.

A window function sorts each group in a single task. This module samples the data to find groups
too large for that and splits them into slices of consecutive rows. The window runs per slice, and
a small table of per-slice aggregates supplies the contribution of the group's other slices. If no
group is skewed, this reduces to a plain window function.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from stormstock.functions.arrays import count_at_most
from stormstock.scale.staging import broadcast_if_small, checkpoint_with_aggregate
from stormstock.session import SLICE_ROWS

_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 16
_GROUP = "_group"
_SLICE = "_slice"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class GroupAggregate:
    """An aggregate over either the preceding rows of a group or the whole group."""

    fold: Callable[[Column | str], Column]
    value: Column | str
    # Merges the carry-over from other slices with the result from the row's own slice.
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.fold(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: Column | str) -> GroupAggregate:
    """Build a running sum over the group's preceding rows, which is 0 for the first row."""
    return GroupAggregate(
        F.sum, value, lambda carry, local: zeroifnull(carry) + zeroifnull(local)
    )


def max_before(value: Column | str) -> GroupAggregate:
    """Build a running maximum over the group's preceding rows.

    For a struct that starts with the ordering columns, this is the previous non-null value.
    """
    return GroupAggregate(F.max, value, greatest)


def min_before(value: Column | str) -> GroupAggregate:
    """Build a running minimum over the group's preceding rows."""
    return GroupAggregate(F.min, value, least)


def over_group(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> GroupAggregate:
    """Build a whole-group ``F.sum``, ``F.min`` or ``F.max`` that is repeated on every row."""
    return GroupAggregate(agg_func, value, coalesce, whole_group=True)


def _find_skewed_keys(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys estimated to exceed the slice size, with their sampled ``count``."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / SLICE_ROWS.of(source_df.sparkSession))
    key_counts = source_df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return key_counts.filter(col("count") >= _SAMPLES_PER_SLICE)


def has_skewed_group(source_df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any group exceeds the slice size, reading only the key columns.

    An estimate is sufficient because it only selects between two equivalent plans.
    """
    return not _find_skewed_keys(source_df, keys).isEmpty()


def in_skewed_group(source_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null predicate for rows whose group is estimated to exceed the slice size.

    Matching rows can use a skew-tolerant plan, while other groups are shuffled whole. Both plans
    must give the same result, since this is an estimate and covers a bounded number of groups.
    If no group matches, Spark prunes the skew branch.
    """
    group_hash = xxhash64(*keys)
    largest = (
        _find_skewed_keys(source_df, keys)
        .orderBy(desc("count"))
        .select(group_hash)
        .take(_MAX_SLICES)
    )
    return group_hash.isin([row[0] for row in largest])


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted ascending by ``order``, unique per group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    # Whether a row's group is split into slices; None if no group is split.
    is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skewed: bool = True,
    ) -> OrderedGroups:
        """Checkpoint ``df`` and split its large groups into slices, unless ``skewed`` is False.

        Use ``has_skewed_group`` on the stored source table to check for skew cheaply.
        """
        if not skewed:
            return cls(df, keys, order)
        staged, row_count = checkpoint_with_aggregate(df, count("*"))
        slice_rows = max(SLICE_ROWS.of(df.sparkSession), row_count // _MAX_SLICES)
        group_hash = xxhash64(*keys).alias(_GROUP)
        sort_keys = staged.select(group_hash, *order)
        bounds = (
            _sample_slice_boundaries(sort_keys, slice_rows)
            if row_count > slice_rows
            else []
        )
        if not bounds:
            return cls(staged, keys, order)

        sort_key_type = sort_keys.schema.simpleString()
        sorted_bounds = sort_array(
            from_json(lit(json.dumps(bounds)), f"array<{sort_key_type}>")
        )
        is_split = group_hash.isin(sorted({bound[_GROUP] for bound in bounds}))
        sort_key = when(is_split, struct(group_hash, *order).cast(sort_key_type))
        slice_id = when(
            col(_SLICE).isNotNull(),
            count_at_most(sorted_bounds, len(bounds), col(_SLICE)),
        )
        sliced = staged.withColumn(_SLICE, sort_key).withColumn(_SLICE, slice_id)
        return cls(sliced, keys, order, is_split)

    @property
    def rows(self) -> DataFrame:
        """The rows, including all aggregate columns added so far."""
        return self.sliced.drop(_SLICE)

    def with_aggregates(self, **aggregates: GroupAggregate) -> OrderedGroups:
        """Add one column per aggregate. Chained calls can reference these columns."""
        if self.is_cut is None:
            partition_cols, df, carry = (
                self.keys,
                self.sliced,
                dict.fromkeys(aggregates, lit(None)),
            )
        else:
            partition_cols = [*self.keys, _SLICE]
            df = self.sliced.join(
                broadcast_if_small(self._carried(aggregates)), partition_cols, "left"
            )
            carry = {name: col(name) for name in aggregates}
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        columns = {
            name: agg.combine(carry[name], agg.over(window, agg.value))
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(columns))

    def _carried(self, aggregates: dict[str, GroupAggregate]) -> DataFrame:
        """Compute each slice's carry-over: the aggregates over its group's preceding or all slices."""
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return (
            self.sliced.filter(self.is_cut)
            .groupBy(*self.keys, _SLICE)
            .agg(*[agg.fold(agg.value).alias(name) for name, agg in aggregates.items()])
            .withColumns(
                {name: agg.over(slice_window, name) for name, agg in aggregates.items()}
            )
        )


def _sample_slice_boundaries(sort_keys: DataFrame, slice_rows: int) -> list[dict]:
    """Sample boundaries that split oversized groups into slices of about ``slice_rows`` rows.

    There is about one boundary per slice, and the slice count is bounded. The boundaries affect
    only load balancing, never the aggregate results.
    """
    stride = math.ceil(slice_rows / _SAMPLES_PER_SLICE)
    window = Window.partitionBy(_GROUP).orderBy(*sort_keys.columns)
    bounds = (
        sort_keys.filter(xxhash64(*sort_keys.columns) % stride == 0)
        .withColumn("_sample", row_number().over(window))
        .filter(col("_sample") % _SAMPLES_PER_SLICE == 0)
        .select(to_json(struct(*sort_keys.columns), _MICROSECOND_TIMESTAMP_OPTIONS))
    )
    return [json.loads(row[0]) for row in bounds.take(2 * _MAX_SLICES)]
