"""Exact percentiles for groups of any size.

Percentile p is linearly interpolated at position p * (n - 1) of the n values in ascending order.
Spark's built-in ``percentile`` gives the same result, but holds all of a group's values in one
task's memory. This module uses a distributed running count to find the two neighbouring values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from stormstock.scale.ordered import OrderedGroups, over_group, sum_before


def _with_positions(groups: OrderedGroups, weight: Column) -> OrderedGroups:
    return groups.with_aggregates(
        position=sum_before(weight), value_count=over_group(F.sum, weight)
    )


def _interpolation_bounds(value_col: str, fraction: float) -> tuple[Column, Column]:
    """Return two columns whose per-group maxima are the lower and upper interpolation bounds."""
    target_position = (col("value_count") - 1) * fraction
    return tuple(
        when(
            col("position") <= round_func(target_position),
            col(value_col).cast("double"),
        )
        for round_func in (floor, ceil)
    )


def _interpolate(low: Column, high: Column, fraction: float) -> Column:
    return low + (high - low) * ((col("value_count") - 1) * fraction % 1)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``value_count`` and the named percentiles of non-null values.

    Duplicate values are pre-aggregated into counts before the shuffle.
    """
    frequencies = (
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("value")).count()
    )
    positioned = _with_positions(
        OrderedGroups.of(frequencies, keys, ["value"]), col("count")
    )
    return positioned.rows.groupBy(*keys, "value_count").agg(
        *[
            _interpolate(
                *map(F.max, _interpolation_bounds("value", fraction)), fraction
            ).alias(name)
            for name, fraction in fractions.items()
        ]
    )


def with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id_col: str,
    fractions: Mapping[str, float],
    skewed: bool = True,
) -> DataFrame:
    """Add the group's ``value_count`` and percentiles of a non-null column to each row."""
    groups = _with_positions(
        OrderedGroups.of(df, keys, [value_col, row_id_col], skewed), lit(1)
    )
    bounds = {
        f"{side}_{name}": over_group(F.max, column)
        for name, fraction in fractions.items()
        for side, column in zip(
            ("below", "above"), _interpolation_bounds(value_col, fraction)
        )
    }
    return groups.with_aggregates(**bounds).rows.select(
        *df.columns,
        "value_count",
        *[
            _interpolate(col(f"below_{name}"), col(f"above_{name}"), fraction).alias(
                name
            )
            for name, fraction in fractions.items()
        ],
    )
