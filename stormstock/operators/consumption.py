"""Consumption, demand and days-of-supply metrics derived from stock counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
)

from stormstock.functions import scoring
from stormstock.functions.times import MICROS_PER_DAY, hours_between, micros_between
from stormstock.operators import risk, stock, weather
from stormstock.scale.ordered import OrderedGroups, has_skewed_group, max_before
from stormstock.scale.percentiles import exact_percentiles, with_percentiles
from stormstock.scale.staging import checkpoint

_FACILITY_KEYS = ["facility_id"]
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _get_stock_levels(counts: DataFrame) -> tuple[DataFrame, bool]:
    """Return the stock levels from valid counts, and whether the counts are skewed by facility.

    Without skew, one repartition by facility serves both recount deduplication and a later window.
    """
    is_skewed = has_skewed_group(counts, _FACILITY_KEYS)
    valid_counts = stock.usable_counts(
        counts if is_skewed else counts.repartition(*_FACILITY_KEYS)
    )
    return valid_counts.drop("daily_demand_units"), is_skewed


def _get_ordered_stock_levels(counts: DataFrame) -> OrderedGroups:
    levels, is_skewed = _get_stock_levels(counts)
    return OrderedGroups.of(
        levels.drop("count_id"), _FACILITY_KEYS, ["counted_at"], is_skewed
    )


def compute_observed_consumption(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each facility's consumption rate between counts and its ratio to declared demand.

    Intervals where stock increases are restocks and are excluded, as their consumption is unknown.
    """
    intervals = (
        _get_ordered_stock_levels(counts)
        .with_aggregates(previous=max_before(struct("counted_at", "on_hand_units")))
        .rows.filter(col("previous").isNotNull())
    )
    decrease = col("previous.on_hand_units") - col("on_hand_units")
    duration = micros_between("previous.counted_at", "counted_at")
    totals = intervals.groupBy("facility_id").agg(
        count_if(decrease < 0).alias("restock_count"),
        F.sum(greatest(decrease, lit(0))).alias("consumed_units"),
        (F.sum(when(decrease >= 0, duration).otherwise(0)) / MICROS_PER_DAY).alias(
            "observed_days"
        ),
    )
    rate = try_divide("consumed_units", "observed_days")
    return stock.with_facility(totals, facilities).select(
        *totals.columns,
        rate.alias("units_per_day"),
        (rate / col("planned_units")).alias("demand_ratio"),
    )


def find_stockout_periods(counts: DataFrame) -> DataFrame:
    """Find each facility's periods of consecutive valid zero counts, with the restock time."""
    counted_at = col("counted_at")
    is_empty = col("on_hand_units") == 0
    # A stockout's zero counts and the restock that ends it share the same last_stocked_at.
    return (
        _get_ordered_stock_levels(counts)
        .with_aggregates(last_stocked_at=max_before(when(~is_empty, counted_at)))
        .rows.groupBy("facility_id", "last_stocked_at")
        .agg(
            F.min(counted_at).alias("empty_since"),
            F.max(when(~is_empty, counted_at)).alias("restocked_at"),
            count_if(is_empty).alias("empty_counts"),
        )
        .filter(col("empty_counts") > 0)
        .withColumn("hours_empty", hours_between("empty_since", "restocked_at"))
    )


def compute_count_freshness(
    counts: DataFrame, facilities: DataFrame, as_of: Column
) -> DataFrame:
    """Compute the age and freshness status of each facility's latest count known at ``as_of``.

    A count is ``outlived`` once its age exceeds the hours of supply it reported.
    """
    known_counts = counts.filter(greatest("counted_at", "received_at") <= as_of)
    age = col("age_hours")
    cover = col("cover_hours")
    status = (
        when(age.isNull(), "never_counted")
        .when(age > cover, "outlived")
        .otherwise("fresh")
    )
    return (
        facilities.select("facility_id")
        .join(stock.get_latest_valid_counts(known_counts), "facility_id", "left")
        .select(
            "facility_id",
            "counted_at",
            hours_between("counted_at", as_of).alias("age_hours"),
            scoring.hours_of_supply().alias("cover_hours"),
        )
        .withColumn("finding", status)
    )


def join_counts_with_weather(history: stock.History) -> DataFrame:
    """Join valid counts of known facilities to their county's severity rank at the preceding run.

    ``run_index`` is -1 for a count before the first run. ``demand_ratio`` is the counted demand
    divided by the declared demand.
    """
    valid_counts = stock.usable_counts(history.counts)
    enriched_counts = stock.with_facility(valid_counts, history.facilities).withColumns(
        {
            "run_index": history.runs.last_index_by("counted_at"),
            "demand_ratio": col("daily_demand_units") / col("planned_units"),
        }
    )
    ranks = weather.aggregate_county_ranks_by_run(history.alerts, history.runs)
    return risk.with_weather(enriched_counts, ranks, ["run_index"])


def aggregate_demand_by_severity(history: stock.History) -> DataFrame:
    """Compute the mean and exact median demand ratio per resource type and severity rank."""
    group_keys = ["resource_type", "severity_rank"]
    ratios = checkpoint(
        join_counts_with_weather(history)
        .filter(col("run_index") >= 0)
        .withColumnRenamed("highest_severity_rank", "severity_rank")
        .select(*group_keys, "facility_id", "demand_ratio")
    )
    totals = ratios.groupBy(*group_keys).agg(
        count("*").alias("observation_count"),
        count_distinct("facility_id").alias("facility_count"),
        avg("demand_ratio").alias("mean_ratio"),
    )
    medians = exact_percentiles(
        ratios, group_keys, col("demand_ratio"), {"median_ratio": 0.5}
    )
    return totals.join(medians, group_keys).drop("value_count")


def find_count_outliers(
    counts: DataFrame, mad_threshold: float = 8, min_counts: int = 5
) -> DataFrame:
    """Find outliers among each facility's valid counts using median absolute deviation (MAD)."""
    levels, is_skewed = _get_stock_levels(counts)

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return with_percentiles(
            df, _FACILITY_KEYS, value_col, "count_id", {output_col: 0.5}, is_skewed
        )

    deviations = (
        with_median(levels, "on_hand_units", "median_units")
        .filter(col("value_count") >= min_counts)
        .withColumn("distance", F.abs(col("on_hand_units") - col("median_units")))
        .drop("value_count")
    )
    mad = col("median_deviation")
    return (
        with_median(deviations, "distance", "median_deviation")
        .filter((mad > 0) & (col("distance") > mad_threshold * mad))
        .select(
            "count_id",
            "facility_id",
            "counted_at",
            "on_hand_units",
            "median_units",
            mad,
        )
    )


def estimate_supply_quantiles(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 days of supply per resource type and UTC count date.

    Each task builds a quantile sketch of bounded size, and the sketches are then merged.
    """
    quantiles = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}
    estimates = percentile_approx(
        scoring.exact_days_of_supply(), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        stock.with_facility(stock.usable_counts(counts), facilities)
        .groupBy("resource_type", to_date("counted_at").alias("count_date"))
        .agg(
            count("*").alias("observation_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
