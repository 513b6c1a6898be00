"""Stock count validation, deduplication and updates to facility quantities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from stormstock.operators.runs import RunCalendar

QUANTITY_COLUMNS = ["on_hand_units", "daily_demand_units"]
# Counts are ordered by timestamp. Ties go to the higher id, which indicates a recount.
RECENCY_COLUMNS = ["counted_at", "count_id"]


@dataclass(frozen=True)
class History:
    """Facilities, stock counts and alerts for a series of runs."""

    facilities: DataFrame
    counts: DataFrame
    alerts: DataFrame
    runs: RunCalendar


def has_valid_quantities() -> Column:
    """Return whether a count has non-negative stock and positive demand."""
    return (col("on_hand_units") >= 0) & (col("daily_demand_units") > 0)


def usable_counts(counts: DataFrame) -> DataFrame:
    """Drop invalid counts and deduplicate by facility and timestamp, keeping the highest id."""
    return (
        counts.filter(has_valid_quantities())
        .groupBy("facility_id", "counted_at")
        .agg(
            F.max("count_id").alias("count_id"),
            *[max_by(name, "count_id").alias(name) for name in QUANTITY_COLUMNS],
        )
    )


def with_facility(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Inner-join counts to facilities, keeping the declared demand as ``planned_units``."""
    facility_attrs = facilities.withColumn(
        "planned_units", col("daily_demand_units")
    ).drop(*QUANTITY_COLUMNS)
    return counts.join(facility_attrs, "facility_id")


def newest_per_facility(rows: DataFrame) -> DataFrame:
    """Return the row with the latest count per facility. Rows without a count sort as oldest."""
    value_columns = [
        name for name in rows.columns if name not in ("facility_id", *RECENCY_COLUMNS)
    ]
    latest = F.max(struct(*RECENCY_COLUMNS, *value_columns)).alias("newest")
    return rows.groupBy("facility_id").agg(latest).select("facility_id", "newest.*")


def get_latest_valid_counts(counts: DataFrame) -> DataFrame:
    """Return each facility's latest count with valid quantities. Supports streaming."""
    valid_counts = counts.filter(has_valid_quantities())
    return newest_per_facility(
        valid_counts.select("facility_id", *RECENCY_COLUMNS, *QUANTITY_COLUMNS)
    )


def mark_uncounted(facilities: DataFrame) -> DataFrame:
    """Add null ``count_id`` and ``counted_at`` columns to mark facilities as not yet counted."""
    return facilities.withColumns(
        {"count_id": lit(None).cast("long"), "counted_at": lit(None).cast("timestamp")}
    )


def with_latest_counts(facilities: DataFrame, counts: DataFrame) -> DataFrame:
    """Apply each facility's latest valid count, falling back to its declared quantities."""
    baseline = mark_uncounted(facilities)
    updates = with_facility(get_latest_valid_counts(counts), facilities)
    return newest_per_facility(baseline.union(updates.select(baseline.columns)))


def get_rejected_counts(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return counts that fail validation, each with the first applicable ``reason``."""
    known_facilities = facilities.select("facility_id", lit(True).alias("is_known"))
    on_hand, demand = map(col, QUANTITY_COLUMNS)
    reason = (
        when(col("is_known").isNull(), "unknown_facility")
        .when(on_hand.isNull() | demand.isNull(), "missing_figure")
        .when(on_hand < 0, "negative_on_hand")
        .when(demand <= 0, "non_positive_demand")
    )
    return (
        counts.join(known_facilities, "facility_id", "left")
        .select(*counts.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
