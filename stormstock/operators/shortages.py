"""Detection of stock counts that show a shortage while a severe alert is known to be active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from stormstock.functions import scoring
from stormstock.functions.times import add_hours
from stormstock.operators import stock
from stormstock.scale.ordered import OrderedGroups, max_before

# How long an alert is considered fresh after retrieval.
FRESH_HOURS = 12


def filter_shortage_counts(counts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return counts with days of supply below their facility's safety stock. Supports streaming."""
    enriched_counts = stock.with_facility(
        counts.filter(stock.has_valid_quantities()), facilities
    )
    return enriched_counts.filter(scoring.is_critical()).select(
        "count_id",
        "facility_id",
        "county_fips",
        "counted_at",
        scoring.days_of_supply().alias("days_of_supply"),
    )


def get_severe_periods(alerts: DataFrame) -> DataFrame:
    """Return the period during which each severe alert row is both fresh and active."""
    return (
        alerts.filter(col("severity_rank") >= scoring.SEVERE_RANK)
        .select(
            "county_fips",
            "severity_rank",
            greatest("retrieved_at", "effective_at").alias("starts_at"),
            least(add_hours("retrieved_at", FRESH_HOURS), "expires_at").alias(
                "ends_at"
            ),
        )
        .filter(col("starts_at") <= col("ends_at"))
    )


def match_counts_to_periods(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return distinct counts within any period for their county, with the highest matching rank.

    Joining on county would produce a per-county cross product, so both inputs are unioned into one
    timeline. A count matches if the running maximum of period ends is at or after its timestamp.
    """
    ranks = scoring.RANKS[scoring.SEVERE_RANK :]
    period_starts = periods.groupBy(
        "county_fips", col("starts_at").alias("counted_at")
    ).agg(
        *[
            F.max(when(col("severity_rank") == rank, col("ends_at"))).alias(
                f"end_{rank}"
            )
            for rank in ranks
        ]
    )
    # Period starts have a null count_id, so they sort before counts with the same timestamp.
    timeline = OrderedGroups.of(
        counts.distinct().unionByName(period_starts, allowMissingColumns=True),
        ["county_fips"],
        ["counted_at", "count_id"],
    ).with_aggregates(**{f"reach_{rank}": max_before(f"end_{rank}") for rank in ranks})
    matched_ranks = [
        when(col(f"reach_{rank}") >= col("counted_at"), rank) for rank in ranks
    ]
    return timeline.rows.select(
        *counts.columns, greatest(*matched_ranks).alias("highest_severity_rank")
    ).dropna(subset=["count_id", "highest_severity_rank"])
