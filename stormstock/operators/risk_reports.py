"""Planner and dashboard views of a single risk report. All take ``risk.score_facilities`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
)

from stormstock.operators.geography import with_area


def get_top_facilities_per_area(
    scores: DataFrame, counties: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the highest-risk facilities per area and resource type, ranked from 1.

    Spark pushes the row number limit below the shuffle, so even a large group shuffles at most
    ``top_n`` rows per task.
    """
    risk_window = Window.partitionBy("area", "resource_type").orderBy(
        desc("risk_score"), "facility_id"
    )
    return (
        with_area(scores, counties)
        .select(
            "area",
            "resource_type",
            row_number().over(risk_window).alias("place"),
            "facility_id",
            "county_fips",
            "supply_status",
            "risk_score",
            "risk_band",
        )
        .filter(col("place") <= top_n)
    )


def rollup(scores: DataFrame, counties: DataFrame) -> DataFrame:
    """Aggregate facility counts and risk scores at the county, area and total levels.

    Facilities are pre-aggregated by county, so the join and rollup only process county totals.
    """
    band = col("risk_band")
    is_critical = col("supply_status") == "CRITICAL"
    count_conditions = {
        "facility_count": lit(True),
        "high_count": band == "HIGH",
        "medium_count": band == "MEDIUM",
        "low_count": band == "LOW",
        "critical_count": is_critical,
        "alerted_count": col("is_alerted"),
        "critical_alerted_count": is_critical & col("is_alerted"),
    }
    county_totals = scores.groupBy("county_fips").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.sum("risk_score").alias("score_sum"),
        F.max("risk_score").alias("top_score"),
    )
    level = (
        when(grouping("area") == 1, "total")
        .when(grouping("county_fips") == 1, "area")
        .otherwise("county")
    )
    return (
        with_area(county_totals, counties)
        .rollup("area", "county_fips")
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in count_conditions],
            (F.sum("score_sum") / F.sum("facility_count")).alias("mean_risk_score"),
            F.max("top_score").alias("max_risk_score"),
        )
        .select(
            "level",
            coalesce("county_fips", "area", lit("all")).alias("place"),
            *count_conditions,
            "mean_risk_score",
            "max_risk_score",
        )
    )
