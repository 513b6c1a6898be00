"""Changes in facility risk bands across runs.

A facility's stock is constant across runs, so its score varies only with its county's severity
rank. Timelines are therefore computed per county and then joined to facilities, which avoids
materializing or sorting the cross product of facilities and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from stormstock.functions import scoring
from stormstock.operators import weather
from stormstock.operators.runs import RunCalendar
from stormstock.scale.staging import broadcast_if_small


def _score_at(rank: Column) -> Column:
    return scoring.raw_score(col("days_of_supply"), rank)


def _with_days_of_supply(facilities: DataFrame) -> DataFrame:
    return facilities.withColumn("days_of_supply", scoring.days_of_supply())


def find_band_changes(
    facilities: DataFrame, alerts: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Return one row per facility and run where the risk band changed from the previous run."""
    county_labels = weather.aggregate_county_labels(
        weather.get_active_alerts_by_run(alerts, runs), ["as_of"]
    )
    rank = col("highest_severity_rank")
    is_current = col("runs_later") == 0
    rank_changes = (
        county_labels.withColumn("runs_later", explode(lit([0, 1])))
        .groupBy(
            "county_fips",
            (runs.last_index_by("as_of") + col("runs_later")).alias("run"),
        )
        .agg(
            zeroifnull(F.max(when(is_current, rank))).alias("rank"),
            zeroifnull(F.max(when(~is_current, rank))).alias("previous_rank"),
            F.max(when(is_current, col("active_events"))).alias("active_events"),
        )
        .filter(
            col("run").between(1, len(runs) - 1) & (col("rank") != col("previous_rank"))
        )
        .fillna({"active_events": weather.NO_ALERT_DEFAULTS["active_events"]})
    )
    current_score = _score_at(col("rank"))
    previous_score = _score_at(col("previous_rank"))
    return (
        _with_days_of_supply(facilities)
        .join(broadcast_if_small(rank_changes), "county_fips")
        .filter(scoring.risk_band(current_score) != scoring.risk_band(previous_score))
        .select(
            "facility_id",
            runs.time_at(col("run")).alias("as_of"),
            runs.time_at(col("run") - 1).alias("previous_as_of"),
            scoring.risk_band(previous_score).alias("previous_band"),
            scoring.risk_band(current_score).alias("risk_band"),
            scoring.published_score(previous_score).alias("previous_score"),
            scoring.published_score(current_score).alias("risk_score"),
            when(current_score > previous_score, "UP")
            .otherwise("DOWN")
            .alias("direction"),
            "active_events",
        )
    )


def find_high_risk_periods(
    facilities: DataFrame, alerts: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Return one row per facility and maximal sequence of consecutive runs in the HIGH band.

    Each facility has a minimum severity rank at which it becomes HIGH. Gaps-and-islands grouping
    finds the periods when its county stays at or above that rank. Rank 0 spans the whole calendar.
    """
    rank = col("highest_severity_rank")
    min_rank = col("lowest_rank")
    run_index = col("run_index")
    run_window = Window.partitionBy("county_fips", "lowest_rank").orderBy("run_index")
    county_periods = (
        weather.aggregate_county_ranks_by_run(alerts, runs)
        .withColumn("lowest_rank", explode(sequence(lit(0), rank)))
        .withColumn(
            "spell", when(min_rank > 0, run_index - row_number().over(run_window))
        )
        .groupBy("county_fips", "lowest_rank", "spell")
        .agg(
            F.min(run_index).alias("first"),
            F.max(run_index).alias("last"),
            F.max(rank).alias("peak_rank"),
        )
    )
    threshold_rank = coalesce(
        *[when(_score_at(lit(r)) >= scoring.HIGH_THRESHOLD, r) for r in scoring.RANKS]
    )
    first_run = when(min_rank == 0, 0).otherwise(col("first"))
    last_run = when(min_rank == 0, len(runs) - 1).otherwise(col("last"))
    return (
        _with_days_of_supply(facilities)
        .withColumn("lowest_rank", threshold_rank)
        .join(
            broadcast_if_small(county_periods), ["county_fips", "lowest_rank"], "left"
        )
        .filter(first_run <= last_run)
        .select(
            "facility_id",
            runs.time_at(first_run).alias("first_as_of"),
            runs.time_at(last_run).alias("last_as_of"),
            (last_run - first_run + 1).cast("long").alias("run_count"),
            scoring.published_score(_score_at(zeroifnull("peak_rank"))).alias(
                "peak_score"
            ),
            (last_run == len(runs) - 1).alias("is_ongoing"),
        )
    )


def summarize_runs(
    facilities: DataFrame, alerts: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Return one row per run with counts of retrieved alert rows and of facilities by risk band."""
    is_active = weather.is_active_at(col("retrieved_at"))
    alert_stats = (
        weather.filter_alerts_for_runs(alerts, runs)
        .groupBy(col("retrieved_at").alias("as_of"), "county_fips")
        .agg(
            count("*").alias("rows"),
            count_if(is_active).alias("active"),
            F.max(when(is_active, col("severity_rank"))).alias("rank"),
        )
    )
    bands = [scoring.risk_band(_score_at(lit(rank))) for rank in scoring.RANKS]
    # For each band, build an array of the county's facility counts, indexed by severity rank.
    band_counts = {
        f"{name.lower()}_count": array(*[count_if(band == name) for band in bands])
        for name in ("HIGH", "MEDIUM", "LOW")
    }
    facility_stats = (
        _with_days_of_supply(facilities)
        .groupBy("county_fips")
        .agg(
            count("*").alias("facilities"),
            *[expr.alias(name) for name, expr in band_counts.items()],
        )
        .withColumn("as_of", explode(runs.times()))
    )
    metrics = {
        "alert_rows": col("rows"),
        "active_rows": col("active"),
        "facility_count": col("facilities"),
        "alerted_count": when(col("active") > 0, col("facilities")),
        **{name: get(name, zeroifnull("rank")) for name in band_counts},
    }
    return (
        alert_stats.join(facility_stats, ["as_of", "county_fips"], "full")
        .unionByName(runs.as_table(alerts.sparkSession), allowMissingColumns=True)
        .groupBy("as_of")
        .agg(*[zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()])
    )
