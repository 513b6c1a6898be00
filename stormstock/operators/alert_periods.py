"""Analyze alert validity periods: episodes, exposure hours, lead times and durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from stormstock.functions import scoring
from stormstock.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
)
from stormstock.scale.ordered import (
    OrderedGroups,
    has_skewed_group,
    in_skewed_group,
    max_before,
    over_group,
)
from stormstock.scale.percentiles import exact_percentiles
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.scale.tasks import benefits_from_partial_aggregation

# County comes first because alert ids tend to share a prefix, which makes them slow to sort.
_ALERT_COUNTY_KEYS = ["county_fips", "alert_id"]
_VERSION_COLUMNS = ["effective_at", "expires_at", "severity_rank"]


def get_final_periods(alerts: DataFrame) -> DataFrame:
    """Return the distinct periods from each alert-county pair's latest retrieval.

    A null start defaults to the pair's first retrieval time, and a null end to its last.
    ``period_count`` is the number of periods for the pair.

    All steps share one shuffle by alert and one sort. Skewed alerts and heavily duplicated rows
    benefit from map-side aggregation instead, even though they are then shuffled twice.
    """
    is_skewed = in_skewed_group(alerts, ["alert_id"])
    skewed_df = alerts.filter(is_skewed)
    non_skewed_df = alerts.filter(~is_skewed)
    should_preaggregate = benefits_from_partial_aggregation(
        non_skewed_df, ["alert_id", "county_fips"]
    )
    versions = (
        _aggregate_versions(non_skewed_df)
        if should_preaggregate
        else _get_sorted_versions(non_skewed_df)
    )
    return _get_latest_periods(versions, skewed=False).union(
        _get_latest_periods(
            _aggregate_versions(skewed_df),
            has_skewed_group(skewed_df, _ALERT_COUNTY_KEYS),
        )
    )


def _aggregate_versions(alerts: DataFrame) -> DataFrame:
    """Return each alert-county pair's distinct versions with first and last retrieval times."""
    return alerts.groupBy(*_ALERT_COUNTY_KEYS, *_VERSION_COLUMNS).agg(
        F.min("retrieved_at").alias("first_seen"),
        F.max("retrieved_at").alias("last_seen"),
    )


def _get_sorted_versions(alerts: DataFrame) -> DataFrame:
    """Return the ``_aggregate_versions`` rows, partitioned and sorted for an alert-county window."""
    ordered_window = Window.partitionBy(*_ALERT_COUNTY_KEYS, *_VERSION_COLUMNS).orderBy(
        "retrieved_at"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = alerts.repartition("alert_id").select(
        *_ALERT_COUNTY_KEYS,
        *_VERSION_COLUMNS,
        F.min("retrieved_at").over(full_window).alias("first_seen"),
        F.max("retrieved_at").over(full_window).alias("last_seen"),
        row_number().over(ordered_window).alias("sighting"),
    )
    return numbered_df.filter(col("sighting") == 1).drop("sighting")


def _get_latest_periods(versions: DataFrame, skewed: bool) -> DataFrame:
    """Return the periods of the versions present in each alert-county pair's latest retrieval."""
    start = coalesce("effective_at", "pair_first_seen")
    end = coalesce("expires_at", "pair_last_seen")
    is_final_period = (col("last_seen") == col("pair_last_seen")) & (start <= end)
    version_groups = (
        OrderedGroups.of(versions, _ALERT_COUNTY_KEYS, _VERSION_COLUMNS, skewed)
        .with_aggregates(
            pair_first_seen=over_group(F.min, "first_seen"),
            pair_last_seen=over_group(F.max, "last_seen"),
        )
        .with_aggregates(period_count=over_group(F.sum, is_final_period.cast("int")))
    )
    return version_groups.rows.filter(is_final_period).select(
        "alert_id",
        "county_fips",
        "severity_rank",
        start.alias("starts_at"),
        end.alias("ends_at"),
        "period_count",
    )


def build_episodes(alerts: DataFrame, min_rank: int = 0) -> DataFrame:
    """Merge each county's overlapping or adjacent periods of at least ``min_rank`` into episodes.

    An alert with one period in a county can't be double-counted there, so its long id is nulled
    before the shuffle. Only the remaining ids are shuffled again for the distinct count.
    """
    is_single_period = (col("period_count") == 1) & col("alert_id").isNotNull()
    periods = (
        get_final_periods(alerts)
        .filter(col("severity_rank") >= min_rank)
        .select(
            "county_fips",
            "starts_at",
            "ends_at",
            "severity_rank",
            is_single_period.alias("counts_once"),
            when(~is_single_period, col("alert_id")).alias("alert_id"),
            monotonically_increasing_id().alias("tie_break"),
        )
    )
    start = col("starts_at")
    covered_until = col("covered_until")
    new_episode_start = when(covered_until.isNull() | (start > covered_until), start)
    timeline = (
        OrderedGroups.of(periods, ["county_fips"], ["starts_at", "tie_break"])
        .with_aggregates(covered_until=max_before("ends_at"))
        .with_aggregates(last_fresh_start=max_before(new_episode_start))
    )
    return timeline.rows.groupBy(
        "county_fips",
        coalesce(new_episode_start, "last_fresh_start").alias("starts_at"),
    ).agg(
        F.max("ends_at").alias("ends_at"),
        (count_if("counts_once") + count_distinct("alert_id")).alias("alert_count"),
        F.max("severity_rank").alias("peak_severity_rank"),
    )


def compute_exposure_hours(alerts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each facility's alert hours, severe alert hours and weather point hours.

    In start order, each period contributes only the time not covered by earlier periods. One
    sweep per county does this for every rank threshold; point hours are derived from the sum
    across thresholds.
    """
    ends_by_rank = {
        f"end_{rank}": when(col("severity_rank") >= rank, col("ends_at"))
        for rank in scoring.RANKS
    }
    periods_by_start = (
        get_final_periods(alerts)
        .groupBy("county_fips", "starts_at")
        .agg(*[F.max(end).alias(name) for name, end in ends_by_rank.items()])
    )
    timeline = OrderedGroups.of(
        periods_by_start, ["county_fips"], ["starts_at"]
    ).with_aggregates(**{f"earlier_{name}": max_before(name) for name in ends_by_rank})

    def sum_hours_at_or_above(rank: int) -> Column:
        added_micros = micros_between(
            greatest("starts_at", f"earlier_end_{rank}"), f"end_{rank}"
        )
        return F.sum(greatest(added_micros, lit(0))) / MICROS_PER_HOUR

    hour_metrics = {
        "alert_hours": sum_hours_at_or_above(0),
        "severe_hours": sum_hours_at_or_above(scoring.SEVERE_RANK),
        "weather_point_hours": scoring.weather_points(
            sum(map(sum_hours_at_or_above, scoring.RANKS[1:]))
        ),
    }
    per_county = timeline.rows.groupBy("county_fips").agg(
        *[total.alias(name) for name, total in hour_metrics.items()]
    )
    return (
        facilities.join(broadcast_if_small(per_county), "county_fips", "left")
        .select("facility_id", "county_fips", *hour_metrics)
        .fillna(0.0, list(hour_metrics))
    )


def compute_lead_times(alerts: DataFrame) -> DataFrame:
    """Compute alert lead time (first retrieval to start) and duration statistics per event."""
    start = F.min("effective_at")
    alert_timings = checkpoint(
        alerts.filter(col("expires_at") >= col("effective_at"))
        .groupBy("alert_id", "event")
        .agg(
            hours_between(F.min("retrieved_at"), start).alias("lead"),
            hours_between(start, F.max("expires_at")).alias("duration"),
        )
        .drop("alert_id")
    )
    counts = alert_timings.groupBy("event").agg(
        count("*").alias("alert_count"),
        count_if(col("lead") > 0).alias("advance_count"),
    )
    measures = alert_timings.unpivot("event", ["lead", "duration"], "measure", "hours")
    quantiles = {"median": 0.5, "p90": 0.9}

    def pivot_percentile(percentile: str, measure: str) -> Column:
        value = F.max(when(col("measure") == measure, col(percentile)))
        return value.alias(f"{percentile}_{measure}_hours")

    percentiles = (
        exact_percentiles(measures, ["event", "measure"], col("hours"), quantiles)
        .groupBy("event")
        .agg(
            pivot_percentile("median", "lead"),
            pivot_percentile("median", "duration"),
            pivot_percentile("p90", "duration"),
        )
    )
    return counts.join(percentiles, "event")


def find_insufficient_safety_stock(
    alerts: DataFrame, facilities: DataFrame, duration_quantile: float = 0.9
) -> DataFrame:
    """Return facilities whose safety stock days are below their county's episode duration quantile.

    Only severe alerts are included, since those can interrupt deliveries.
    ``extra_units`` is the shortfall at the declared demand, rounded up to whole units.
    """
    severe_episodes = build_episodes(alerts, scoring.SEVERE_RANK)
    duration_days = micros_between("starts_at", "ends_at") / MICROS_PER_DAY
    county_durations = exact_percentiles(
        severe_episodes,
        ["county_fips"],
        duration_days,
        {"episode_days": duration_quantile},
    )
    shortfall_days = col("episode_days") - col("safety_stock_days")
    # Round before ceil so that floating-point error doesn't add an extra unit.
    extra_units = ceil(F.round(shortfall_days * col("daily_demand_units"), 6))
    return (
        facilities.join(broadcast_if_small(county_durations), "county_fips")
        .filter(extra_units > 0)
        .select(
            "facility_id",
            "county_fips",
            "safety_stock_days",
            col("value_count").alias("episode_count"),
            "episode_days",
            extra_units.alias("extra_units"),
        )
    )
