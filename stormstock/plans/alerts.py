"""Queries on the stored alert-county records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import alert_history, alert_sketches, storm_tracks
from stormstock.operators import (
    alert_audit,
    alert_changes,
    alert_periods,
    exposure,
    storms,
    weather,
)
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert-county records active at the latest run's stored timestamp."""
    return Tables(spark, data_dir).active_alerts()


def county_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alert count, highest severity and events per county and run."""
    tables = Tables(spark, data_dir)
    active_df = weather.get_active_alerts_by_run(tables["county_alerts"], tables.runs())
    return weather.county_weather(active_df, ["as_of"])


def alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the counties, population and understocked facilities under each active alert."""
    tables = Tables(spark, data_dir)
    return exposure.compute_alert_impact(
        tables.active_alerts(), tables["facilities"], tables["counties"]
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population under alerts per area and run, and how many lack nearby stock."""
    tables = Tables(spark, data_dir)
    return exposure.compute_population_exposure(
        tables["county_alerts"], tables["facilities"], tables["counties"], tables.runs()
    )


def compound_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event types that co-occur in a county and count the affected facilities."""
    tables = Tables(spark, data_dir)
    return exposure.compound_hazards(
        tables["county_alerts"], tables["facilities"], tables.runs()
    )


def storm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of alerted counties per run, with their facilities and shortages."""
    tables = Tables(spark, data_dir)
    return exposure.find_storm_regions(
        tables["county_alerts"],
        tables["facilities"],
        tables["county_borders"],
        tables.runs(),
    )


def storm_after_action(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each severe storm's overall impact, including how many facilities stocked out."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "storms")
    tracks = storm_tracks.trace_storms(
        tables["county_alerts"], tables["county_borders"], tables.runs(), output_path
    ).read(storm_tracks.STORM_TRACKS)
    return storms.summarize_storm_impact(
        tracks, tables["counties"], tables["facilities"], tables["stock_counts"]
    )


def alert_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all runs incrementally and return the version history per alert and county."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "alert-history")
    history = alert_history.merge_runs(
        tables["county_alerts"], tables.runs(), output_path
    )
    return alert_history.read_versions(history)


def alert_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts added, removed, upgraded or downgraded per county since the previous run."""
    tables = Tables(spark, data_dir)
    return alert_changes.diff_consecutive_runs(tables["county_alerts"], tables.runs())


def county_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous intervals during which each county was under any alert."""
    return alert_periods.build_episodes(Tables(spark, data_dir)["county_alerts"])


def facility_exposure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's hours under any alert and severe alerts, counting overlaps once."""
    tables = Tables(spark, data_dir)
    return alert_periods.compute_exposure_hours(
        tables["county_alerts"], tables["facilities"]
    )


def alert_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time and duration by alert type."""
    return alert_periods.compute_lead_times(Tables(spark, data_dir)["county_alerts"])


def safety_stock_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose safety stock wouldn't outlast a 90th-percentile local severe episode."""
    tables = Tables(spark, data_dir)
    return alert_periods.find_insufficient_safety_stock(
        tables["county_alerts"], tables["facilities"]
    )


def alert_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile alert labels and flag severities that silently score zero."""
    return alert_audit.profile_labels(Tables(spark, data_dir)["county_alerts"])


def county_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown county codes, alerted counties with no facility and never-alerted facilities."""
    tables = Tables(spark, data_dir)
    return alert_audit.audit_county_keys(
        tables["county_alerts"], tables["facilities"], tables["counties"]
    )


def approx_distinct_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct alerts by area and day, merging stored sketches for the totals."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "alert-sketches")
    store = alert_sketches.write_daily_sketches(
        tables["county_alerts"], tables["counties"], output_path
    )
    return alert_sketches.estimate_distinct_alerts(store)
