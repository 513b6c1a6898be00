"""Queries on the alert service's responses and on the raw snapshot archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import archive, normalize, office_reports
from stormstock.operators import (
    alert_rules,
    archive_insights,
    outlines,
    responses,
    snapshots,
    timeliness,
)
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def ingest_alert_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the responses and return the archived documents with their raw alert counts."""
    output_path = output_dir or new_output_path(spark, "archive")
    documents = archive.documents(
        archive.ingest(Tables(spark, data_dir)["alert_responses"], output_path)
    )
    return documents.select("office_id", "file_name", "response_id", "alert_count")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each office's daily requests, failures and longest wait for a usable response."""
    return responses.summarize_feed_health(Tables(spark, data_dir)["alert_responses"])


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's retrieval time, parse status and raw alert count, flagging the latest."""
    return snapshots.catalog(Tables(spark, data_dir)["snapshot_files"])


def report_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each office's latest valid snapshot age and whether an invalid one blocks its build."""
    return timeliness.compute_report_staleness(
        Tables(spark, data_dir)["snapshot_files"]
    )


def office_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose office report misses a more severe alert received by another office."""
    tables = Tables(spark, data_dir)
    validated = office_reports.validate(
        tables["snapshot_files"], tables["facility_files"]
    )
    successful_builds = validated.outcomes.filter(office_reports.is_built())
    return timeliness.find_underreported_facilities(
        validated.facilities, validated.alerts, successful_builds
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delays for snapshots and stock counts."""
    tables = Tables(spark, data_dir)
    return timeliness.compute_arrival_delays(
        tables["snapshot_files"], tables["stock_counts"]
    )


def alert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID and cleaned labels of every archived alert, with or without counties."""
    return alert_rules.alert_features(Tables(spark, data_dir)["snapshot_files"])


def alert_validity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived alert's start and expiry timestamps, or the parse error."""
    return alert_rules.extract_validity_times(Tables(spark, data_dir)["snapshot_files"])


def alert_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived files and alerts that fail validation, each with its first violation."""
    files = Tables(spark, data_dir)["snapshot_files"]
    return alert_rules.violations(alert_rules.validate_snapshots(files))


def normalize_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the archive into a table of validated alert-county records and read it back."""
    output_path = output_dir or new_output_path(spark, "normalized")
    store = normalize.normalize(Tables(spark, data_dir)["snapshot_files"], output_path)
    return store.read(normalize.ALERT_RECORDS)


def archive_alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per alert, deduplicated across snapshots and offices."""
    return archive_insights.summarize_alert_lifecycle(
        Tables(spark, data_dir)["snapshot_files"]
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the property keys and JSON types in alert payloads, and when each first appeared."""
    return archive_insights.profile_schema_drift(
        Tables(spark, data_dir)["snapshot_files"]
    )


def polygon_county_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties inside each alert's polygon and flag whether they are in its code list."""
    tables = Tables(spark, data_dir)
    return outlines.find_covered_counties(tables["snapshot_files"], tables["counties"])


def alert_update_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived alert to the update thread for its weather incident."""
    return archive_insights.build_update_threads(
        Tables(spark, data_dir)["snapshot_files"]
    )
