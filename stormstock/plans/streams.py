"""Queries that run a streaming job over the stored tables and return its final output."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, unix_micros

from stormstock.jobs import archive
from stormstock.operators.snapshots import deduplicate_by_file_name
from stormstock.session import new_output_path
from stormstock.sources import raw_files
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from stormstock.streaming import alerts, counts, responses, snapshots
from stormstock.streaming.catalog import JOBS


def _run_catch_up(
    job: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    return JOBS[job].catch_up(
        Tables(spark, data_dir), output_dir or new_output_path(spark, job)
    )


def archive_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each office's document and alert totals and latest file in the streaming archive."""
    return archive.office_totals(_run_catch_up("archive", spark, data_dir, output_dir))


def feed_outages_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each office's failed requests into outages, with a maximum gap of 12 hours."""
    return _run_catch_up("outages", spark, data_dir, output_dir).read(responses.OUTAGES)


def normalize_alerts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the snapshot stream's load log: records, violations and status per file."""
    return snapshots.read_load_log(
        _run_catch_up("alert-records", spark, data_dir, output_dir)
    )


def risk_refresh_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each office's current report, built from the latest valid snapshot received."""
    return snapshots.read_current_reports(
        _run_catch_up("office-reports", spark, data_dir, output_dir)
    )


def raw_folder_watch_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the processing status and report counts for each raw file in the office folders.

    Files are written in three batches, in arrival order, and the job stops after each batch.
    """
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "raw-watch")
    raw_dir = f"{output_path}/raw"
    reports_dir = f"{output_path}/reports"
    files = deduplicate_by_file_name(tables["snapshot_files"])
    landed_at = unix_micros("landed_at")
    boundaries = (
        files.agg(percentile_approx(landed_at, [1 / 3, 2 / 3])).first()[0] or []
    )
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        raw_files.write_snapshots(
            files.filter((landed_at > lower) & (landed_at <= upper)), raw_dir
        )
        snapshots.watch_raw_folders(
            raw_dir, tables["facility_files"], reports_dir
        ).awaitTermination()
    return snapshots.read_build_log(Store(spark, reports_dir))


def severe_alert_notices_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one notice per severe alert and affected county that has facilities."""
    notices = _run_catch_up("notices", spark, data_dir, output_dir).read(alerts.NOTICES)
    return notices.drop("issued_in_batch")


def county_alert_windows_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each county's alert activity over sliding one-day windows."""
    return _run_catch_up("windows", spark, data_dir, output_dir).read(alerts.WINDOWS)


def live_facility_risk_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore each facility's risk as stock counts arrive, using the latest run's weather."""
    return _run_catch_up("live-risk", spark, data_dir, output_dir).read(
        counts.LIVE_RISK
    )


def shortage_under_alert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the count and alert feeds to find shortages reported during an active severe alert."""
    return _run_catch_up("shortages", spark, data_dir, output_dir).read(
        counts.SHORTAGES_UNDER_ALERT
    )
