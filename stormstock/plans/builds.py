"""End-to-end builds that turn raw or stored input into curated tables and ranked reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stormstock.functions.scoring import SEVERE_RANK
from stormstock.jobs import (
    archive,
    national,
    office_reports,
    report_audit,
    report_cycle,
    snapshot_reports,
)
from stormstock.operators import risk, weather
from stormstock.operators.runs import RunCalendar
from stormstock.schemas import RISK_MEASURE_COLUMNS
from stormstock.session import new_output_path
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables


def build_risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each office's ranked report from its latest snapshot and facility file."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "office-reports")
    return office_reports.build(
        tables["snapshot_files"],
        tables["facility_files"],
        f"{output_path}/tables",
        f"{output_path}/reports",
    ).report


def build_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts each office's build would write, or its first blocking error."""
    tables = Tables(spark, data_dir)
    return office_reports.validate(
        tables["snapshot_files"], tables["facility_files"]
    ).outcomes


def replay_archived_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the report for every valid archived snapshot as of its retrieval time."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "snapshot-reports")
    store = snapshot_reports.replay(
        tables["snapshot_files"], tables["facility_files"], output_path
    )
    return store.read(snapshot_reports.SNAPSHOT_REPORTS).select(
        "file_id",
        "office_id",
        "as_of",
        "facility_id",
        "county_fips",
        *RISK_MEASURE_COLUMNS,
    )


def ingest_and_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new responses into the existing snapshot archive and build each office's report."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "refresh")
    archive.import_snapshots(
        tables["snapshot_files"], Store(spark, f"{output_path}/archive")
    )
    return office_reports.ingest_and_build(
        tables["alert_responses"],
        tables["facility_files"],
        archive_folder=f"{output_path}/archive",
        table_folder=f"{output_path}/tables",
        report_folder=f"{output_path}/reports",
    ).report


def build_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the national report from the latest snapshots and register, quarantining bad input."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "national-build")
    return national.build_with_quarantine(
        tables["snapshot_files"],
        tables["facility_rows"],
        f"{output_path}/tables",
        f"{output_path}/reports",
    ).read()


def rebuild_curated_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored counts after each of four in-place rebuilds, to show no stale rows remain.

    The rebuilds use the earliest run, the run with the fewest alert rows, and the latest run twice.
    """
    tables = Tables(spark, data_dir)
    curated = national.CuratedTables(
        spark, output_dir or new_output_path(spark, "curated")
    )
    alerts = tables["county_alerts"]
    runs = tables.runs()
    runs_by_size = sorted(runs.micros, key=weather.count_rows_per_run(alerts, runs).get)
    earliest = runs.micros[:1]
    smallest = runs_by_size[:1]
    latest = runs.micros[-1:]

    summaries = []
    for build_number, run in enumerate([earliest, smallest, latest, latest], 1):
        curated.rebuild(alerts, tables["facilities"], RunCalendar(tuple(run)))
        summaries.append(
            curated.summary().select(lit(build_number).alias("build_number"), "*")
        )
    return reduce(DataFrame.union, summaries)


def export_ranked_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ranked national report to CSV and read it back with each row's position."""
    tables = Tables(spark, data_dir)
    scores = risk.facility_risk(tables["facilities"], tables.active_alerts())
    path = national.report_path(output_dir or new_output_path(spark, "export"))
    return national.export_report(scores, path).read_with_positions()


def risk_view_dual_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the SQL view for facilities with a critical shortage under severe weather."""
    tables = Tables(spark, data_dir)
    curated = national.CuratedTables(
        spark, output_dir or new_output_path(spark, "curated")
    )
    curated.rebuild(tables["county_alerts"], tables["facilities"], tables.latest_run())
    return curated.publish_view().exposed("CRITICAL", SEVERE_RANK)


def national_report_cycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the register and stock counts to the published report and return facility changes."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "report-cycle")
    publish_targets = report_cycle.PublishTargets(
        f"{output_path}/tables",
        national.RISK_VIEW,
        national.report_path(f"{output_path}/reports"),
    )
    return report_cycle.run_cycle(
        tables.history(), tables["facility_rows"], publish_targets
    )


def office_report_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the snapshot available per office and run, and the risk missed due to late files."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "report-audit")
    return report_audit.audit_reports(
        tables["snapshot_files"], tables["facility_files"], tables.runs(), output_path
    )
