"""Main job: build each office's curated tables and ranked risk report from its latest snapshot.

All offices are built in one pass, with failures isolated per office. Validation is strict: any
error in an office's latest snapshot or facility file skips that office and preserves its previous
outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stormstock import schemas
from stormstock.jobs import archive, risk_view
from stormstock.operators import alert_rules, facility_files, risk, weather
from stormstock.operators.snapshots import get_latest_snapshots
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.scale.tasks import run_concurrently
from stormstock.sources.csv_report import CsvReport
from stormstock.sources.store import Store, Table

BUILT = "built"
RISK_VIEW = "office_facility_risk"

ALERTS = Table("alerts", f"office_id bigint, {schemas.COUNTY_ALERTS}")
FACILITIES = Table("facilities", f"office_id bigint, {schemas.FACILITIES}")
RUNS = Table("runs", "office_id bigint, as_of timestamp, file_name string")
OUTCOMES = Table(
    "outcomes",
    "office_id bigint, file_name string, outcome string, as_of timestamp, alert_rows bigint, "
    "facility_count bigint",
)
REPORT = f"office_id bigint, as_of timestamp, {schemas.FACILITY_RISK}"


@dataclass(frozen=True)
class ValidationResult:
    """Per-office validation outcomes and the valid alert and facility rows of all offices."""

    outcomes: DataFrame
    alerts: DataFrame
    facilities: DataFrame


@dataclass(frozen=True)
class Build:
    """A build's outcomes and every office's current report, read back from storage."""

    outcomes: DataFrame
    report: DataFrame


def is_built() -> Column:
    """Return a predicate matching offices that passed validation."""
    return col("outcome") == BUILT


def validate(snapshots: DataFrame, facility_csvs: DataFrame) -> ValidationResult:
    """Validate each office's latest snapshot and facility file without modifying any output.

    The outcome is either ``built``, with the row counts a build would write, or the first error.
    Snapshot errors take precedence over facility file errors.
    """
    key_cols = ["office_id", "file_name"]
    validated, files = run_concurrently(
        snapshots.sparkSession,
        lambda: checkpoint(
            alert_rules.validate_snapshots(get_latest_snapshots(snapshots), key_cols)
        ),
        lambda: facility_files.validate_files(facility_csvs),
    )
    snapshot_results = alert_rules.summarize_file_validation(validated, key_cols)
    snapshot, file = col("snapshot"), col("file")
    outcome = coalesce(
        when(snapshot.isNull(), "no_snapshot"),
        snapshot.error_code,
        when(file.isNull(), "no_facility_file"),
        file.file_error,
        lit(BUILT),
    )
    outcomes = (
        snapshots.select("office_id")
        .distinct()
        .join(_as_struct(snapshot_results, "snapshot"), "office_id", "left")
        .join(_as_struct(files.verdicts, "file"), "office_id", "full")
        .withColumn("outcome", outcome)
        .select(
            "office_id",
            "snapshot.file_name",
            "outcome",
            when(is_built(), snapshot.retrieved_at).alias("as_of"),
            when(is_built(), snapshot.record_count).alias("alert_rows"),
            when(is_built(), file.facility_count).alias("facility_count"),
        )
    )
    return ValidationResult(
        outcomes,
        alert_rules.extract_alert_records(validated, ["office_id"]),
        files.facilities,
    )


def _as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select("office_id", struct(*df.columns).alias(name))


def _score_stored_facilities(
    tables: Store, score: Callable = risk.lazy_risk
) -> DataFrame:
    facilities = tables.read(FACILITIES).join(tables.read(RUNS), "office_id")
    active_alerts = weather.filter_active_at_retrieval(tables.read(ALERTS))
    return score(facilities, active_alerts, ["office_id"]).select(
        schemas.column_names(REPORT)
    )


def publish_risk_view(tables: Store, name: str = RISK_VIEW) -> risk_view.RiskView:
    """Register all offices' scored facilities as a SQL view that is refreshed on every build."""
    return risk_view.publish(tables, name, _score_stored_facilities)


def report_path(report_folder: str) -> str:
    """Return the path of the office report under ``report_folder``."""
    return f"{report_folder}/office_report"


def build(
    snapshots: DataFrame,
    facility_csvs: DataFrame,
    table_folder: str,
    report_folder: str,
) -> Build:
    """Validate the inputs, overwrite the rows of passing offices and write the ranked CSV report.

    The output is not partitioned by office, as that would produce millions of small files. The
    report is sorted by office instead, so each office's rows are contiguous.
    """
    store = Store(snapshots.sparkSession, table_folder)
    report = CsvReport(snapshots.sparkSession, report_path(report_folder), REPORT)
    validation = validate(snapshots, facility_csvs)
    outcomes = checkpoint(validation.outcomes)
    built = outcomes.filter(is_built())
    built_ids = broadcast_if_small(built.select("office_id"))

    def merge_with_existing(table: Table, df: DataFrame) -> DataFrame:
        retained = store.read(table).join(built_ids, "office_id", "left_anti")
        return (
            df.join(built_ids, "office_id", "left_semi")
            .select(retained.columns)
            .union(retained)
        )

    updates = {
        ALERTS: validation.alerts,
        FACILITIES: validation.facilities,
        RUNS: built,
    }
    store.commit(
        OUTCOMES.replace(outcomes),
        *[
            table.replace(merge_with_existing(table, df))
            for table, df in updates.items()
        ],
    )
    publish_risk_view(store)
    report.replace(
        risk.rank_by_risk(
            _score_stored_facilities(store, risk.facility_risk), ["office_id"]
        )
    )
    return Build(store.read(OUTCOMES), report.read())


def ingest_and_build(
    responses: DataFrame,
    facility_csvs: DataFrame,
    archive_folder: str,
    table_folder: str,
    report_folder: str,
) -> Build:
    """Ingest responses into the archive, then build every office from the stored archive.

    Both stages are idempotent, so a job interrupted between them can be rerun. The returned report
    has an extra ``refreshed`` column indicating whether the snapshot came from a response.
    """
    documents = archive.read_latest_documents(archive.ingest(responses, archive_folder))
    result = build(documents, facility_csvs, table_folder, report_folder)
    refresh_flags = (
        Store(responses.sparkSession, table_folder)
        .read(RUNS)
        .join(documents, ["office_id", "file_name"])
        .select("office_id", col("response_id").isNotNull().alias("refreshed"))
    )
    report = result.report.join(
        broadcast_if_small(refresh_flags), "office_id", "left"
    ).select(
        "office_id", "as_of", "refreshed", *schemas.column_names(schemas.FACILITY_RISK)
    )
    return Build(result.outcomes, report.fillna({"refreshed": False}))
