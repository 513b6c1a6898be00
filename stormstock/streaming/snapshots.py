"""Streaming jobs for incoming snapshot files. Invalid files never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from stormstock.errors import InvalidInput
from stormstock.jobs.normalize import ALERT_RECORDS, REJECTED_ALERTS
from stormstock.jobs.office_reports import BUILT
from stormstock.jobs.snapshot_reports import REJECTED_SNAPSHOTS, SNAPSHOT_REPORTS
from stormstock.operators import alert_rules
from stormstock.operators.facility_files import ValidatedFacilityFiles, validate_files
from stormstock.operators.snapshot_risk import summarize_snapshots, score_snapshots
from stormstock.operators.snapshots import FILE_KEY_COLUMNS, is_regular_snapshot
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.sources import raw_files
from stormstock.sources.filesystem import Folder
from stormstock.sources.store import Store, Table, TableWrite
from stormstock.streaming import runner
from stormstock.streaming.arrivals import MicroBatch, materialize_by_bucket, with_bucket


def _get_latest_snapshot_per_office(snapshots: DataFrame) -> DataFrame:
    latest = F.max(struct("as_of", "file_id")).alias("newest")
    return snapshots.groupBy("office_id").agg(latest).select("office_id", "newest.*")


CURRENT_SNAPSHOTS = Table(
    "current_snapshots",
    "office_id bigint, as_of timestamp, file_id bigint",
    merge=_get_latest_snapshot_per_office,
)
OUTCOMES = Table(
    "outcomes",
    "office_id bigint, file_id bigint, file_name string, as_of timestamp, outcome string",
)
HANDLED_FILES = Table(
    "handled_files",
    "file_id bigint, office_id bigint, retrieved_at timestamp, load_status string",
)


def normalize_snapshots(
    snapshots: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each file's records to the alert history and quarantine its rule violations."""

    def build_writes(batch: DataFrame, _: int) -> list[TableWrite]:
        validated = checkpoint(batch)
        return [
            ALERT_RECORDS.append(alert_rules.extract_alert_records(validated)),
            REJECTED_ALERTS.append(alert_rules.violations(validated, FILE_KEY_COLUMNS)),
            HANDLED_FILES.append(
                alert_rules.summarize_file_validation(validated, FILE_KEY_COLUMNS)
            ),
        ]

    store = Store(snapshots.sparkSession, folder)
    return runner.start(
        alert_rules.validate_snapshots(snapshots), store, build_writes, interval
    )


def read_load_log(store: Store) -> DataFrame:
    """Return every processed file, including empty ones, with its record and violation counts."""
    tables_by_metric = {
        "record_count": ALERT_RECORDS,
        "violation_count": REJECTED_ALERTS,
    }
    files = store.read(HANDLED_FILES)
    for name, table in tables_by_metric.items():
        row_counts = store.read(table).groupBy("file_id").agg(count("*").alias(name))
        files = files.join(row_counts, "file_id", "left").fillna({name: 0})
    return files.select(
        "file_id", "office_id", "retrieved_at", *tables_by_metric, "load_status"
    )


def refresh_reports(
    snapshots: DataFrame,
    facility_csvs: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a report for each valid snapshot and track the latest snapshot per office.

    A late-arriving, older snapshot gets a report but doesn't become current. The facility files
    are read once, when the job starts.
    """
    regular_snapshots = snapshots.filter(is_regular_snapshot())
    store = Store(snapshots.sparkSession, folder)
    facility_files = _materialize_facility_files(facility_csvs)
    return runner.start(
        regular_snapshots,
        store,
        lambda batch, _: _build_report_writes(facility_files, batch),
        interval,
    )


def watch_raw_folders(
    raw_folder: str,
    facility_csvs: DataFrame,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = raw_files.SNAPSHOTS_PER_BATCH,
) -> StreamingQuery:
    """Build reports like ``refresh_reports`` from new JSON files in the office folders.

    The job processes the files available at startup and reruns every ``interval``, if given.
    Zero-byte files are detected by listing the folders once per run, regardless of the number of
    batches. The file listing is never collected to the driver.
    """
    spark = facility_csvs.sparkSession
    if not Folder(spark, raw_folder).exists():
        raise InvalidInput(f"Path does not exist: {raw_folder}")
    store, facility_files = Store(spark, folder), _materialize_facility_files(
        facility_csvs
    )

    def start_query() -> StreamingQuery:
        empty_files_listed = False

        def build_writes(batch: DataFrame, _: int) -> list[TableWrite]:
            nonlocal empty_files_listed
            if not empty_files_listed:
                empty_files = raw_files.empty_snapshots(spark, raw_folder)
                rejected_files = store.read(REJECTED_SNAPSHOTS).hint("merge")
                new_empty_files = empty_files.join(
                    rejected_files, FILE_KEY_COLUMNS, "left_anti"
                )
                batch, empty_files_listed = batch.unionByName(new_empty_files), True
            return _build_report_writes(facility_files, batch)

        processed_files = store.read(OUTCOMES)
        snapshot_stream = raw_files.read_snapshot_stream(
            spark, raw_folder, store.path, processed_files, files_per_batch
        )
        return runner.start(snapshot_stream, store, build_writes)

    return (
        runner.run_periodically(spark, start_query, interval)
        if interval
        else start_query()
    )


def read_build_log(store: Store) -> DataFrame:
    """Return the outcome and report counts for every file processed by a report job."""
    file_keys = ["office_id", "file_id"]
    count_exprs = {
        "facility_count": count("*"),
        "alerted_count": count_if(col("active_alert_count") > 0),
        "high_count": count_if(col("risk_band") == "HIGH"),
    }
    totals = store.read(SNAPSHOT_REPORTS).groupBy(file_keys)
    totals = totals.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    current_snapshots = store.read(CURRENT_SNAPSHOTS).select(
        *file_keys, lit(True).alias("is_current")
    )
    is_built = col("outcome") == BUILT
    return (
        store.read(OUTCOMES)
        .join(totals, file_keys, "left")
        .join(current_snapshots, file_keys, "left")
        .select(
            "office_id",
            "file_name",
            "outcome",
            when(is_built, col("as_of")).alias("as_of"),
            *[when(is_built, zeroifnull(name)).alias(name) for name in count_exprs],
            col("is_current").isNotNull().alias("is_current"),
        )
    )


def _materialize_facility_files(facility_csvs: DataFrame) -> ValidatedFacilityFiles:
    facility_files = validate_files(facility_csvs)
    return ValidatedFacilityFiles(
        *[
            materialize_by_bucket(df, "office_id")
            for df in (facility_files.verdicts, facility_files.facilities)
        ]
    )


def _build_report_writes(
    facility_files: ValidatedFacilityFiles, snapshots: DataFrame
) -> list[TableWrite]:
    """Score a batch and build its writes. Only facilities of the batch's offices are shuffled."""
    micro_batch = MicroBatch.of(
        with_bucket(
            summarize_snapshots(alert_rules.validate_snapshots(snapshots)), "office_id"
        )
    )
    filtered_dfs = (
        micro_batch.among(df, ["office_id"])
        for df in (facility_files.verdicts, facility_files.facilities)
    )
    scored = score_snapshots(
        micro_batch.rows,
        ValidatedFacilityFiles(*[df.drop("bucket") for df in filtered_dfs]),
    )
    error = col("error_code")
    outcome = when(error == col("file_error"), "invalid_facility_file").otherwise(error)
    outcomes = scored.built.union(scored.refused).withColumn("outcome", outcome)
    return [
        SNAPSHOT_REPORTS.append(scored.reports),
        REJECTED_SNAPSHOTS.append(scored.refused),
        CURRENT_SNAPSHOTS.upsert(scored.built),
        OUTCOMES.append(outcomes.fillna({"outcome": BUILT})),
    ]


def read_current_reports(store: Store) -> DataFrame:
    """Return reports for each office's latest valid snapshot, pruning other date partitions."""
    current_snapshots = broadcast_if_small(store.read(CURRENT_SNAPSHOTS))
    reports = store.read(
        SNAPSHOT_REPORTS, SNAPSHOT_REPORTS.partitions_of(current_snapshots)
    )
    return reports.join(current_snapshots, ["office_id", "file_id"], "left_semi").drop(
        "file_name"
    )
