"""Replay the archive to rebuild each snapshot's report as of its retrieval time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stormstock import schemas
from stormstock.functions.times import snapshot_time
from stormstock.operators.alert_rules import validate_snapshots
from stormstock.operators.facility_files import validate_files
from stormstock.operators.snapshot_risk import summarize_snapshots, score_snapshots
from stormstock.operators.snapshots import FILE_KEY_COLUMNS, deduplicate_by_file_name
from stormstock.scale.staging import broadcast_if_small
from stormstock.sources.store import Store, Table

SNAPSHOT_REPORTS = Table(
    "snapshot_reports",
    f"office_id bigint, file_id bigint, file_name string, as_of timestamp, {schemas.FACILITY_RISK}",
    partition="to_date(as_of)",
)
REJECTED_SNAPSHOTS = Table(
    "refused_snapshots",
    "file_id bigint, office_id bigint, file_name string, error_code string",
)
REJECTED_FACILITY_FILES = Table(
    "refused_facility_files", "office_id bigint, file_error string"
)

UNKNOWN_SNAPSHOT = "unknown_snapshot"
_SNAPSHOT_KEY = ["office_id", "file_name"]


def replay(
    snapshots: DataFrame,
    facility_csvs: DataFrame,
    folder: str,
    file_id: int | None = None,
) -> Store:
    """Rebuild and replace the report rows of all snapshots, or only of ``file_id`` if given.

    Only the date partitions of the replayed snapshots are rewritten. Rejected snapshots and
    facility files are recorded with their first error.
    """
    if file_id is not None:
        snapshots = snapshots.filter(col("file_id") == file_id)
        facility_csvs = _filter_by_offices(facility_csvs, snapshots)
    return _replay_snapshots(
        snapshots, facility_csvs, snapshots.select("file_id"), folder
    )


def replay_named(
    snapshots: DataFrame, facility_csvs: DataFrame, keys: DataFrame, folder: str
) -> Store:
    """Like ``replay``, but select snapshots by the ``office_id`` and ``file_name`` in ``keys``.

    Keys with no matching snapshot are recorded as rejected. Snapshots with the same key are
    deduplicated, keeping the highest ``file_id``.
    """
    keys = broadcast_if_small(keys.select(_SNAPSHOT_KEY).distinct())
    matched = deduplicate_by_file_name(snapshots.join(keys, _SNAPSHOT_KEY, "left_semi"))
    unmatched = keys.join(matched, _SNAPSHOT_KEY, "left_anti")
    unmatched = unmatched.withColumn("error_code", lit(UNKNOWN_SNAPSHOT))
    return _replay_snapshots(
        matched, _filter_by_offices(facility_csvs, keys), keys, folder, unmatched
    )


def _filter_by_offices(facility_csvs: DataFrame, keys: DataFrame) -> DataFrame:
    office_ids = broadcast_if_small(keys.select("office_id").distinct())
    return facility_csvs.join(office_ids, "office_id", "left_semi")


def _replay_snapshots(
    snapshots: DataFrame,
    facility_csvs: DataFrame,
    keys: DataFrame,
    folder: str,
    unmatched: DataFrame | None = None,
) -> Store:
    """Score the snapshots and replace the stored rows matching ``keys`` with the results."""
    store = Store(snapshots.sparkSession, folder)
    files = validate_files(facility_csvs)
    scored = score_snapshots(summarize_snapshots(validate_snapshots(snapshots)), files)
    rejected = scored.refused.select(*FILE_KEY_COLUMNS, "error_code")
    if unmatched is not None:
        rejected = rejected.unionByName(unmatched, allowMissingColumns=True)
    partitions = SNAPSHOT_REPORTS.partitions_of(
        snapshots.select(snapshot_time(col("file_name")).alias("as_of"))
    )

    reports = _replace_by_key(
        keys, scored.reports, store.read(SNAPSHOT_REPORTS, partitions)
    )
    rejected_snapshots = _replace_by_key(keys, rejected, store.read(REJECTED_SNAPSHOTS))
    rejected_files = _replace_by_key(
        files.verdicts.select("office_id"),
        files.verdicts.filter(col("file_error").isNotNull()),
        store.read(REJECTED_FACILITY_FILES),
    )
    store.commit(
        SNAPSHOT_REPORTS.replace_partitions(reports, partitions),
        REJECTED_SNAPSHOTS.replace(rejected_snapshots),
        REJECTED_FACILITY_FILES.replace(rejected_files),
    )
    return store


def _replace_by_key(
    keys: DataFrame, updates: DataFrame, target: DataFrame
) -> DataFrame:
    """Return ``target`` with the rows matching ``keys`` replaced by ``updates``."""
    return updates.select(target.columns).unionByName(
        target.join(keys, keys.columns, "left_anti")
    )
