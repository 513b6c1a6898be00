"""Incrementally maintain alert history as versions with validity ranges (SCD Type 2).

Closed versions are immutable, so loads append them and never reread them. Only open versions are
rewritten, so the cost of a load scales with the new runs rather than the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormstock.errors import InvalidInput
from stormstock.operators.alert_changes import is_skewed_alert, extend_versions
from stormstock.operators.runs import RunCalendar
from stormstock.sources.store import Store, Table

VERSIONS = Table(
    "versions",
    "alert_id string, county_fips string, valid_from timestamp, valid_to timestamp, "
    "severity_rank int, effective_at timestamp, expires_at timestamp",
    partition="if(valid_to IS NULL, 'open', 'closed')",
)


def merge_runs(
    alerts: DataFrame, runs: RunCalendar, folder: str, runs_per_load: int = 14
) -> Store:
    """Merge unprocessed runs into the history, oldest first, in batches of ``runs_per_load``.

    Each commit records the loaded runs, so the job is resumable and idempotent. A new run older
    than the latest loaded run raises ``InvalidInput``, since merging it would require
    reopening closed versions.
    """
    store = Store(alerts.sparkSession, folder)
    loaded_runs = store.notes.get("loaded_runs", [])
    pending_runs = runs.without(loaded_runs)
    if loaded_runs and pending_runs.micros and pending_runs.micros[0] < loaded_runs[-1]:
        raise InvalidInput(
            "A new run is older than the history; rebuild it in a new folder."
        )
    is_skewed = is_skewed_alert(alerts, pending_runs)
    for batch in pending_runs.increments(runs_per_load):
        versions_df = extend_versions(
            store.read(VERSIONS, {"open"}), alerts, batch, is_skewed
        )
        loaded_runs = [*loaded_runs, *batch.micros]
        store.commit(
            VERSIONS.replace_partitions(versions_df, {"open"}), loaded_runs=loaded_runs
        )
    return store


def read_versions(store: Store) -> DataFrame:
    """Read all versions. ``valid_to`` is the time of the closing run, or null if still open."""
    return store.read(VERSIONS)
