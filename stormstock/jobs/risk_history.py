"""Backfill the national risk history: one row per facility and run, partitioned by run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormstock import schemas
from stormstock.operators import risk
from stormstock.operators.runs import RunCalendar
from stormstock.sources.store import Store, Table

RISK_HISTORY = Table(
    "risk_history",
    f"as_of timestamp, facility_id string, county_fips string, {schemas.RISK_MEASURES}",
    partition="unix_micros(as_of)",
)


def rescore(
    alerts: DataFrame, facilities: DataFrame, runs: RunCalendar, store: Store
) -> None:
    """Score the given runs in one job and overwrite only their partitions."""
    scored = risk.compute_risk_by_run(facilities, alerts, runs)
    store.commit(
        RISK_HISTORY.replace_partitions(scored, set(map(str, runs.micros))),
        scored_runs=sorted({*store.notes.get("scored_runs", []), *runs.micros}),
    )


def backfill(
    alerts: DataFrame,
    facilities: DataFrame,
    runs: RunCalendar,
    folder: str,
    runs_per_job: int = 64,
) -> Store:
    """Score runs missing from the history in batches. An interruption loses at most one batch."""
    store = Store(alerts.sparkSession, folder)
    for batch in runs.without(store.notes.get("scored_runs", [])).increments(
        runs_per_job
    ):
        rescore(alerts, facilities, batch, store)
    return store
