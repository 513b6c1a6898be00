"""Build and store severe storm tracks: the counties each storm covers at each run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormstock.operators import storms
from stormstock.operators.runs import RunCalendar
from stormstock.sources.store import Store, Table

STORM_TRACKS = Table(
    "storm_tracks",
    "first_as_of timestamp, origin_fips string, as_of timestamp, county_fips string, "
    "highest_severity_rank int",
)


def trace_storms(
    alerts: DataFrame, borders: DataFrame, runs: RunCalendar, folder: str
) -> Store:
    """Recompute and overwrite all tracks, as a later run can merge previously separate storms."""
    store = Store(alerts.sparkSession, folder)
    store.commit(STORM_TRACKS.replace(storms.build_storm_tracks(alerts, borders, runs)))
    return store
