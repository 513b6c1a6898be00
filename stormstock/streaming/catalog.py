"""Registry of streaming jobs and their input tables, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormstock.sources import feeds
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from stormstock.streaming import alerts, counts, responses, snapshots


@dataclass(frozen=True)
class StreamingJob:
    """A job's entry point, its streaming source tables and the static inputs read at startup."""

    start: Callable[..., StreamingQuery]
    followed: Sequence[str]
    static: Sequence[Callable[[Tables], DataFrame]] = ()

    def follow(
        self, tables: Tables, folder: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming from the tables' folders. Keeps running if ``interval`` is set."""
        streams = [
            feeds.read_feed(tables.spark, name, tables.path(name))
            for name in self.followed
        ]
        return self.start(
            *streams, *[read(tables) for read in self.static], folder, interval
        )

    def catch_up(self, tables: Tables, folder: str) -> Store:
        """Backfill from the tables' current contents in micro-batches; return the output store."""
        streams = [feeds.replay(tables, name, folder) for name in self.followed]
        self.start(
            *streams, *[read(tables) for read in self.static], folder
        ).awaitTermination()
        return Store(tables.spark, folder)


_GET_FACILITIES = itemgetter("facilities")

JOBS = {
    "archive": StreamingJob(responses.archive_responses, ["alert_responses"]),
    "outages": StreamingJob(responses.track_outages, ["alert_responses"]),
    "alert-records": StreamingJob(snapshots.normalize_snapshots, ["snapshot_files"]),
    "office-reports": StreamingJob(
        snapshots.refresh_reports, ["snapshot_files"], [itemgetter("facility_files")]
    ),
    "notices": StreamingJob(alerts.issue_notices, ["county_alerts"], [_GET_FACILITIES]),
    "windows": StreamingJob(alerts.track_windows, ["county_alerts"]),
    "live-risk": StreamingJob(
        counts.rescore_facilities,
        ["stock_counts"],
        [_GET_FACILITIES, Tables.active_alerts],
    ),
    "shortages": StreamingJob(
        counts.match_shortages, ["stock_counts", "county_alerts"], [_GET_FACILITIES]
    ),
}
