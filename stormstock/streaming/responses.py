"""Streaming jobs for alert service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormstock.jobs.archive import ingest_writes
from stormstock.operators.responses import (
    filter_failed_requests,
    validate_responses,
    merge_outages,
    failures_to_outages,
)
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table, TableWrite
from stormstock.streaming import runner

FAILURES = Table(
    "failures",
    "response_id bigint, office_id bigint, requested_at timestamp, http_status int",
    partition="to_date(requested_at)",
)
OUTAGES = Table(
    "outages",
    "office_id bigint, first_failure_at timestamp, last_failure_at timestamp, "
    "failure_count bigint, unanswered_count bigint",
    merge=merge_outages,
)


def archive_responses(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write responses to the raw archive with the same rules and format as the batch ingest."""
    store = Store(responses.sparkSession, folder)
    validated = validate_responses(responses)
    return runner.start(
        validated, store, lambda batch, _: ingest_writes(batch, store), interval
    )


def track_outages(
    responses: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each office's outages. A late-arriving failure may merge two outages into one."""
    store = Store(responses.sparkSession, folder)

    def build_writes(failures: DataFrame, _: int) -> list[TableWrite]:
        # A redelivered response is an exact duplicate, so only its date partition needs checking.
        stored_failures = store.read(FAILURES, FAILURES.partitions_of(failures))
        new_failures = checkpoint(
            failures.distinct().join(stored_failures, "response_id", "left_anti")
        )
        return [
            FAILURES.append(new_failures),
            OUTAGES.upsert(failures_to_outages(new_failures)),
        ]

    return runner.start(
        filter_failed_requests(responses), store, build_writes, interval
    )
