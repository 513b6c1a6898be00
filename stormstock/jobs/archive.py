"""Raw archive of accepted alert documents, stored in full and keyed by office and file name.

The documents table is append-only and partitioned by the date in the file name. In the rare case
that a later response from the same second supersedes a document, a tombstone is written to a small
side table. Ingestion therefore never rewrites documents, and reads don't shuffle them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from stormstock.functions.times import snapshot_name
from stormstock.operators.responses import validate_responses
from stormstock.operators.snapshots import is_regular_snapshot
from stormstock.scale.staging import StagedTable, broadcast_if_small
from stormstock.sources.store import Store, Table, TableWrite

_DOCUMENT_KEY = ["office_id", "file_name"]
# Tiebreaker greater than any batch row id, so a redelivery never replaces the stored document.
_STORED_COPY = 2**63 - 1

# The three response columns are null for files imported from an older archive.
DOCUMENTS = Table(
    "documents",
    "office_id bigint, file_name string, response_id bigint, requested_at timestamp, "
    "alert_count bigint, content string",
    partition="concat('day', regexp_extract(file_name, '^alerts_([0-9]{8})T', 1))",
)
REPLACED = Table("replaced", "office_id bigint, file_name string, response_id bigint")
REJECTED_RESPONSES = Table(
    "refused_responses",
    "response_id bigint, office_id bigint, requested_at timestamp, http_status int, "
    "refusal string, body string",
    merge=lambda df: df.distinct(),
)


def documents(archive: Store, days: Collection[str] | None = None) -> DataFrame:
    """Read the current document per office and file name, optionally limited to ``days``."""
    stored_df = archive.read(DOCUMENTS, days)
    tombstones = archive.read(REPLACED)
    join_condition = [
        stored_df[name].eqNullSafe(tombstones[name]) for name in tombstones.columns
    ]
    return stored_df.join(tombstones, join_condition, "left_anti")


def read_latest_documents(archive: Store) -> DataFrame:
    """Read each office's latest document, using a nonstandard file name only as a fallback.

    The keys are resolved first, so content is read only from the day partitions that contain them.
    """
    latest_name = F.max(struct(is_regular_snapshot(), "file_name"))["file_name"].alias(
        "file_name"
    )
    latest_keys = broadcast_if_small(
        documents(archive).groupBy("office_id").agg(latest_name)
    )
    return documents(archive, DOCUMENTS.partitions_of(latest_keys)).join(
        latest_keys, _DOCUMENT_KEY, "left_semi"
    )


def office_totals(archive: Store) -> DataFrame:
    """Return each office's document and alert counts, and its latest file name and response id."""
    return (
        documents(archive)
        .groupBy("office_id")
        .agg(
            count("*").alias("file_count"),
            F.sum("alert_count").alias("alert_count"),
            F.max("file_name").alias("latest_file_name"),
            max_by("response_id", "file_name").alias("latest_response_id"),
        )
    )


def import_snapshots(snapshots: DataFrame, archive: Store) -> None:
    """Import existing snapshot files without validation, skipping keys already in the archive."""
    new_df = snapshots.join(
        archive.read(DOCUMENTS).select(*_DOCUMENT_KEY), _DOCUMENT_KEY, "left_anti"
    )
    null_columns = dict.fromkeys(
        ["response_id", "requested_at", "alert_count"], lit(None)
    )
    archive.commit(DOCUMENTS.append(new_df.withColumns(null_columns)))


@contextmanager
def ingest_writes(judged: DataFrame, archive: Store) -> Iterator[list[TableWrite]]:
    """Yield the archive writes for a batch of ``validate_responses`` rows.

    New and stored documents are deduplicated by office and file name, keeping the latest request
    and breaking ties by highest response id. Ingestion is therefore idempotent and
    order-independent. The batch is staged in columnar format until the context exits, so each
    body is parsed once and the key columns can be read on their own.
    """
    is_accepted = col("refusal").isNull()
    file_name = when(is_accepted, snapshot_name(col("requested_at")))
    priority = _dedup_priority(monotonically_increasing_id())
    batch = StagedTable.of(
        judged.withColumns({"file_name": file_name, "claim": priority}), "responses"
    )
    accepted_df = batch.rows.filter(is_accepted).withColumnRenamed("body", "content")
    stored_df = documents(archive, DOCUMENTS.partitions_of(accepted_df))
    conflicts = broadcast_if_small(_find_key_conflicts(accepted_df, stored_df))
    max_priority = col("best")
    stored_priority = col("incumbent")
    inserts = accepted_df.join(conflicts, _DOCUMENT_KEY, "left").filter(
        max_priority.isNull() | (col("claim") == max_priority)
    )
    tombstones = conflicts.filter(stored_priority < max_priority).select(
        *_DOCUMENT_KEY, "incumbent.response_id"
    )
    try:
        yield [
            DOCUMENTS.append(inserts),
            REPLACED.append(tombstones),
            REJECTED_RESPONSES.upsert(batch.rows.filter(~is_accepted)),
        ]
    finally:
        batch.discard()


def _dedup_priority(tiebreaker: Column) -> Column:
    """Build the dedup sort key; the highest is kept. ``tiebreaker`` orders identical responses."""
    return struct("requested_at", "response_id", tiebreaker.alias("copy"))


def _find_key_conflicts(accepted_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find duplicate keys, with the highest priority (``best``) and any stored one (``incumbent``).

    Conflicts are rare and are detected from the keys alone, which avoids shuffling the documents.
    """
    stored_priority = _dedup_priority(lit(_STORED_COPY))
    return (
        accepted_df.select(*_DOCUMENT_KEY, "claim", lit(None).alias("incumbent"))
        .union(stored_df.select(*_DOCUMENT_KEY, stored_priority, stored_priority))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            count("*").alias("claims"),
            F.max("claim").alias("best"),
            F.max("incumbent").alias("incumbent"),
        )
        .filter(col("claims") > 1)
    )


def ingest(responses: DataFrame, archive_folder: str) -> Store:
    """Archive accepted responses and quarantine rejected ones with their rejection reason."""
    archive = Store(responses.sparkSession, archive_folder)
    with ingest_writes(validate_responses(responses), archive) as writes:
        archive.commit(*writes)
    return archive
