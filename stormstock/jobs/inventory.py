"""Update the facility inventory table from the stock counts that facilities report."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from stormstock import schemas
from stormstock.functions.times import MICROS_PER_DAY
from stormstock.operators import stock
from stormstock.sources.store import Store, Table

INVENTORY = Table(
    "inventory",
    f"{schemas.FACILITIES}, count_id bigint, counted_at timestamp",
    merge=stock.newest_per_facility,
)
REJECTED_COUNTS = Table(
    "refused_counts",
    f"{schemas.STOCK_COUNTS}, reason string",
    merge=lambda df: df.distinct(),
)


def merge_batch(
    counts: DataFrame, facilities: DataFrame, store: Store, **metadata: Any
) -> None:
    """Upsert one batch of stock counts and quarantine rejected rows with their rejection reason.

    The latest count per facility is always kept, so batches can arrive out of order or be replayed.
    """
    updates = stock.with_facility(stock.get_latest_valid_counts(counts), facilities)
    store.commit(
        INVENTORY.append(updates),
        REJECTED_COUNTS.upsert(stock.get_rejected_counts(counts, facilities)),
        **metadata,
    )


def merge_counts(
    counts: DataFrame, facilities: DataFrame, folder: str, days_per_batch: int = 10
) -> Store:
    """Merge stock counts into a stored copy of the facility table, batched by ``received_at``.

    A fingerprint is recorded for each merged batch. A restart skips unchanged batches and
    reprocesses any whose time window has new counts. The table is then compacted to one row
    per facility.
    """
    store = Store(counts.sparkSession, folder)
    if not store.folders(INVENTORY):
        store.commit(INVENTORY.replace(stock.mark_uncounted(facilities)))

    window_micros = days_per_batch * MICROS_PER_DAY
    received_micros = unix_micros("received_at")
    fingerprint = concat_ws(":", count("*"), bit_xor(xxhash64("count_id")))
    # Safe to collect: one row per time window, regardless of how many counts it contains.
    batches = counts.groupBy(
        received_micros - pmod(received_micros, lit(window_micros))
    ).agg(fingerprint)
    merged_batches = store.notes.get("merged_batches", {})
    for start, batch_fingerprint in sorted(batches.collect()):
        if merged_batches.get(str(start)) != batch_fingerprint:
            start_ts, end_ts = (
                timestamp_micros(lit(bound))
                for bound in (start, start + window_micros - 1)
            )
            merged_batches = merged_batches | {str(start): batch_fingerprint}
            batch_df = counts.filter(col("received_at").between(start_ts, end_ts))
            merge_batch(batch_df, facilities, store, merged_batches=merged_batches)
    store.compact(INVENTORY)
    return store
