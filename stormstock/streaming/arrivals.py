"""Helpers for reading only the stored rows that are relevant to a micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, collect_set, lit, pmod

from stormstock.scale.staging import SizedCheckpoint, StagedTable, checkpoint_with_size

_NUM_BUCKETS = 256


def with_bucket(df: DataFrame, key_column: str) -> DataFrame:
    """Add the key's hash ``bucket``. Stored rows are sorted by it to enable data skipping."""
    return df.withColumn("bucket", pmod(F.hash(key_column), lit(_NUM_BUCKETS)))


def materialize_by_bucket(df: DataFrame, key_column: str) -> DataFrame:
    """Materialize a static input once so each micro-batch can read only the buckets it needs."""
    return StagedTable.of(
        with_bucket(df, key_column).sortWithinPartitions("bucket"), "static"
    ).rows


@dataclass(frozen=True)
class MicroBatch:
    """A checkpointed micro-batch with the date partitions and buckets that it affects."""

    batch: SizedCheckpoint
    days: set[str]
    buckets: list[int]

    @classmethod
    def of(cls, df: DataFrame, days_agg: Column | None = None) -> MicroBatch:
        """Checkpoint rows that have a ``bucket``. ``days_agg`` collects their date partitions."""
        observation = Observation()
        days_agg = array(lit("")) if days_agg is None else days_agg
        batch = checkpoint_with_size(
            df.observe(observation, days_agg.alias("days"), collect_set("bucket"))
        )
        days, buckets = observation.get.values() if batch.row_count else ([], [])
        return cls(batch, set(days), sorted(buckets))

    @property
    def rows(self) -> DataFrame:
        """The micro-batch's checkpointed DataFrame."""
        return self.batch.rows

    def among(
        self,
        stored_df: DataFrame,
        join_keys: Sequence[str],
        batch_filter: Column | None = None,
    ) -> DataFrame:
        """Semi-join stored rows to this batch, or to the part of it that matches ``batch_filter``.

        Unmatched stored rows are only shuffled if the batch exceeds the broadcast threshold.
        """
        batch_keys = (
            self.rows if batch_filter is None else self.rows.filter(batch_filter)
        ).select(*join_keys)
        if len(self.buckets) < _NUM_BUCKETS:
            stored_df = stored_df.filter(
                f"bucket IN ({', '.join(map(str, self.buckets)) or 'NULL'})"
            )
        batch_keys = (
            broadcast(batch_keys) if self.batch.is_small else batch_keys.distinct()
        )
        return stored_df.join(batch_keys, list(join_keys), "left_semi")
