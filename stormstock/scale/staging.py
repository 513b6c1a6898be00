"""Helpers for materializing intermediate results and broadcasting them based on measured size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from stormstock.session import BROADCAST_BYTES, new_output_path, get_shared_folder
from stormstock.sources.filesystem import Folder

_BYTES_PER_FIELD = 16
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute one small aggregate over it in the same pass."""
    observation = Observation()
    staged = checkpoint(df.observe(observation, aggregate.alias("value")))
    return staged, observation.get["value"]


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint one loop iteration with accurate size statistics.

    A checkpoint inherits its plan's size estimate. With a self-join in each iteration, the estimate
    is squared every time until query planning stalls. Caching first provides the actual size.
    """
    try:
        return checkpoint(df.cache())
    finally:
        df.unpersist()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@dataclass(frozen=True)
class StagedTable:
    """Rows written as Parquet to a new folder under ``spark.checkpoint.dir``.

    Like a checkpoint they outlive executors, but they are smaller and can be read by column.
    """

    rows: DataFrame
    _folder: str

    @classmethod
    def of(cls, df: DataFrame, label: str) -> StagedTable:
        """Eagerly write ``df`` to a new staging folder."""
        spark = df.sparkSession
        staging_path = new_output_path(spark, label)
        with shuffles_released(spark):
            df.write.parquet(staging_path, compression="zstd")
        return cls(spark.read.schema(df.schema).parquet(staging_path), staging_path)

    def discard(self) -> None:
        """Delete the staging folder created by ``of``. Call only after the last read."""
        parent, _, name = self._folder.rpartition("/")
        Folder(self.rows.sparkSession, parent).remove(name)


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpointed DataFrame with its row count and size in bytes."""

    rows: DataFrame
    row_count: int
    byte_count: int

    @property
    def is_small(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.byte_count <= BROADCAST_BYTES.of(self.rows.sparkSession)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame as the lookup side of a join, with a broadcast hint if small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


def _variable_bytes(field: StructField) -> Column | None:
    data_type = field.dataType
    if isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    ):
        return None
    return coalesce(octet_length(col(field.name).cast("string")), lit(0))


def checkpoint_with_size(df: DataFrame) -> SizedCheckpoint:
    """Checkpoint ``df`` and measure its row count and byte size in the same pass."""
    fixed_size = lit(_BYTES_PER_FIELD * len(df.schema)).cast("long")
    variable_sizes = [
        size for size in map(_variable_bytes, df.schema) if size is not None
    ]
    totals = array(count("*"), zeroifnull(F.sum(sum(variable_sizes, fixed_size))))
    staged, (row_count, byte_count) = checkpoint_with_aggregate(df, totals)
    return SizedCheckpoint(staged, row_count, byte_count)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as the lookup side of a join with a larger, possibly skewed, table.

    Spark can only estimate the size of an aggregate, so this measures it. Within the broadcast
    threshold, the other side isn't shuffled. Above it, both sides are plain shuffles, which is
    the only plan shape where adaptive query execution (AQE) splits a skewed key across tasks.
    """
    return checkpoint_with_size(df).for_join


def with_pushdown_barrier(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Block predicate pushdown on the given columns so that filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into
    the filter. It never does so through a generator.
    """
    other_cols = [name for name in df.columns if name not in expensive_cols]
    return df.select(*other_cols, inline(array(struct(*expensive_cols))))
