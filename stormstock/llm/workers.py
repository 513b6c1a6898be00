"""Helpers for the steps that run in Python on the executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

_BUCKETS_PER_TASK = 4


class WorkerSingleton:
    """An object built once per Python worker from a small broadcast value, reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def sliced(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text``, keeping rows intact."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from slice_by_size(batch, sizes, target_bytes)


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices whose total size, excluding the last row, is less than ``limit``."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def assign_bucket(
    spark: SparkSession, key: Column, num_rows: int, rows_per_bucket: int
) -> Column:
    """Hash each key to a ``bucket`` so that one Python call processes many small groups.

    Buckets hold at most roughly ``rows_per_bucket`` rows, and there are enough of them to balance
    the load across tasks.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        _BUCKETS_PER_TASK * num_partitions, math.ceil(num_rows / rows_per_bucket)
    )
    return pmod(xxhash64(key), lit(num_buckets)).alias("bucket")
