"""Helpers for sizing tasks, running jobs concurrently and shipping code to executors."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    spark_partition_id,
    xxhash64,
)

from stormstock.session import SLICE_ROWS

_KEYS_PER_SAMPLE = 64


def estimate_task_count(spark: SparkSession, output_rows: int) -> int:
    """Estimate the number of tasks for a stage that produces ``output_rows`` rows.

    Adaptive query execution sizes tasks by their input, which is misleading when rows fan out.
    """
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(max_tasks, math.ceil(output_rows / SLICE_ROWS.of(spark))))


def benefits_from_partial_aggregation(
    source_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Estimate whether map-side aggregation by ``keys`` leaves under a third of the rows.

    If so, shuffling the reduced data twice is clearly cheaper than shuffling all rows once. This
    only selects between two equivalent plans, so it is estimated by sampling on the first key,
    which should have high cardinality. Only the key columns are read.
    """
    sample_df = source_df.filter(xxhash64(keys[0]) % _KEYS_PER_SAMPLE == 0)
    keys_with_partition = sample_df.select(*keys, spark_partition_id().alias("_task"))
    distinct_groups = approx_count_distinct(xxhash64("_task", *keys))
    row_count, group_count = keys_with_partition.agg(
        count("*"), distinct_groups
    ).first()
    return 3 * group_count < row_count


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
