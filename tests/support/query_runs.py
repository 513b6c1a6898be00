"""Run named queries concurrently and capture the physical plan of every step."""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from unittest import mock

import pyarrow as pa

from stormstock.plans import get_named_queries
from stormstock.sources.store import Table
from tests.support.frames import get_physical_plan

# Planning dominates query time on small tables, so several queries can run concurrently.
_MAX_CONCURRENT_QUERIES = 5
_RUN_ID_KEY = "spark.stormstock.tests.runId"


@dataclass(frozen=True)
class QueryRun:
    """A query's output rows and the physical plans of its checkpoints, writes and final result."""

    rows: pa.Table
    plans: list[str]


@contextmanager
def query_runner(spark):
    """Yield a function that submits a query in its own SparkSession with the given settings."""
    plans_by_run = defaultdict(list)

    def record_plan(df):
        plans_by_run[df.sparkSession.conf.get(_RUN_ID_KEY)].append(
            get_physical_plan(df)
        )
        return df

    def run_query(name: str, data_dir: str, settings: dict[str, str]) -> QueryRun:
        session = spark.newSession()
        run_id = uuid.uuid4().hex
        for key, value in {**settings, _RUN_ID_KEY: run_id}.items():
            session.conf.set(key, value)
        return QueryRun(
            record_plan(get_named_queries()[name](session, data_dir)).toArrow(),
            plans_by_run[run_id],
        )

    def submit_query(
        name: str, data_dir: str, settings: dict[str, str]
    ) -> Future[QueryRun]:
        return pool.submit(run_query, name, data_dir, settings)

    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_conformed = Table.conformed
    with (
        mock.patch.object(
            dataframe_class,
            "checkpoint",
            lambda df: original_checkpoint(record_plan(df)),
        ),
        mock.patch.object(
            Table,
            "conformed",
            lambda table, df: record_plan(original_conformed(table, df)),
        ),
    ):
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
        try:
            yield submit_query
        finally:
            pool.shutdown(cancel_futures=True)
