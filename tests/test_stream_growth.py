"""Tests that streams process growing tables incrementally, at a cost proportional to the new data."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from stormstock.plans import get_named_queries, sql
from stormstock.sources.store import Store
from stormstock.sources.tables import TABLE_SCHEMAS, Tables
from stormstock.streaming.catalog import JOBS
from tests.support import brute_force
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    run_sql,
    settings,
    collect_tuples,
)
from tests.support.inputs import (
    SINGLE_DEPOT_CSV,
    make_alert,
    count,
    document,
    facility,
    make_snapshot,
)

STREAMING_QUERIES = [name for name in get_named_queries() if name.endswith("_stream")]
STREAM_SOURCE_TABLES = {table for job in JOBS.values() for table in job.followed}
# These tables grow by full overwrite. The others are directories that get a new part file.
REWRITTEN_TABLES = {"alert_responses", "stock_counts"}
NUM_LOCATIONS = 400


@pytest.fixture(scope="module")
def reruns(spark, awkward_dir, tmp_path_factory):
    """Map each stream to its last batch ID on half the data and its result after a rerun on all of it."""
    root = tmp_path_factory.mktemp("growing")
    input_dir = root / "data"
    shutil.copytree(
        awkward_dir,
        input_dir,
        ignore=lambda *_: [f"{name}.parquet" for name in STREAM_SOURCE_TABLES],
    )

    def write_increment(part_index: int) -> None:
        for table in STREAM_SOURCE_TABLES:
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
            path = input_dir / f"{table}.parquet"
            new_rows = rows.take(list(range(part_index, len(rows), 2)))
            if table in REWRITTEN_TABLES:
                pq.write_table(rows if part_index else new_rows, path)
            else:
                path.mkdir(exist_ok=True)
                pq.write_table(new_rows, path / f"part-{part_index}.parquet")

    def run_query(name: str):
        return get_named_queries()[name](
            spark.newSession(), str(input_dir), str(root / name)
        )

    with ThreadPoolExecutor(5) as pool:
        write_increment(0)
        list(pool.map(run_query, STREAMING_QUERIES))
        batch_ids = [
            Store(spark, root / name).notes.get("batch_id")
            for name in STREAMING_QUERIES
        ]
        write_increment(1)
        return dict(
            zip(
                STREAMING_QUERIES,
                zip(batch_ids, pool.map(run_query, STREAMING_QUERIES)),
            )
        )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_incremental_rerun_matches_full_recompute(reruns, awkward_dir, name):
    if name in sql.list_statement_names():
        expected = collect_tuples(run_sql(awkward_dir, sql.statement(name)))
    else:
        expected = getattr(brute_force, name)(awkward_dir)
    assert_same_rows(reruns[name][1], expected)


@pytest.mark.parametrize("name", ["feed_outages_stream", "county_alert_windows_stream"])
def test_single_file_sources_are_split_into_multiple_batches(reruns, name):
    assert reruns[name][0] == 2


def count_shuffled_rows(spark, action) -> int:
    """Run an action and return the total shuffle records written across its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = int(jvm_context.dagScheduler().nextStageId())
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, int(jvm_context.dagScheduler().nextStageId()))
    # Some stages may be missing: Spark evicts skipped stages from the status store first.
    retained_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in retained_ids
    )


@pytest.mark.parametrize("job", ["windows", "shortages", "live-risk", "office-reports"])
def test_single_row_batch_shuffles_only_affected_location_and_is_stateless(
    spark, tmp_path, job
):
    def write_input_files(file_stem: str, locations: range, hour_offset: int) -> None:
        ids = {
            location: hour_offset * NUM_LOCATIONS + location for location in locations
        }
        rows_by_table = {
            "county_alerts": [
                make_alert(f"a{hour_offset}", hour_offset, county=f"{n:05d}")
                for n in locations
            ],
            "stock_counts": [
                count(ids[n], f"D{n}", hour_offset + 2, 0) for n in locations
            ],
            "snapshot_files": [
                make_snapshot(ids[n], n, hour_offset, document()) for n in locations
            ],
        }
        if not hour_offset:
            rows_by_table["facilities"] = [
                facility(f"D{n}", county=f"{n:05d}") for n in locations
            ]
            rows_by_table["facility_files"] = [(n, SINGLE_DEPOT_CSV) for n in locations]
            rows_by_table["report_runs"] = []
        for table, rows in rows_by_table.items():
            (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(TABLE_SCHEMAS[table], rows), table_dir / "_landing"
            )
            (table_dir / "_landing").rename(table_dir / f"{file_stem}.parquet")

    def process_single_row() -> None:
        write_input_files("late", range(1), 1)
        # The first call may return after a file listing that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    write_input_files("all", range(NUM_LOCATIONS), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query = JOBS[job].follow(
            Tables(spark, str(tmp_path)), tmp_path / "out", "0.1 seconds"
        )
        try:
            query.processAllAvailable()
            assert (
                0 < count_shuffled_rows(spark, process_single_row) < NUM_LOCATIONS / 8
            )
            assert not query.lastProgress["stateOperators"]
        finally:
            query.stop()
