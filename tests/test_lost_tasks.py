"""Tests for jobs whose tasks fail midway and are retried, as happens after executor loss."""

from __future__ import annotations

from stormstock.jobs import archive, national
from stormstock.plans import sql
from stormstock.scale.staging import checkpoint_with_size
from stormstock.sources.tables import Tables
from tests.support import brute_force
from tests.support.failures import fail_first_task_attempt
from tests.support.frames import assert_same_rows, run_sql, collect_tuples


def test_task_retry_does_not_inflate_row_count(spark):
    checkpoint = checkpoint_with_size(
        fail_first_task_attempt(spark.range(1000, numPartitions=4))
    )
    assert checkpoint.row_count == checkpoint.rows.count() == 1000


def test_write_retries_do_not_duplicate_curated_rows(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    curated = national.CuratedTables(spark, tmp_path)
    inputs = fail_first_task_attempt(tables["county_alerts"]), fail_first_task_attempt(
        tables["facilities"]
    )
    curated.rebuild(*inputs, tables.latest_run())
    expected = run_sql(awkward_dir, sql.statement("facility_risk"))
    assert_same_rows(spark.table(curated.publish_view().name), collect_tuples(expected))


def test_archive_is_complete_after_task_retries(spark, awkward_dir, tmp_path):
    store = archive.ingest(
        fail_first_task_attempt(Tables(spark, awkward_dir)["alert_responses"]), tmp_path
    )
    archived_df = archive.documents(store).drop("requested_at", "content")
    assert_same_rows(archived_df, brute_force.ingest_alert_archive(awkward_dir))
