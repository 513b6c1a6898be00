"""Test streaming jobs with late data, redeliveries and restarts. Invalid inputs are synthetic."""

from __future__ import annotations

import os
import time
import uuid
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from stormstock.errors import InvalidInput
from stormstock.jobs import archive, snapshot_reports
from stormstock.plans.streams import feed_outages_stream
from stormstock.sources import raw_files
from stormstock.sources.feeds import read_feed
from stormstock.sources.store import Store
from stormstock.sources.tables import TABLE_SCHEMAS, Tables
from stormstock.streaming import alerts, counts, responses, snapshots
from stormstock.streaming.catalog import JOBS
from tests.support.failures import stopped_at_commit
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    hour,
    collect_tuples,
)
from tests.support.inputs import (
    COUNTY,
    SINGLE_DEPOT_CSV,
    make_alert,
    create_alerts_df,
    count,
    document,
    create_facilities_df,
    facility,
    create_facility_files_df,
    feature,
    file_name,
    make_response,
    make_snapshot,
    create_snapshots_df,
)


class FileStreamSource:
    """A directory-backed streaming source that tests write to one Parquet file at a time."""

    def __init__(self, spark, base_dir, table_name):
        self.schema = TABLE_SCHEMAS[table_name]
        self.folder = base_dir / f"{table_name}.parquet"
        self.folder.mkdir()
        self.stream = read_feed(spark, table_name, self.folder)

    def land(self, *rows):
        staging_path = self.folder / "_landing"
        pq.write_table(create_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4()}.parquet")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def run(start_query):
    start_query().awaitTermination()


def run_with_injected_failures(start_query):
    """Fail the batch just before its commit, then just after it, then run to completion."""
    for after_commit in (False, True):
        with stopped_at_commit(1, after_commit):
            run(start_query)
    run(start_query)


def test_archive_deduplicates_documents(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "alert_responses")
    source.land(
        make_response(2, 0), make_response(3, 1), make_response(9, 2, status=500)
    )
    run(lambda: responses.archive_responses(source.stream, out))
    source.land(
        make_response(1, 0),
        make_response(4, 1),
        make_response(3, 1),
        make_response(9, 2, status=500),
    )
    run_with_injected_failures(lambda: responses.archive_responses(source.stream, out))
    store = Store(spark, out)
    assert_same_rows(archive.documents(store).select("response_id"), [(2,), (4,)])
    assert store.read(archive.REJECTED_RESPONSES).count() == 1


def test_late_failure_merges_outages_and_redelivery_is_deduplicated(
    spark, tmp_path, out
):
    source = FileStreamSource(spark, tmp_path, "alert_responses")
    source.land(
        make_response(1, 0, None),
        make_response(2, 24, 503),
        make_response(3, 36.01, 503),
        make_response(4, 30),
    )
    run(lambda: responses.track_outages(source.stream, out))
    assert Store(spark, out).read(responses.OUTAGES).count() == 3
    source.land(make_response(5, 12, 429), make_response(1, 0, None))
    run_with_injected_failures(lambda: responses.track_outages(source.stream, out))
    assert_same_rows(
        Store(spark, out).read(responses.OUTAGES),
        [(1, hour(0), hour(24), 3, 1), (1, hour(36.01), hour(36.01), 1, 0)],
    )


def test_snapshots_are_loaded_exactly_once(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "snapshot_files")
    source.land(make_snapshot(1, 1, 12, document(feature(), 7)))
    run_with_injected_failures(
        lambda: snapshots.normalize_snapshots(source.stream, out)
    )
    source.land(make_snapshot(2, 1, 0, document()), make_snapshot(3, 1, 1, "{"))
    run(lambda: snapshots.normalize_snapshots(source.stream, out))
    assert_same_rows(
        snapshots.read_load_log(Store(spark, out)).drop("office_id", "retrieved_at"),
        [(1, 1, 1, "partial"), (2, 0, 0, "loaded"), (3, 0, 1, "refused")],
    )


def test_only_newer_valid_snapshot_replaces_current_report(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "snapshot_files")
    storm_document = document(feature())

    def start_query():
        return snapshots.refresh_reports(
            source.stream, create_facility_files_df(spark, {1: SINGLE_DEPOT_CSV}), out
        )

    def collect_current_reports():
        return collect_tuples(
            snapshots.read_current_reports(Store(spark, out)).select(
                "file_id", "risk_score"
            )
        )

    source.land(make_snapshot(1, 1, 12, storm_document))
    run(start_query)
    source.land(
        make_snapshot(2, 1, 0, document()), make_snapshot(3, 1, 24, storm_document[:-1])
    )
    run_with_injected_failures(start_query)
    assert collect_current_reports() == [(1, 60.0)]
    source.land(make_snapshot(4, 1, 18, document()))
    run(start_query)
    assert collect_current_reports() == [(4, 30.0)]
    store = Store(spark, out)
    assert_same_rows(
        store.read(snapshots.SNAPSHOT_REPORTS).select("file_id"), [(1,), (2,), (4,)]
    )
    assert_same_rows(
        store.read(snapshots.REJECTED_SNAPSHOTS).select("error_code"),
        [("invalid_json",)],
    )


def test_raw_file_stream_matches_batch_replay_across_restarts(spark, tmp_path, out):
    raw_dir = tmp_path / "raw"
    facility_files_df = create_facility_files_df(spark, {1: SINGLE_DEPOT_CSV, 2: "id"})

    def start_query():
        return snapshots.watch_raw_folders(raw_dir, facility_files_df, out)

    initial_snapshots = make_snapshot(1, 1, 12, document(feature())), make_snapshot(
        2, 1, 24, ""
    )
    raw_files.write_snapshots(create_snapshots_df(spark, *initial_snapshots), raw_dir)
    run(start_query)
    late_snapshots = [
        make_snapshot(office_id, office_id, 0, document()) for office_id in (1, 2, 3)
    ]
    raw_files.write_snapshots(create_snapshots_df(spark, *late_snapshots), raw_dir)
    os.utime(raw_dir / "office_id=1" / file_name(0), (0, 0))
    (raw_dir / "office_id=1" / "alerts_leftover.tmp").touch()
    run_with_injected_failures(start_query)

    store = Store(spark, out)
    assert_same_rows(
        snapshots.read_build_log(store),
        [
            (1, file_name(0), "built", hour(0), 1, 0, 0, False),
            (1, file_name(12), "built", hour(12), 1, 1, 1, True),
            (1, file_name(24), "invalid_json", *[None] * 4, False),
            (2, file_name(0), "invalid_facility_file", *[None] * 4, False),
            (3, file_name(0), "no_facility_file", *[None] * 4, False),
        ],
    )
    batch_store = snapshot_reports.replay(
        raw_files.read_snapshots(spark, raw_dir), facility_files_df, tmp_path / "b"
    )
    for table in (snapshots.SNAPSHOT_REPORTS, snapshots.REJECTED_SNAPSHOTS):
        assert_same_rows(store.read(table), collect_tuples(batch_store.read(table)))


def test_backfill_lists_raw_folders_once_and_logs_every_empty_file(
    spark, tmp_path, out
):
    raw_dir = tmp_path / "raw"
    facility_files_df = create_facility_files_df(spark, {1: SINGLE_DEPOT_CSV})
    snapshot_rows = [
        make_snapshot(i, 1, i, "" if i % 2 else document()) for i in range(4)
    ]
    raw_files.write_snapshots(create_snapshots_df(spark, *snapshot_rows), raw_dir)
    with mock.patch.object(
        raw_files, "empty_snapshots", wraps=raw_files.empty_snapshots
    ) as listing_spy:
        run(
            lambda: snapshots.watch_raw_folders(
                raw_dir, facility_files_df, out, files_per_batch=2
            )
        )

    store = Store(spark, out)
    assert store.notes["batch_id"] == 1 and listing_spy.call_count == 1
    assert_same_rows(
        snapshots.read_build_log(store).select("file_name", "outcome"),
        [(file_name(i), "invalid_json" if i % 2 else "built") for i in range(4)],
    )


def test_checkpoint_omits_raw_file_names_and_deleted_file_is_skipped(
    spark, tmp_path, out
):
    raw_dir = tmp_path / "raw"
    facility_files_df = create_facility_files_df(spark, {1: SINGLE_DEPOT_CSV})
    snapshot_rows = [make_snapshot(i, 1, i, document()) for i in range(20)]
    raw_files.write_snapshots(create_snapshots_df(spark, *snapshot_rows), raw_dir)
    # Fail before the file paths are queued, then after queuing but before their batch commits.
    for commit_number in (1, 2):
        with stopped_at_commit(commit_number):
            run(lambda: snapshots.watch_raw_folders(raw_dir, facility_files_df, out))
    (raw_dir / "office_id=1" / file_name(0)).unlink()
    run_with_injected_failures(
        lambda: snapshots.watch_raw_folders(raw_dir, facility_files_df, out)
    )

    assert_same_rows(
        snapshots.read_build_log(Store(spark, out)).select("file_name", "outcome"),
        [(file_name(i), "built") for i in range(1, 20)],
    )
    source_log = "".join(
        log_file.read_text() for log_file in Path(out).glob("_stream/sources/0/[0-9]*")
    )
    assert source_log.count('"path"') == 1 and "alerts_" not in source_log


def test_interval_trigger_ingests_raw_files_on_arrival(spark, tmp_path, out):
    raw_dir = tmp_path / "raw"
    facility_files_df = create_facility_files_df(spark, {1: SINGLE_DEPOT_CSV})
    with pytest.raises(InvalidInput, match="Path does not exist"):
        snapshots.watch_raw_folders(raw_dir, facility_files_df, out, "1 second")

    raw_dir.mkdir()
    query = snapshots.watch_raw_folders(raw_dir, facility_files_df, out, "1 second")
    try:
        for i, content in enumerate([document(), ""]):
            raw_files.write_snapshots(
                create_snapshots_df(spark, make_snapshot(i, 1, i, content)), raw_dir
            )
            deadline = time.monotonic() + 180
            while Store(spark, out).notes.get("batch_id") != i:
                assert time.monotonic() < deadline and not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert query.exception() is None and not spark.streams.active
    assert_same_rows(
        snapshots.read_build_log(Store(spark, out)).select("file_name", "outcome"),
        [(file_name(0), "built"), (file_name(1), "invalid_json")],
    )


def test_late_row_updates_notice_without_issuing_duplicate(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "county_alerts")
    facilities_df = create_facilities_df(
        spark, facility("short"), facility("stocked", 99)
    )
    source.land(
        make_alert("a1", 24),
        make_alert("over", 24, end=23),
        make_alert("elsewhere", 24, county="02002"),
    )
    run(lambda: alerts.issue_notices(source.stream, facilities_df, out))
    source.land(
        make_alert("a1", 12, 4),
        make_alert("a1", 0, 2),
        make_alert("coming", 24, start=99),
    )
    run_with_injected_failures(
        lambda: alerts.issue_notices(source.stream, facilities_df, out)
    )
    assert_same_rows(
        Store(spark, out).read(alerts.NOTICES),
        [
            ("a1", COUNTY, hour(12), 4, 2, 1, 0),
            ("coming", COUNTY, hour(24), 3, 2, 1, 1),
        ],
    )


def test_late_row_recomputes_only_affected_windows(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "county_alerts")
    source.land(make_alert("a1", 12, 1), make_alert("a2", 240, 2))
    run(lambda: alerts.track_windows(source.stream, out))
    initial_dirs = Store(spark, out).folders(alerts.WINDOWS)
    source.land(
        make_alert("a1", 23, 3),
        make_alert("a3", 23, 1),
        make_alert("not yet", 23, start=30),
    )
    run_with_injected_failures(lambda: alerts.track_windows(source.stream, out))
    store = Store(spark, out)
    *existing_dirs, new_dir = store.folders(alerts.WINDOWS)
    assert existing_dirs == initial_dirs and spark.read.parquet(new_dir).count() == 2
    assert_same_rows(
        store.read(alerts.WINDOWS).drop("window_end", "county_fips"),
        [
            (hour(0), 2, 1, 3),
            (hour(12), 2, 1, 3),
            (hour(228), 1, 0, 2),
            (hour(240), 1, 0, 2),
        ],
    )


def test_older_stock_count_does_not_overwrite_newer_score(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "stock_counts")
    static_dfs = (
        create_facilities_df(spark, *map(facility, ["D1", "D2", "D3"])),
        create_alerts_df(spark, make_alert("a1", 0)),
    )
    source.land(count(1, "D1", 10, 0), count(2, "unknown", 10, 0))
    run(lambda: counts.rescore_facilities(source.stream, *static_dfs, out))
    source.land(count(3, "D1", 5, 99), count(4, "D2", 5, 99), count(5, "D3", 5, -1))
    run_with_injected_failures(
        lambda: counts.rescore_facilities(source.stream, *static_dfs, out)
    )
    source.land(count(6, "D2", 5, 30))
    run(lambda: counts.rescore_facilities(source.stream, *static_dfs, out))
    assert_same_rows(
        Store(spark, out)
        .read(counts.LIVE_RISK)
        .select("facility_id", "count_id", "risk_score"),
        [("D1", 1, 90.0), ("D2", 6, 45.0), ("D3", None, 60.0)],
    )


def test_counts_and_alerts_join_regardless_of_arrival_order(spark, tmp_path, out):
    count_source, alert_source = (
        FileStreamSource(spark, tmp_path, table)
        for table in ("stock_counts", "county_alerts")
    )
    facilities_df = create_facilities_df(spark, facility("D1"))

    def start_query():
        return counts.match_shortages(
            count_source.stream, alert_source.stream, facilities_df, out
        )

    count_source.land(
        count(1, "D1", 18, 5), count(2, "D1", 30, 5), count(3, "D1", 30.01, 5)
    )
    alert_source.land(make_alert("a2", 100))
    run(start_query)
    count_source.land(
        count(4, "D1", 101, 5), count(5, "D1", 101, 40), count(1, "D1", 18, 5)
    )
    alert_source.land(make_alert("a1", 18))
    run_with_injected_failures(start_query)
    alert_source.land(make_alert("a3", 100, 4, start=101, end=101))
    run(start_query)
    matches_df = Store(spark, out).read(counts.SHORTAGES_UNDER_ALERT)
    assert_same_rows(
        matches_df.select("count_id", "highest_severity_rank"), [(1, 3), (2, 3), (4, 4)]
    )


def test_job_with_interval_trigger_keeps_ingesting_new_files(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "alert_responses")
    query = JOBS["outages"].follow(
        Tables(spark, str(tmp_path)), out, "100 milliseconds"
    )
    try:
        for failure_count in (1, 2):
            source.land(make_response(failure_count, failure_count, 503))
            # The first call may return after a directory listing that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
            outages_df = Store(spark, out).read(responses.OUTAGES)
            assert (
                collect_tuples(outages_df.select("failure_count")) == [(failure_count,)]
                and query.isActive
            )
    finally:
        query.stop()


def test_replay_uses_multiple_batches_and_is_idempotent(spark, awkward_dir, tmp_path):
    multi_file_tables = Tables(spark, str(tmp_path))
    responses_df = Tables(spark, awkward_dir)["alert_responses"]
    responses_df.repartition(6).write.parquet(multi_file_tables.path("alert_responses"))
    expected = collect_tuples(feed_outages_stream(spark, awkward_dir, tmp_path / "cut"))
    for data_dir, output_dir in [
        (awkward_dir, tmp_path / "cut"),
        (multi_file_tables.folder, tmp_path / "in place"),
    ]:
        assert_same_rows(feed_outages_stream(spark, data_dir, output_dir), expected)
        assert Store(spark, output_dir).notes["batch_id"] == 2
