"""Tests for the CSV reports and views that builds publish for other tools and sessions."""

from __future__ import annotations

import csv
from unittest import mock

import pytest

from stormstock.errors import InvalidInput
from stormstock.jobs import national, office_reports, report_cycle, risk_view
from stormstock.operators import risk
from stormstock.operators.stock import History
from stormstock.plans import builds
from stormstock.schemas import FACILITY_ROWS
from stormstock.sources.store import Store
from tests.support.failures import stopped_at_commit
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tests.support.inputs import (
    SINGLE_DEPOT_CSV,
    make_alert,
    create_alerts_df,
    make_calendar,
    count,
    create_stock_counts_df,
    document,
    create_facilities_df,
    facility,
    create_facility_files_df,
    feature,
    make_snapshot,
    create_snapshots_df,
)


def read_records(path) -> list[dict]:
    records = []
    for file in sorted(path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def rank_key(record: dict) -> tuple:
    return (
        int(record.get("office_id", 0)),
        -float(record["risk_score"]),
        record["facility_id"],
    )


@pytest.mark.parametrize(
    "query, path",
    [
        (builds.export_ranked_csv, "national_report"),
        (builds.build_with_quarantine, "reports/national_report"),
        (builds.build_risk_report, "reports/office_report"),
        (builds.ingest_and_build, "reports/office_report"),
    ],
)
def test_rerun_does_not_duplicate_report_rows(
    spark, awkward_dir, tmp_path, query, path
):
    expected = sorted(
        map(rank_key, collect_dicts(query(spark, awkward_dir, str(tmp_path))))
    )
    query(spark, awkward_dir, str(tmp_path))
    assert expected and list(map(rank_key, read_records(tmp_path / path))) == expected


def test_failed_export_preserves_previous_report_and_unrelated_files(spark, tmp_path):
    def export(facility_id, path):
        facilities = create_facilities_df(spark, facility(facility_id))
        national.export_report(
            risk.facility_risk(facilities, create_alerts_df(spark)), path
        )

    (tmp_path / "notes.txt").write_text("mine")
    export("old", tmp_path / "report")
    with stopped_at_commit(1):
        export("new", tmp_path / "report")
    for conflicting_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InvalidInput, match="other than a report"):
            export("new", conflicting_path)
    assert [record["facility_id"] for record in read_records(tmp_path / "report")] == [
        "old"
    ]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_national_view_reflects_subsequent_builds(spark, tmp_path):
    def rebuild(session, facility_id, severity_rank):
        alerts = create_alerts_df(session, make_alert("a1", 0, severity_rank))
        facilities = create_facilities_df(session, facility(facility_id))
        national.CuratedTables(session, tmp_path).rebuild(
            alerts, facilities, make_calendar(0)
        )

    rebuild(spark, "first", 4)
    view = national.CuratedTables(spark, tmp_path).publish_view("national")
    rebuild(spark.newSession(), "second", 1)
    result_df = spark.sql("SELECT facility_id, highest_severity FROM national")
    assert collect_tuples(result_df) == [
        ("second", "Minor")
    ] and "ExistingRDD" not in get_physical_plan(result_df)
    # Simulate a build in another Spark application, which cannot refresh this one's views.
    with mock.patch.object(risk_view, "renew"):
        rebuild(spark, "third", 3)
    assert collect_tuples(view.exposed("CRITICAL", 3).select("facility_id")) == [
        ("third",)
    ]


def test_office_view_reflects_subsequent_builds(spark, tmp_path):
    def build(session, content):
        snapshots = create_snapshots_df(session, make_snapshot(1, 1, 0, content))
        files = create_facility_files_df(session, {1: SINGLE_DEPOT_CSV})
        office_reports.build(
            snapshots, files, tmp_path / "tables", tmp_path / "reports"
        )

    build(spark, document(feature()))
    office_reports.publish_risk_view(Store(spark, tmp_path / "tables"), "offices")
    build(spark.newSession(), document())
    assert collect_tuples(spark.sql("SELECT highest_severity FROM offices")) == [
        ("None",)
    ]


def test_report_cycle_returns_changes_and_quarantines_invalid_input(spark, tmp_path):
    existing_df = create_facilities_df(
        spark, *map(facility, ["closed", "restocked", "struck"])
    )
    counts = create_stock_counts_df(
        spark, count(1, "restocked", 1, 99), count(2, "closed", 1, 5)
    )
    alerts = create_alerts_df(
        spark, make_alert("a1", 0, 4), make_alert("a2", 12, 2), make_alert("a3", 24, 2)
    )
    incoming = [facility("restocked", "many"), facility("struck", 0), facility("", 10)]
    rows = [(row_id, *map(str, values)) for row_id, values in enumerate(incoming)]
    inputs = History(existing_df, counts, alerts, make_calendar(0, 12, 24)), create_df(
        spark, FACILITY_ROWS, rows
    )
    targets = report_cycle.PublishTargets(
        tmp_path / "tables", "cycled", tmp_path / "report"
    )
    for _ in range(2):
        assert_same_rows(
            report_cycle.run_cycle(*inputs, targets),
            [
                ("closed", 1, 50.0, "MEDIUM", None, None, None, "removed"),
                ("restocked", 2, 50.0, "MEDIUM", 3, 20.0, "LOW", "lowered"),
                ("struck", 3, 50.0, "MEDIUM", 1, 80.0, "HIGH", "raised"),
                ("", None, None, None, 2, 65.0, "HIGH", "added"),
            ],
        )
    published_ids = [
        record["facility_id"] for record in read_records(tmp_path / "report")
    ]
    assert published_ids == ["struck", "", "restocked"]
    store = Store(spark, tmp_path / "tables")
    assert collect_tuples(
        store.read(report_cycle.REJECTED_RECORDS).select("row_id")
    ) == [(0,)]
    assert collect_tuples(
        store.read(report_cycle.REJECTED_COUNTS).select("count_id")
    ) == [(2,)]
