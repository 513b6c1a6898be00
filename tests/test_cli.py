"""End-to-end CLI tests using a single-office file layout and synthetic alerts."""

from __future__ import annotations

import csv
import json
from operator import itemgetter
from pathlib import Path

import pytest

from stormstock import cli
from stormstock.plans import get_named_queries
from stormstock.sources import raw_files
from tests.support.frames import assert_same_rows
from tests.support.inputs import (
    HEADER,
    document,
    create_facility_files_df,
    feature,
    file_name,
    make_response,
    create_responses_df,
    make_snapshot,
    create_snapshots_df,
)

# The five fictional facilities from the worked example, whose expected reports are known.
DEPOTS_CSV = f"""{HEADER}
FAC-001,Raleigh Regional Hub,37183,water_cases,900,250,5
FAC-002,Henderson Distribution Point,37181,water_cases,450,150,4
FAC-003,Wilmington Coastal Depot,37129,water_cases,300,125,4
FAC-004,Morganton Support Center,37023,water_cases,800,120,4
FAC-005,Charlotte Logistics Hub,37119,water_cases,2000,300,4
"""
VALIDITY = {
    "effective": "2025-09-01T12:00:00-04:00",
    "expires": "2025-09-01T18:00:00-04:00",
}
SEVERE_FLOOD = document(feature(codes=["037183"], **VALIDITY))
MODERATE_FLOOD = document(
    feature(codes=["037181", "037129", "037023"], severity="Moderate")
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that resolves paths under tmp_path and returns the summary or error."""
    (tmp_path / "snapshots").mkdir()
    (tmp_path / "snapshots" / file_name(0)).write_text(MODERATE_FLOOD)
    (tmp_path / "snapshots" / file_name(16.5)).write_text(SEVERE_FLOOD)
    (tmp_path / "depots.csv").write_text(DEPOTS_CSV)

    def run_command(*args, **paths):
        options = [f"--{option}={tmp_path / path}" for option, path in paths.items()]
        exit_code = cli.main([*args, *options])
        captured = capsys.readouterr()
        return captured.err if exit_code else json.loads(captured.out or "null")

    return run_command


def run_build(command, snapshots_path):
    return command(
        "build",
        snapshots=snapshots_path,
        facilities="depots.csv",
        tables="t",
        reports="r",
    )


def read_report(summary) -> list[str]:
    risk_columns = "supply_status", "risk_score", "risk_band"
    select_columns = itemgetter(
        "facility_id", "days_of_supply", "highest_severity", *risk_columns
    )
    files = sorted(Path(summary["report"]).glob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    return [" ".join(select_columns(row)) for row in rows]


def test_build_uses_latest_snapshot_in_directory(command):
    summary = run_build(command, "snapshots")
    assert itemgetter("offices", "alert_rows", "facilities")(summary) == (
        {"built": 1},
        1,
        5,
    )
    assert read_report(summary) == [
        "FAC-001 3.6 Severe CRITICAL 46.8 MEDIUM",
        "FAC-003 2.4 None CRITICAL 24.0 LOW",
        "FAC-002 3.0 None CRITICAL 15.0 LOW",
        "FAC-004 6.67 None STABLE 0.0 LOW",
        "FAC-005 6.67 None STABLE 0.0 LOW",
    ]


def test_build_from_specific_snapshot_reproduces_historical_report(command):
    assert read_report(run_build(command, f"snapshots/{file_name(0)}")) == [
        "FAC-003 2.4 Moderate CRITICAL 44.0 MEDIUM",
        "FAC-002 3.0 Moderate CRITICAL 35.0 MEDIUM",
        "FAC-004 6.67 Moderate STABLE 20.0 LOW",
        "FAC-001 3.6 None CRITICAL 16.8 LOW",
        "FAC-005 6.67 None STABLE 0.0 LOW",
    ]


def test_build_fails_on_empty_latest_file_or_missing_snapshots(command, tmp_path):
    (tmp_path / "snapshots" / file_name(20)).touch()
    assert "invalid_json" in run_build(command, "snapshots")
    (tmp_path / "nothing").mkdir()
    assert "no_snapshot" in run_build(command, "nothing")
    assert "Path does not exist" in run_build(command, "mistyped")


def test_office_id_is_read_from_partition_directory(spark, tmp_path):
    for office_id, name, content in [
        (7, "a b+%.json", "{}"),
        (8, "a b+%.json", ""),
        (8, "x.tmp", "{"),
    ]:
        (tmp_path / f"office_id={office_id}").mkdir(exist_ok=True)
        (tmp_path / f"office_id={office_id}" / name).write_text(content)
    snapshots_df = raw_files.read_snapshots(spark, tmp_path).drop("file_id")
    assert_same_rows(snapshots_df, [(7, "a b+%.json", "{}"), (8, "a b+%.json", "")])


def test_ingest_refresh_and_watch_share_one_archive(spark, command, tmp_path):
    rows = make_response(1, 16.5, body=SEVERE_FLOOD, office_id=0), make_response(
        2, 17, 503, office_id=0
    )
    create_responses_df(spark, *rows).write.parquet(
        str(tmp_path / "in/alert_responses.parquet")
    )
    assert command("watch", "archive", data="in", output="a") == {"batch_id": 0}
    ingest_summary = command(
        "ingest", responses="in/alert_responses.parquet", archive="a"
    )
    assert ingest_summary == {"documents": 1, "refused_responses": {"error_status": 1}}
    paths = {
        "responses": "in/alert_responses.parquet",
        "facilities": "depots.csv",
        "archive": "a",
        "tables": "t",
        "reports": "r",
    }
    assert (
        read_report(command("refresh", **paths))[0]
        == "FAC-001 3.6 Severe CRITICAL 46.8 MEDIUM"
    )


def test_imported_snapshots_can_be_built_and_replayed_from_archive(command):
    assert command("import-snapshots", snapshots="snapshots", archive="a") == {
        "documents": 2
    }
    assert (
        read_report(run_build(command, "a"))[0]
        == "FAC-001 3.6 Severe CRITICAL 46.8 MEDIUM"
    )
    replay_summary = command(
        "replay", snapshots="a", facilities="depots.csv", reports="past"
    )
    assert replay_summary == {"report_rows": 10, "refused_snapshots": {}}
    filter_args = (
        "--office=0",
        f"--file-name={file_name(0)}",
        f"--file-name={file_name(1)}",
    )
    replay_summary = command(
        "replay", *filter_args, snapshots="a", facilities="depots.csv", reports="one"
    )
    assert replay_summary == {
        "report_rows": 5,
        "refused_snapshots": {"unknown_snapshot": 1},
    }


def test_watch_snapshots_processes_raw_snapshot_directory(command, tmp_path):
    paths = {"snapshots": "snapshots", "facilities": "depots.csv", "output": "live"}
    assert command("watch-snapshots", **paths) == {"files": {"built": 2}}
    (tmp_path / "snapshots" / file_name(20)).touch()
    assert command("watch-snapshots", **paths) == {
        "files": {"built": 2, "invalid_json": 1}
    }


def test_replay_and_watch_write_one_report_per_snapshot(spark, command, tmp_path):
    replay_summary = command(
        "replay", snapshots="snapshots", facilities="depots.csv", reports="past"
    )
    assert replay_summary == {"report_rows": 10, "refused_snapshots": {}}
    snapshots_df = create_snapshots_df(spark, make_snapshot(1, 0, 0, SEVERE_FLOOD))
    snapshots_df.write.parquet(str(tmp_path / "in/snapshot_files.parquet"))
    create_facility_files_df(spark, {0: DEPOTS_CSV}).write.parquet(
        str(tmp_path / "in/facility_files.parquet")
    )
    command("watch", "office-reports", data="in", output="live")
    report_dirs = command("status", str(tmp_path / "live"))["tables"][
        "snapshot_reports"
    ]
    assert spark.read.parquet(*report_dirs).count() == 5


def test_national_commands_accept_csv_register(command):
    summary = command(
        "build-national",
        snapshots="snapshots",
        register="depots.csv",
        tables="t",
        reports="r",
    )
    assert read_report(summary)[0] == "FAC-001 3.6 Severe CRITICAL 46.8 MEDIUM"
    sync_summary = command("sync-register", register="depots.csv", tables="s")
    assert sync_summary["facilities"] == {"inserted": 5}


@pytest.mark.parametrize(
    ("build_command", "facilities"),
    [("build", "facilities"), ("build-national", "register")],
)
def test_parameterized_sql_runs_on_office_and_national_builds(
    spark, command, tmp_path, build_command, facilities
):
    statement = (
        "SELECT active_alert_count, highest_severity, risk_band FROM facility_risk "
        "WHERE facility_id = :id"
    )
    assert "Nothing has been built" in command("sql", statement, tables="t")
    paths = {
        "snapshots": "snapshots",
        facilities: "depots.csv",
        "tables": "t",
        "reports": "r",
    }
    command(build_command, **paths)
    command("sql", statement, "--bind=id=FAC-001", tables="t", save="answer")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answer")), [(1, "Severe", "MEDIUM")]
    )


def test_polling_unreachable_service_records_failures_for_ingestion(command, tmp_path):
    (tmp_path / "offices.csv").write_text("office_id,area\n0,QA\n1,QA\n")
    service_args = f"--url={(tmp_path / 'absent').as_uri()}", "--user-agent=tests"
    for _ in range(2):
        poll_summary = command(
            "poll", *service_args, offices="offices.csv", responses="in"
        )
        assert poll_summary == {"responses_by_status": {"null": 2}}
    ingest_summary = command("ingest", responses="in", archive="a")
    assert ingest_summary == {"documents": 0, "refused_responses": {"unanswered": 4}}


def test_named_queries_can_be_listed_and_run(spark, command, awkward_dir, tmp_path):
    assert command("queries").keys() == get_named_queries().keys()
    command("query", "facility_load", data=awkward_dir, output="kept", save="result")
    assert "refused_records" in command("status", str(tmp_path / "kept"))["tables"]
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()
