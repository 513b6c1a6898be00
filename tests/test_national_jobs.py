"""Tests for national jobs: reruns, interruptions and input validation. Invalid rows are synthetic."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql.functions import concat, lit

from stormstock import schemas
from stormstock.errors import InvalidInput
from stormstock.jobs import (
    alert_history,
    inventory,
    national,
    normalize,
    register,
    risk_history,
)
from stormstock.operators import risk
from stormstock.session import BROADCAST_BYTES
from stormstock.sources import raw_files
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from tests.support.failures import stopped_at_commit
from tests.support.frames import (
    assert_same_rows,
    create_df,
    hour,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tests.support.inputs import (
    HEADER,
    make_alert,
    create_alerts_df,
    make_calendar,
    count,
    create_stock_counts_df,
    document,
    create_facilities_df,
    facility,
    feature,
    make_snapshot,
    create_snapshots_df,
)


def create_register_df(spark, *facilities):
    rows = [(row_id, *map(str, values)) for row_id, values in enumerate(facilities)]
    return create_df(spark, schemas.FACILITY_ROWS, rows)


def test_rebuild_refreshes_view_and_rejects_duplicate_ids(spark, tmp_path):
    alerts = create_alerts_df(spark, make_alert("a1", 0))
    facilities = create_facilities_df(spark, facility("D' OR 1=1"))
    curated = national.CuratedTables(spark, tmp_path)
    curated.rebuild(alerts, facilities, make_calendar(0))
    view = curated.publish_view()
    assert view.exposed("CRITICAL", 3).count() == 1

    curated.rebuild(alerts, facilities, make_calendar(12))
    assert view.exposed("CRITICAL", 3).isEmpty()
    assert collect_tuples(view.facility("D' OR 1=1").select("risk_score")) == [(30.0,)]
    assert curated.store.read(national.ALERTS).dtypes == alerts.dtypes

    with pytest.raises(InvalidInput, match="duplicate_facility_id"):
        curated.rebuild(alerts, facilities.union(facilities), make_calendar(0))
    assert collect_tuples(national.CuratedTables(spark, tmp_path).summary()) == [
        (hour(12), 0, 1, 1)
    ]


def test_csv_export_preserves_order_and_values_for_external_readers(
    spark, tmp_path, tight_limits
):
    names = [
        "",
        " padded ",
        'a "b", c',
        "line\nbreak",
        "cr\r\nlf",
        "lone\rcr",
        "back\\",
        "#",
        "é",
    ]
    names += ["nul\0", 'quoted, \0"nul"\0\0']
    facilities = create_facilities_df(
        spark, *[facility(f"ST-{n}", n % 7, name=names[n % 11]) for n in range(90)]
    )
    scored_df = risk.facility_risk(facilities, create_alerts_df(spark))
    national.export_report(scored_df.limit(5), tmp_path / "report")
    export = national.export_report(scored_df, tmp_path / "report")

    files = sorted(tmp_path.glob("report/*.csv"))
    records = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == scored_df.columns
        records += rows
    expected = sorted(collect_tuples(scored_df), key=lambda row: (-row[13], row[0]))
    assert len(files) > 1 and records == [[*map(str, row)] for row in expected]
    numbered_rows = [(position, *row) for position, row in enumerate(expected, 1)]
    assert_same_rows(export.read_with_positions(), numbered_rows)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_export_respects_file_size_limit_with_long_event_lists(
    spark, tmp_path, broadcast_bytes
):
    alerts = create_alerts_df(spark, *[make_alert(f"a{n}", 0) for n in range(80)])
    alerts = alerts.withColumn("event", concat(lit("Warning number "), "alert_id"))
    with_alerts = [facility(f"A{n}", n % 7) for n in range(100)]
    without_alerts = [facility(f"C{n}", 90 + n % 7, county="99999") for n in range(300)]
    scored_df = risk.facility_risk(
        create_facilities_df(spark, *without_alerts, *with_alerts), alerts
    )
    conf = {
        "spark.stormstock.pieceBytes": "50000",
        BROADCAST_BYTES.key: str(broadcast_bytes),
    }
    with settings(spark, conf):
        export = national.export_report(scored_df, tmp_path / "report")
        plan = get_physical_plan(risk.rank_by_risk(scored_df), "formatted")

    assert max(file.stat().st_size for file in tmp_path.glob("report/*.csv")) <= 50_000
    expected = sorted(collect_tuples(scored_df), key=lambda row: (-row[13], row[0]))
    numbered_rows = [(position, *row) for position, row in enumerate(expected, 1)]
    assert_same_rows(export.read_with_positions(), numbered_rows)
    (shuffle_input,) = re.findall(r"Input .*(?=\nArguments: rangepartitioning)", plan)
    assert ("active_events" in shuffle_input) == (broadcast_bytes == 0)


def test_every_register_record_is_reported_or_quarantined(spark, tmp_path):
    snapshots = create_snapshots_df(
        spark,
        make_snapshot(1, 1, 0, document(feature(), None)),
        make_snapshot(2, 2, 0, ""),
    )
    register_df = create_register_df(
        spark, facility("D1", demand=0), facility("D1"), facility("D1")
    )
    for _ in range(2):
        export = national.build_with_quarantine(
            snapshots, register_df, tmp_path / "tables", tmp_path / "out"
        )
    store = Store(spark, tmp_path / "tables")
    report_df = export.read()
    assert collect_tuples(report_df.select("facility_id", "risk_score")) == [
        ("D1", 60.0)
    ]
    assert_same_rows(
        store.read(register.REJECTED_RECORDS).select("row_id", "error_code"),
        [(0, "non_positive_demand"), (2, "duplicate_facility_id")],
    )
    assert_same_rows(
        store.read(normalize.REJECTED_ALERTS).select("file_id", "error_code"),
        [(1, "feature_not_object"), (2, "invalid_json")],
    )


def test_read_register_maps_columns_by_name_and_numbers_rows_in_order(spark, tmp_path):
    header = ",".join(["no.", *reversed(schemas.FACILITY_COLUMNS)])
    (tmp_path / "b.csv").write_text(f"{header}\n9,4,10,30,water,01001,Later,D1\n9,4\n")
    (tmp_path / "a.csv").write_bytes(
        f'\ufeff{header}\r\n9,4,10,20,water,01001," A, ""B""",D1\r\n'.encode()
    )
    register_df = raw_files.read_register(spark, tmp_path)
    store = register.load(register_df, tmp_path / "out")
    assert collect_tuples(store.read(register.LOADED_FACILITIES)) == [
        (1, *facility("D1", name=' A, "B"'))
    ]
    assert_same_rows(
        store.read(register.REJECTED_RECORDS).select("row_id", "error_code"),
        [(2, "duplicate_facility_id"), (3, "invalid_number:on_hand_units")],
    )


def test_read_register_raises_with_missing_column_names(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        HEADER.replace("name,county_fips", "Name,county") + "\n"
    )
    with pytest.raises(InvalidInput, match="missing_columns: county_fips,name$"):
        raw_files.read_register(spark, tmp_path)


def test_read_register_parses_each_file_with_its_own_header(spark, tmp_path):
    reordered_header = HEADER.replace(
        "on_hand_units,daily_demand_units", "daily_demand_units,on_hand_units"
    )
    (tmp_path / "a.csv").write_text(
        f"{HEADER},Name\nD1,Depot,01001,water,20,10,4,Other\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{reordered_header}\nD2,Depot,01001,water,10,20,4\n"
    )
    store = register.load(raw_files.read_register(spark, tmp_path), tmp_path / "out")
    loaded_df = store.read(register.LOADED_FACILITIES)
    assert_same_rows(loaded_df, [(1, *facility("D1")), (2, *facility("D2"))])


def test_register_sync_is_idempotent(spark, tmp_path):
    existing_df = create_facilities_df(
        spark, *map(facility, ["same", "changed", "mistyped", "closed"])
    )
    incoming = [facility("same"), facility("changed", 5), facility("new")]
    register_df = create_register_df(spark, *incoming, facility("mistyped", "many"))
    actions = []
    for _ in range(2):
        store = register.sync(register_df, tmp_path, initial=existing_df)
        assert_same_rows(
            store.read(register.SYNCED_FACILITIES), [*incoming, facility("mistyped")]
        )
        assert store.read(register.REJECTED_RECORDS).count() == 1
        actions.append(
            sorted(row[-1] for row in collect_tuples(store.read(register.CHANGES)))
        )
    assert actions[0] == ["deleted", "held", "inserted", "unchanged", "updated"]
    assert actions[1] == ["held", "unchanged", "unchanged", "unchanged"]


def test_interrupted_backfill_resumes_and_single_run_can_be_rescored(spark, tmp_path):
    inputs = create_alerts_df(spark, make_alert("a1", 12)), create_facilities_df(
        spark, facility("D1")
    )
    with stopped_at_commit(2):
        risk_history.backfill(
            *inputs, make_calendar(0, 12, 24), tmp_path, runs_per_job=2
        )
    committed_dirs = Store(spark, tmp_path).folders(risk_history.RISK_HISTORY)
    store = risk_history.backfill(*inputs, make_calendar(0, 12, 24), tmp_path)
    assert (
        len(committed_dirs) == 2
        and store.folders(risk_history.RISK_HISTORY)[:2] == committed_dirs
    )

    risk_history.rescore(
        inputs[0],
        create_facilities_df(spark, facility("D1", 99)),
        make_calendar(0),
        store,
    )
    scores_df = store.read(risk_history.RISK_HISTORY).select("as_of", "risk_score")
    assert_same_rows(scores_df, [(hour(0), 0.0), (hour(12), 60.0), (hour(24), 30.0)])


def test_alert_history_is_unaffected_by_batch_size_interruptions_and_reruns(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    inputs = tables["county_alerts"], tables.runs()
    full_load_store = alert_history.merge_runs(
        *inputs, tmp_path / "once", runs_per_load=99
    )
    with stopped_at_commit(4):
        alert_history.merge_runs(*inputs, tmp_path / "steps", runs_per_load=1)
    for _ in range(2):
        incremental_store = alert_history.merge_runs(
            *inputs, tmp_path / "steps", runs_per_load=2
        )
        assert_same_rows(
            alert_history.read_versions(incremental_store),
            collect_tuples(alert_history.read_versions(full_load_store)),
        )
    assert incremental_store.notes["loaded_runs"] == list(tables.runs().micros)
    with pytest.raises(InvalidInput, match="older"):
        alert_history.merge_runs(inputs[0], make_calendar(1), tmp_path / "steps")


def test_late_and_duplicate_counts_do_not_overwrite_newer_counts(spark, tmp_path):
    facilities = create_facilities_df(
        spark, facility("D1"), facility("D2"), facility("D3")
    )
    counts = [
        *[count(5, "D1", 10, 50)] * 2,
        count(9, "D1", 5, 70, received=30),
        count(4, "D1", 10, 60, received=50),
        *[count(6, "D1", 55, -1)] * 2,
        count(7, "D2", 55, None),
        count(8, "d2", 55, 1),
    ]
    with stopped_at_commit(3):
        inventory.merge_counts(
            create_stock_counts_df(spark, *counts),
            facilities,
            tmp_path,
            days_per_batch=1,
        )
    counts.append(count(1, "D2", 0, 11))
    inventory.merge_counts(
        create_stock_counts_df(spark, *counts), facilities, tmp_path, days_per_batch=1
    )
    store = inventory.merge_counts(
        create_stock_counts_df(spark, *counts), facilities, tmp_path, days_per_batch=99
    )
    assert_same_rows(
        store.read(inventory.INVENTORY).select(
            "facility_id", "on_hand_units", "count_id"
        ),
        [("D1", 50, 5), ("D2", 11, 1), ("D3", 20, None)],
    )
    assert spark.read.parquet(*store.folders(inventory.INVENTORY)).count() == 3
    assert_same_rows(
        store.read(inventory.REJECTED_COUNTS).select("count_id", "reason"),
        [(6, "negative_on_hand"), (7, "missing_figure"), (8, "unknown_facility")],
    )
