"""Physical plan checks for performance regressions that small datasets would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import timestamp_seconds

from stormstock.jobs import archive
from stormstock.operators import backtest, risk, snapshot_risk, snapshots, weather
from stormstock.operators.alert_rules import validate_snapshots
from stormstock.operators.facility_files import validate_files
from stormstock.operators.responses import validate_responses
from stormstock.operators.runs import RunCalendar
from stormstock.plans import get_named_queries
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from tests.support.frames import get_physical_plan, settings

QUERIES = get_named_queries()


@pytest.mark.parametrize(
    "name", ["alert_features", "alert_validity_times", "alert_violations"]
)
def test_validation_parses_json_once_in_jvm_without_shuffle(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_county_ranks_push_down_run_time_filter_and_prune_text_columns(
    spark, awkward_dir
):
    plan = get_physical_plan(
        weather.aggregate_county_ranks(Tables(spark, awkward_dir).active_alerts()),
        "formatted",
    )
    assert re.search(r"PushedFilters: .*EqualTo\(retrieved_at", plan)
    assert not re.search(r"ReadSchema: .*(alert_id|event|area_description)", plan)


def test_large_calendar_is_pushed_down_as_range_filter(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    alerts = tables["county_alerts"]
    runs = tables.runs()
    old_runs_df = spark.range(150_000).select(timestamp_seconds("id").alias("as_of"))
    filtered_df = weather.filter_alerts_for_runs(
        alerts, RunCalendar.of(tables["report_runs"].union(old_runs_df))
    )
    assert (
        filtered_df.count()
        == weather.filter_alerts_for_runs(alerts, runs).count()
        < alerts.count()
    )
    assert "LessThanOrEqual(retrieved_at" in get_physical_plan(filtered_df, "formatted")


def test_alerts_are_preaggregated_before_collecting_events(spark, awkward_dir):
    plan = get_physical_plan(
        weather.aggregate_county_labels(Tables(spark, awkward_dir).active_alerts())
    )
    assert "collect_set" not in plan.rpartition("Exchange")[2]


def test_stock_counts_without_skew_are_shuffled_once(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["stock_count_outliers"](spark, sample_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_latest_snapshot_lookup_prunes_content_column(spark, awkward_dir):
    file_names_df = snapshots.get_latest_file_names(
        Tables(spark, awkward_dir)["snapshot_files"]
    )
    plan = get_physical_plan(file_names_df, "formatted")
    assert "ReadSchema: struct<office_id:bigint,file_name:string>" in plan


def test_latest_snapshots_push_down_file_name_lower_bound(spark, awkward_dir):
    latest_df = snapshots.get_latest_snapshots(
        Tables(spark, awkward_dir)["snapshot_files"]
    )
    plan = get_physical_plan(latest_df, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(file_name,alerts_", plan)


def test_documents_are_archived_without_shuffle(spark, awkward_dir, tmp_path):
    validated_df = validate_responses(Tables(spark, awkward_dir)["alert_responses"])
    with archive.ingest_writes(validated_df, Store(spark, tmp_path)) as (
        documents_write,
        *_,
    ):
        plan = get_physical_plan(documents_write.rows)
    assert "hashpartitioning" not in plan
    assert not re.search(r"Scan ExistingRDD.*\bbody#", plan)


def test_facilities_are_shuffled_before_exploding_by_run(spark, awkward_dir):
    history = Tables(spark, awkward_dir).history()
    for scored_df in (
        risk.compute_risk_by_run(history.facilities, history.alerts, history.runs),
        backtest.build_labeled_cases(history),
    ):
        after_explode, _, before_explode = get_physical_plan(scored_df).partition(
            "Generate explode"
        )
        assert "Exchange" in before_explode and "Exchange" not in after_explode


def test_snapshots_join_facilities_without_broadcast(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    summaries = snapshot_risk.summarize_snapshots(
        validate_snapshots(tables["snapshot_files"])
    )
    scored = snapshot_risk.score_snapshots(
        summaries, validate_files(tables["facility_files"])
    )
    assert "Broadcast" not in get_physical_plan(scored.reports)


def test_top_risk_per_area_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["top_risk_per_area"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
