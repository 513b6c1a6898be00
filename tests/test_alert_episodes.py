"""Tests for alert periods and episodes: shuffle behavior and results on synthetic edge cases."""

from __future__ import annotations

from unittest import mock

import pytest

from stormstock.operators.alert_periods import build_episodes, get_final_periods
from stormstock.scale.ordered import OrderedGroups
from tests.support.frames import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    hour,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tests.support.inputs import COUNTY, make_alert, create_alerts_df


def make_episode(start, end, alert_count, rank=3, county=COUNTY) -> tuple:
    return county, hour(start), hour(end), alert_count, rank


def test_period_deduplication_uses_one_shuffle_and_one_sort(spark):
    periods_df = get_final_periods(
        create_alerts_df(
            spark, *[make_alert("a1", retrieved_hour) for retrieved_hour in (0, 12, 12)]
        )
    )
    plan = get_physical_plan(periods_df)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert_same_rows(periods_df.select("starts_at", "ends_at"), [(hour(0), hour(12))])


def test_county_shuffle_includes_only_ids_that_could_be_double_counted(spark):
    alerts_df = create_alerts_df(
        spark,
        make_alert("long", 0, start=0, end=9),
        make_alert("split", 0, start=1, end=2),
        make_alert("split", 0, start=5, end=6),
    )
    with mock.patch.object(
        OrderedGroups, "of", wraps=OrderedGroups.of
    ) as ordered_groups_spy:
        assert_same_rows(build_episodes(alerts_df), [make_episode(0, 9, 2)])
    shuffle_input_df = ordered_groups_spy.call_args.args[0]
    assert set(collect_tuples(shuffle_input_df.select("alert_id").dropna())) == {
        ("split",)
    }


def test_frequently_retrieved_alerts_are_preaggregated_before_shuffle(spark):
    hourly_alerts = [
        make_alert(f"a{index}", retrieved_hour)
        for index in range(500)
        for retrieved_hour in range(12)
    ]
    periods_df = get_final_periods(create_alerts_df(spark, *hourly_alerts))
    assert (
        "partial_min(retrieved_at"
        in get_physical_plan(periods_df).rpartition("Exchange")[2]
    )
    assert_same_rows(
        periods_df.select("starts_at", "ends_at"), [(hour(0), hour(11))] * 500
    )


def test_skewed_alert_is_preaggregated_while_others_are_shuffled_once(
    spark, tight_limits
):
    skewed_rows = [make_alert("busy", 0, county=f"{county:05}") for county in range(50)]
    plan = get_physical_plan(
        get_final_periods(create_alerts_df(spark, *skewed_rows, make_alert("a1", 0)))
    )
    assert "partial_min(retrieved_at" in plan and "REPARTITION_BY_COL" in plan


@pytest.mark.parametrize("copies", [1, 20])
@pytest.mark.parametrize("limits", [{}, LOW_THRESHOLD_CONF])
def test_build_episodes_handles_duplicates_ties_and_null_keys(spark, limits, copies):
    rows = [
        *[
            make_alert("split", 0, start=start, end=start + 1)
            for start in (0, 0, 4, 10)
        ],
        make_alert("bridge", 0, 4, start=1, end=4),
        make_alert("revised", 0, 4, start=0, end=99),
        make_alert("revised", 12, 1, start=20, end=20),
        make_alert("revised", 12, 2, start=20, end=21),
        make_alert("backwards", 0, start=21, end=20),
        *[make_alert("open", retrieved_hour) for retrieved_hour in (30, 36)],
        make_alert(None, 0, start=36, end=37),
        make_alert(None, 0, start=40, end=41, county="01003"),
        make_alert("nowhere", 0, start=0, end=1, county=None),
        *[make_alert(f"tied {end}", 0, start=50, end=end) for end in range(50, 110)],
        {"alert_id": "never retrieved", "county_fips": COUNTY, "severity_rank": 4},
    ]
    with settings(spark, limits):
        assert_same_rows(
            build_episodes(create_alerts_df(spark, *rows * copies)),
            [
                make_episode(0, 5, 2, rank=4),
                make_episode(10, 11, 1),
                make_episode(20, 21, 1, rank=2),
                make_episode(30, 37, 1),
                make_episode(50, 109, 60),
                make_episode(40, 41, 0, county="01003"),
                make_episode(0, 1, 1, county=None),
            ],
        )
