"""Tests for incremental alert history loads: shuffles and versioning of synthetic edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from stormstock.jobs import alert_history
from stormstock.operators.alert_changes import extend_versions
from tests.support.frames import assert_same_rows, create_df, hour, get_physical_plan
from tests.support.inputs import COUNTY, make_alert, create_alerts_df, make_calendar


def make_version(
    alert_id, valid_from, valid_to, rank=3, start=None, end=None, county=COUNTY
) -> tuple:
    timestamps = [
        None if offset is None else hour(offset)
        for offset in (valid_from, valid_to, start, end)
    ]
    return alert_id, county, *timestamps[:2], rank, *timestamps[2:]


def create_versions_df(spark, *rows):
    return create_df(spark, alert_history.VERSIONS.schema, rows)


def test_incremental_load_shuffles_once(spark):
    existing_df = create_versions_df(spark, make_version("a1", -12, None))
    extended_df = extend_versions(
        existing_df, create_alerts_df(spark, make_alert("a1", 0)), make_calendar(0, 12)
    )
    assert get_physical_plan(extended_df).count("Exchange") == 1


def test_skewed_alert_is_preaggregated_before_shuffle_by_alert_id(spark, tight_limits):
    alerts_df = create_alerts_df(
        spark,
        *[make_alert("busy", 0, end=end) for end in range(50)],
        make_alert("a1", 12),
    )
    extended_df = extend_versions(
        create_versions_df(spark), alerts_df, make_calendar(0, 12)
    )
    _, pre_shuffle_plan = re.split(
        r"hashpartitioning\(alert_id#\d+, \d", get_physical_plan(extended_df)
    )
    assert "partial_max(severity_rank" in pre_shuffle_plan
    assert_same_rows(
        extended_df, [make_version("busy", 0, 12, end=49), make_version("a1", 12, None)]
    )


@pytest.mark.parametrize("is_busy", [False, True])
def test_versioning_handles_duplicates_conflicts_and_null_keys(spark, is_busy):
    existing_df = create_versions_df(
        spark,
        make_version("lasting", -24, None),
        make_version("gone", -12, None),
        make_version("raised", -12, None, rank=1),
        make_version(None, -12, None),
    )
    alerts_df = create_alerts_df(
        spark,
        *[make_alert("lasting", offset) for offset in (0, 0, 12, 24, 24, 36, 36)],
        *[
            make_alert("raised", offset, rank)
            for offset, rank in [(0, 2), (12, 1), (24, 2), (24, 1)]
        ],
        *[make_alert("returning", offset) for offset in (0, 0, 13, 24, 24)],
        make_alert("conflicting", 0, 1, start=1, end=9),
        make_alert("conflicting", 0, 4, start=2, end=5),
        make_alert("conflicting", 12, 4, start=1, end=9),
        make_alert("conflicting", 24, 4, start=1, end=9),
        make_alert("conflicting", 24, 4, start=1),
        make_alert(None, 0),
        *[make_alert(None, offset, county=None) for offset in (0, 12)],
        *[
            {"alert_id": "unranked", "retrieved_at": hour(offset)}
            for offset in (24, 36)
        ],
    )
    assert_same_rows(
        extend_versions(
            existing_df, alerts_df, make_calendar(0, 12, 24, 36), lit(is_busy)
        ),
        [
            make_version("lasting", -24, None),
            make_version("gone", -12, 0),
            make_version("raised", -12, 0, rank=1),
            make_version("raised", 0, 12, rank=2),
            make_version("raised", 12, 24, rank=1),
            make_version("raised", 24, 36, rank=2),
            make_version("returning", 0, 12),
            make_version("returning", 24, 36),
            make_version("conflicting", 0, 24, 4, start=1, end=9),
            make_version("conflicting", 24, 36, 4, start=1),
            make_version(None, -12, 12),
            make_version(None, 0, 24, county=None),
            make_version("unranked", 24, None, rank=None, county=None),
        ],
    )
