"""Tests for risk scoring, its boundary values and the weather alerts it uses."""

from __future__ import annotations

import numpy as np
import pytest

from stormstock.operators import risk, weather
from stormstock.plans.risk import facility_risk, ranked_report, risk_uncertainty
from tests.support.frames import collect_dicts, collect_tuples
from tests.support.inputs import (
    make_alert,
    create_alerts_df,
    make_calendar,
    create_facilities_df,
    facility,
)

# (stock, demand, safety stock, severity rank) -> expected (days of supply, status, score, band).
BOUNDARY_CASES = {
    "no safety stock": ((0, 10, 0, 0), (0.0, "WATCH", 0.0, "LOW")),
    "the maximum": ((0, 10, 4, 4), (0.0, "CRITICAL", 100.0, "HIGH")),
    "exactly 60": ((0, 10, 4, 0), (0.0, "CRITICAL", 60.0, "HIGH")),
    "exactly 30": ((20, 10, 4, 0), (2.0, "CRITICAL", 30.0, "MEDIUM")),
    "at the safety stock": ((40, 10, 4, 0), (4.0, "WATCH", 0.0, "LOW")),
    "two days above it": ((60, 10, 4, 0), (6.0, "STABLE", 0.0, "LOW")),
    "status from rounded days": ((3999, 1000, 4, 0), (4.0, "WATCH", 0.0, "LOW")),
    "band from the unrounded score": (
        (1001, 100, 20, 0),
        (10.01, "CRITICAL", 30.0, "LOW"),
    ),
    "just under half a hundredth": (
        (201, 200, 2, 0),
        (1.0, "CRITICAL", 30.0, "MEDIUM"),
    ),
    "weather alone": ((50, 10, 4, 3), (5.0, "WATCH", 30.0, "MEDIUM")),
}


def test_risk_scores_at_boundary_values(spark):
    inputs = {name: params for name, (params, _) in BOUNDARY_CASES.items()}
    facilities = [
        facility(name, *params[:3], county=name) for name, params in inputs.items()
    ]
    alerts = [
        make_alert("a1", 0, params[3], county=name) for name, params in inputs.items()
    ]
    scored_df = risk.facility_risk(
        create_facilities_df(spark, *facilities), create_alerts_df(spark, *alerts)
    )
    columns = (
        "facility_id",
        "days_of_supply",
        "supply_status",
        "risk_score",
        "risk_band",
    )
    actual = {row[0]: row[1:] for row in collect_tuples(scored_df.select(*columns))}
    assert actual == {name: expected for name, (_, expected) in BOUNDARY_CASES.items()}


def test_alert_bounds_are_inclusive_and_null_is_unbounded(spark):
    alerts = create_alerts_df(
        spark,
        make_alert("starts now", 12, start=12, end=20),
        make_alert("ends now", 12, start=0, end=12),
        make_alert("open", 12),
        make_alert("not yet", 12, start=12.001),
        make_alert("over", 12, end=11.999),
        make_alert("backwards", 12, start=20, end=0),
        make_alert("other retrieval", 13),
    )
    active_df = weather.active_alerts(alerts, make_calendar(12))
    assert {row["alert_id"] for row in collect_dicts(active_df)} == {
        "starts now",
        "ends now",
        "open",
    }


def test_duplicate_alerts_count_once_and_county_without_alerts_reports_none(spark):
    rows = [
        make_alert("a1", 0, 2, event="flood"),
        make_alert("a1", 0, 4),
        make_alert("a2", 0, 1),
    ] * 3
    facilities = create_facilities_df(
        spark, facility("wet"), facility("dry", county="02002")
    )
    ranked_df = risk.rank_by_risk(
        risk.facility_risk(facilities, create_alerts_df(spark, *rows))
    )
    assert [row[8:12] for row in collect_tuples(ranked_df)] == [
        (2, 4, "Extreme", "Flood; flood"),
        (0, 0, "None", "None"),
    ]


def test_report_is_ordered_by_score_then_id(spark, data_dir):
    sort_keys = [
        (-row["risk_score"], row["facility_id"])
        for row in collect_dicts(ranked_report(spark, data_dir))
    ]
    assert sort_keys == sorted(sort_keys)


def test_band_probabilities_match_grid_approximation(spark, data_dir):
    midpoints = (np.arange(300) + 0.5) / 300
    error_factors = np.outer(0.9 + 0.2 * midpoints, 1 / (0.75 + 0.5 * midpoints))
    report = {
        row["facility_id"]: row for row in collect_dicts(facility_risk(spark, data_dir))
    }
    estimates = collect_tuples(risk_uncertainty(spark, data_dir))
    assert len(estimates) == len(report)
    for facility_id, band, *probabilities in estimates:
        row = report[facility_id]
        supply_days, safety_days = (
            row["on_hand_units"] / row["daily_demand_units"],
            row["safety_stock_days"],
        )

        def compute_band_indices(factor):
            shortfall = (
                np.clip(1 - supply_days * factor / safety_days, 0, 1)
                if safety_days
                else 0 * factor
            )
            return np.digitize(
                60 * shortfall + 10 * row["highest_severity_rank"], [30, 60]
            )

        max_band, min_band = compute_band_indices(np.array([0.9 / 1.25, 1.1 / 0.75]))
        assert band == row["risk_band"]
        assert probabilities == pytest.approx(
            np.bincount(compute_band_indices(error_factors).flat, minlength=3) / 300**2,
            abs=0.002,
        )
        assert all(
            probability == 0
            for index, probability in enumerate(probabilities)
            if not min_band <= index <= max_band
        )
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
