"""Tests that compare sketches with exact results and evaluate models on holdout data."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stormstock.jobs import alert_sketches
from stormstock.models import calibration, demand, hazard_clusters, severity, stockout
from stormstock.operators.stock import History
from stormstock.plans import models, sql
from stormstock.plans.alerts import approx_distinct_alerts
from stormstock.plans.stock import approx_supply_quantiles
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    read_table_rows,
    collect_tuples,
)
from tests.support.inputs import (
    make_alert,
    create_alerts_df,
    make_calendar,
    count,
    create_stock_counts_df,
    create_facilities_df,
    facility,
)
from tests.support.plain_rules import group_rows


def load_known_counts(data_dir) -> list[dict]:
    resource_by_facility = {
        row["facility_id"]: row["resource_type"]
        for row in read_table_rows(data_dir, "facilities")
    }
    valid_counts = run_sql(data_dir, sql.statement("usable_counts")).to_pylist()
    matched_counts = [
        row for row in valid_counts if row["facility_id"] in resource_by_facility
    ]
    return [
        row | {"resource_type": resource_by_facility[row["facility_id"]]}
        for row in matched_counts
    ]


def get_cutoff(data_dir):
    return max(
        row["as_of"] for row in read_table_rows(data_dir, "report_runs")
    ) - timedelta(days=7)


def test_approx_distinct_alerts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    area_by_county = {
        row["county_fips"]: row["area"] for row in read_table_rows(data_dir, "counties")
    }
    observations = [
        (area, day, row["alert_id"])
        for row in read_table_rows(data_dir, "county_alerts")
        for area in (area_by_county.get(row["county_fips"], "unlisted"), "all")
        for day in (f"{row['retrieved_at']:%Y-%m-%d}", "all")
    ]
    expected_groups = group_rows(observations, itemgetter(0, 1))
    estimates = collect_tuples(approx_distinct_alerts(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(expected_groups)
    for area, day, row_count, estimate in estimates:
        assert row_count == len(expected_groups[area, day])
        assert estimate == pytest.approx(
            len(set(expected_groups[area, day])), rel=0.05, abs=2
        )


def test_new_daily_sketch_is_merged_with_stored_sketches(spark, awkward_dir, tmp_path):
    counties_df = Tables(spark, awkward_dir)["counties"]
    for rows in (
        [make_alert("a1", 0), make_alert("gone", 24)],
        [make_alert("a1", 24), make_alert("", 24)],
    ):
        store = alert_sketches.write_daily_sketches(
            create_alerts_df(spark, *rows), counties_df, tmp_path
        )
    assert ("all", "all", 3, 2) in collect_tuples(
        alert_sketches.estimate_distinct_alerts(store)
    )


def test_approx_supply_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = group_rows(
        load_known_counts(data_dir),
        lambda row: (row["resource_type"], row["counted_at"].date()),
    )
    estimates = collect_tuples(approx_supply_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for resource, day, row_count, *quantiles in estimates:
        values = sorted(
            row["on_hand_units"] / row["daily_demand_units"]
            for row in groups[resource, day]
        )
        for fraction, estimate in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((fraction - 0.01) * row_count)
            max_rank = math.ceil((fraction + 0.01) * row_count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, row_count) - 1]
            )


def test_stored_calibration_scores_new_reports(spark, tmp_path):
    outcomes = [(10.0, False), (20.0, True), *[(30.0, False)] * 3, (50.0, True)]
    calibration.calibrate(
        create_df(spark, "risk_score double, ran_out boolean", outcomes), tmp_path
    )
    report_df = create_df(
        spark, "risk_score double", [(0.0,), (20.0,), (40.0,), (100.0,)]
    )
    scored_df = calibration.with_stockout_probability(report_df, Store(spark, tmp_path))
    assert_same_rows(scored_df, [(0.0, 0.0), (20.0, 0.25), (40.0, 0.625), (100.0, 1.0)])


def test_stockout_labels_use_three_day_horizon(spark, data_dir):
    cutoff, expected = get_cutoff(data_dir), []
    for rows in group_rows(
        load_known_counts(data_dir), itemgetter("facility_id")
    ).values():
        for row in rows:
            counted_at = row["counted_at"]
            future_units = [
                r["on_hand_units"]
                for r in rows
                if counted_at < r["counted_at"] <= counted_at + timedelta(days=3)
            ]
            if future_units and row["on_hand_units"] and counted_at > cutoff:
                expected.append(
                    (row["count_id"], row["facility_id"], counted_at, 0 in future_units)
                )
    assert_same_rows(
        models.stockout_model(spark, data_dir).drop("probability"), expected
    )


def test_stockout_model_outperforms_base_rate_on_holdout_week(
    spark, sample_dir, tmp_path
):
    predictions_pdf = models.stockout_model(spark, sample_dir, tmp_path).toPandas()
    probabilities = predictions_pdf.probability.to_numpy()
    is_stockout = predictions_pdf.ran_out.to_numpy()
    metrics = Store(spark, tmp_path).notes["quality"]
    auc = np.greater.outer(
        probabilities[is_stockout], probabilities[~is_stockout]
    ).mean()
    assert auc > 0.9 and metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert metrics["squared_error"] == pytest.approx(
        ((probabilities - is_stockout) ** 2).mean()
    )
    assert metrics["squared_error"] < metrics["squared_error_of_training_rate"]


def test_future_counts_do_not_leak_into_stockout_predictions(
    spark, sample_dir, tmp_path
):
    history = Tables(spark, sample_dir).history()
    is_future = col("counted_at") > get_cutoff(sample_dir) + timedelta(days=1)
    zeroed_units = when(is_future & (col("on_hand_units") > 0), 0).otherwise(
        col("on_hand_units")
    )
    altered_history = replace(
        history, counts=history.counts.withColumn("on_hand_units", zeroed_units)
    )

    def predict_first_day(input_history, dir_name):
        predictions_df = stockout.train_and_evaluate(
            input_history, tmp_path / dir_name
        ).read(stockout.PREDICTIONS)
        return dict(
            collect_tuples(
                predictions_df.where(~is_future).select("count_id", "probability")
            )
        )

    assert predict_first_day(altered_history, "altered") == pytest.approx(
        predict_first_day(history, "real"), abs=1e-6
    )


def test_demand_forecast_outperforms_plan_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    forecasts_df = models.demand_forecast(spark, sample_dir, tmp_path / "real")
    cutoff = get_cutoff(sample_dir)
    forecasts_pdf = forecasts_df.toPandas()
    holdout_rows = [
        row for row in load_known_counts(sample_dir) if row["counted_at"] > cutoff
    ]
    observed_demand = map(itemgetter("count_id", "daily_demand_units"), holdout_rows)
    assert_same_rows(forecasts_df.select("count_id", "actual_units"), observed_demand)

    metrics = Store(spark, tmp_path / "real").notes["quality"]
    errors = [
        (units / forecasts_pdf.actual_units - 1).abs().mean()
        for units in (forecasts_pdf.predicted_units, forecasts_pdf.planned_units)
    ]
    assert errors == pytest.approx(
        [metrics["relative_error"], metrics["relative_error_of_plan"]]
    )
    assert errors[0] < 0.7 * errors[1]

    history = Tables(spark, sample_dir).history()
    units = col("daily_demand_units")
    masked_units = when((col("counted_at") > cutoff) & (units > 0), 1).otherwise(units)
    masked_history = replace(
        history, counts=history.counts.withColumn("daily_demand_units", masked_units)
    )
    masked_forecasts_df = demand.train_and_evaluate(
        masked_history, tmp_path / "blind"
    ).read(demand.FORECASTS)
    assert_same_rows(
        masked_forecasts_df.drop("actual_units"),
        collect_tuples(forecasts_df.drop("actual_units")),
    )


def test_severity_imputation_outperforms_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    cutoff = get_cutoff(sample_dir)
    train_rank_counts = Counter()
    expected = []
    rows_by_alert = group_rows(
        read_table_rows(sample_dir, "county_alerts"), itemgetter("alert_id")
    )
    for alert_id, rows in rows_by_alert.items():
        rank = max(row["severity_rank"] for row in rows)
        if rank and min(row["retrieved_at"] for row in rows) <= cutoff:
            train_rank_counts[rank] += 1
        else:
            expected.append((alert_id, rank))
    predictions_df = models.severity_imputation(spark, sample_dir, tmp_path)
    assert_same_rows(predictions_df.drop("predicted_rank"), expected)

    labels, predicted = np.array([row[1:] for row in collect_tuples(predictions_df)]).T
    accuracy = (labels == predicted)[labels > 0].mean()
    assert set(predicted) <= {1, 2, 3, 4}
    assert (
        accuracy
        > (
            labels[labels > 0] == max(train_rank_counts, key=train_rank_counts.get)
        ).mean()
        + 0.3
    )
    assert Store(spark, tmp_path).notes["quality"]["accuracy"] == pytest.approx(
        accuracy
    )


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    counts_df = create_stock_counts_df(
        spark, count(1, "D1", 1, 5), count(2, "D1", 2, 0)
    )
    alerts_df = create_alerts_df(spark, make_alert("a1", 0, 0))
    history = History(
        create_facilities_df(spark, facility("D1")),
        counts_df,
        alerts_df,
        make_calendar(0),
    )
    predictions_df = stockout.train_and_evaluate(history, tmp_path / "a").read(
        stockout.PREDICTIONS
    )
    forecasts_df = demand.train_and_evaluate(history, tmp_path / "b").read(
        demand.FORECASTS
    )
    severity_store = severity.train_and_evaluate(
        alerts_df, history.runs, tmp_path / "c"
    )
    assert collect_tuples(predictions_df.select("ran_out", "probability")) == [
        (True, 0.0)
    ]
    assert collect_tuples(forecasts_df.select("predicted_units")) == [(10.0,), (10.0,)]
    assert collect_tuples(severity_store.read(severity.SUGGESTIONS)) == [("a1", 0, 1)]


def test_hazard_clusters_are_compact_and_stored_with_centroids(
    spark, data_dir, tmp_path
):
    distinct_alerts = {
        itemgetter("county_fips", "event", "alert_id")(row)
        for row in read_table_rows(data_dir, "county_alerts")
    }
    alert_counts = Counter(row[:2] for row in distinct_alerts)
    events = sorted({row[1] for row in distinct_alerts})
    clusters_pdf = models.county_hazard_clusters(spark, data_dir, tmp_path).toPandas()
    assert sorted(clusters_pdf.county_fips) == sorted(
        {row[0] for row in distinct_alerts}
    )

    count_matrix = np.array(
        [
            [alert_counts[county, event] for event in events]
            for county in clusters_pdf.county_fips
        ]
    )
    profiles = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    centroids = np.array(
        [
            profiles[clusters_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(6)
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]
    assert list(clusters_pdf.top_event) == [
        events[index] for index in count_matrix.argmax(axis=1)
    ]
    assert clusters_pdf.squared_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum() < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = collect_dicts(
        Store(spark, tmp_path)
        .read(hazard_clusters.MEAN_PROFILES)
        .orderBy("cluster_id", "event")
    )
    assert [row["share"] for row in stored_centroids] == pytest.approx(
        centroids.flatten().tolist()
    )


@pytest.mark.parametrize("profiles", [1, 3, 6, 7])
def test_cluster_count_matches_distinct_profiles_up_to_six(spark, tmp_path, profiles):
    events = [0] * 200 + list(range(profiles))
    rows = [
        make_alert("a1", 0, county=f"{i:05}", event=f"Event {event}")
        for i, event in enumerate(events)
    ]
    store = hazard_clusters.cluster_counties(create_alerts_df(spark, *rows), tmp_path)
    cluster_ids = {
        row["cluster_id"]
        for row in collect_dicts(store.read(hazard_clusters.ASSIGNMENTS))
    }
    assert len(cluster_ids) == min(profiles, 6) and cluster_ids <= set(range(6))
