"""Queries on the national risk view: latest run, run history and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import risk_history
from stormstock.operators import risk, risk_reports, risk_timeline, weather, what_if
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def facility_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each facility from 0 to 100 on supply and weather risk at the latest run."""
    tables = Tables(spark, data_dir)
    return risk.facility_risk(tables["facilities"], tables.active_alerts())


def ranked_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's scored facilities in report order, highest risk first."""
    return risk.rank_by_risk(facility_risk(spark, data_dir))


def supply_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's days of supply and unit shortfall or surplus, ignoring weather."""
    return risk.supply_shortfall(Tables(spark, data_dir)["facilities"])


def risk_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the risk history for every facility and run, then read it back."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "risk-history")
    store = risk_history.backfill(
        tables["county_alerts"], tables["facilities"], tables.runs(), output_path
    )
    return store.read(risk_history.RISK_HISTORY)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's alert rows, total facilities and facilities per risk band."""
    tables = Tables(spark, data_dir)
    return risk_timeline.summarize_runs(
        tables["facilities"], tables["county_alerts"], tables.runs()
    )


def top_risk_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk facilities per area and resource."""
    tables = Tables(spark, data_dir)
    return risk_reports.get_top_facilities_per_area(
        tables.latest_scores(), tables["counties"]
    )


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest report to county, area and national levels."""
    tables = Tables(spark, data_dir)
    return risk_reports.rollup(tables.latest_scores(), tables["counties"])


def risk_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose risk band changed between consecutive runs."""
    tables = Tables(spark, data_dir)
    return risk_timeline.find_band_changes(
        tables["facilities"], tables["county_alerts"], tables.runs()
    )


def high_risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's continuous periods in the HIGH band and their durations."""
    tables = Tables(spark, data_dir)
    return risk_timeline.find_high_risk_periods(
        tables["facilities"], tables["county_alerts"], tables.runs()
    )


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities that change risk band with supply weights of 30 to 80 instead of 60."""
    return what_if.compute_weight_sensitivity(Tables(spark, data_dir).latest_scores())


def risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project facility risk up to three days ahead as stock depletes and alerts start and expire."""
    tables = Tables(spark, data_dir)
    run_alerts = weather.filter_alerts_for_runs(
        tables["county_alerts"], tables.latest_run()
    )
    return what_if.project_risk(tables["facilities"], run_alerts)


def stockout_before_all_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that will run out of stock before their county's alerts expire."""
    tables = Tables(spark, data_dir)
    return what_if.find_stockouts_before_alert_expiry(
        tables["facilities"], tables.active_alerts()
    )


def risk_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk band probabilities given errors of up to 10% in stock and 25% in demand."""
    return what_if.compute_band_probabilities(Tables(spark, data_dir).latest_scores())
