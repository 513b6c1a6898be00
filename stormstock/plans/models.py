"""Queries that train a model, save it with its evaluation metrics and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormstock.models import calibration, demand, hazard_clusters, severity, stockout
from stormstock.operators import backtest
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def score_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each observed score to a stockout probability that is non-decreasing in the score."""
    cases = backtest.build_labeled_cases(Tables(spark, data_dir).history())
    store = calibration.calibrate(
        cases, output_dir or new_output_path(spark, "calibration")
    )
    return store.read(calibration.CALIBRATION).filter(col("case_count") > 0)


def stockout_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the three-day stockout probability for each stock count in the holdout week."""
    output_path = output_dir or new_output_path(spark, "stockout-model")
    store = stockout.train_and_evaluate(Tables(spark, data_dir).history(), output_path)
    return store.read(stockout.PREDICTIONS)


def demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return forecast, planned and actual daily demand for each stock count in the holdout week."""
    output_path = output_dir or new_output_path(spark, "demand-model")
    store = demand.train_and_evaluate(Tables(spark, data_dir).history(), output_path)
    return store.read(demand.FORECASTS)


def severity_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a severity rank for each unrated alert and for rated alerts in the holdout week."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "severity-model")
    store = severity.train_and_evaluate(
        tables["county_alerts"], tables.latest_run(), output_path
    )
    return store.read(severity.SUGGESTIONS)


def county_hazard_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each county to one of six clusters by hazard mix and report its most frequent event."""
    output_path = output_dir or new_output_path(spark, "hazard-clusters")
    store = hazard_clusters.cluster_counties(
        Tables(spark, data_dir)["county_alerts"], output_path
    )
    return store.read(hazard_clusters.ASSIGNMENTS)
