"""Queries over the stock counts reported by facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import inventory
from stormstock.operators import backtest, consumption
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every facility at every run, using only the stock data known at that time."""
    return backtest.compute_point_in_time_risk(Tables(spark, data_dir).history())


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed three-day stockout rate by risk band and severity."""
    return backtest.compute_stockout_rates(
        backtest.build_labeled_cases(Tables(spark, data_dir).history())
    )


def observed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's observed consumption rate with its declared demand."""
    tables = Tables(spark, data_dir)
    return consumption.compute_observed_consumption(
        tables["stock_counts"], tables["facilities"]
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's stockout periods and the time it took to restock."""
    return consumption.find_stockout_periods(Tables(spark, data_dir)["stock_counts"])


def count_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify facilities due for a recount: their latest count is older than its days of supply."""
    tables = Tables(spark, data_dir)
    as_of = tables.latest_run().time_at(0)
    return consumption.compute_count_freshness(
        tables["stock_counts"], tables["facilities"], as_of
    )


def demand_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand uplift over plan by resource type and alert severity."""
    return consumption.aggregate_demand_by_severity(Tables(spark, data_dir).history())


def stock_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock counts far from their facility's usual level, such as data entry errors."""
    return consumption.find_count_outliers(Tables(spark, data_dir)["stock_counts"])


def approx_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of days of supply for each resource type."""
    tables = Tables(spark, data_dir)
    return consumption.estimate_supply_quantiles(
        tables["stock_counts"], tables["facilities"]
    )


def inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all stock counts into the stored facility table in batches and return the table."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "inventory")
    store = inventory.merge_counts(
        tables["stock_counts"], tables["facilities"], output_path
    )
    return store.read(inventory.INVENTORY)
