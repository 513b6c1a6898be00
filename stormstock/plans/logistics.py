"""Queries that plan supply transfers and stock allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import transfer_plan
from stormstock.operators import prepositioning, relief_routes, transfers
from stormstock.session import new_output_path
from stormstock.sources.tables import Tables


def surplus_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan surplus transfers from unalerted facilities to understocked ones, highest risk first."""
    tables = Tables(spark, data_dir)
    return transfers.plan_surplus_transfers(tables.latest_scores(), tables["counties"])


def relief_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest county that can safely supply each facility with a critical shortage."""
    tables = Tables(spark, data_dir)
    return relief_routes.compute_relief_distance(
        tables["facilities"], tables.active_alerts(), tables["county_borders"]
    )


def optimal_transfer_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plan that covers the most shortage at minimum transport cost; return its totals."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "transfer-plan")
    return transfer_plan.write_plan(
        tables.latest_scores(),
        tables["counties"],
        tables["county_borders"],
        output_path,
    )


def stock_prepositioning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to facilities to minimize expected shortages over three days."""
    tables = Tables(spark, data_dir)
    facilities = prepositioning.with_demand_scenarios(tables.history())
    return prepositioning.allocate(
        prepositioning.with_pool(
            facilities, tables["counties"], tables["county_borders"]
        )
    )
