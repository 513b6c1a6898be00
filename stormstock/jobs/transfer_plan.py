"""Write the minimum-cost county-to-county transfer plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormstock.operators import transport
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table

COUNTY_TRANSFERS = Table("county_transfers", transport.COUNTY_TRANSFERS_SCHEMA)


def write_plan(
    scores: DataFrame, counties: DataFrame, borders: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the transfer plan and return totals per area and resource from the stored rows."""
    store = Store(scores.sparkSession, folder)
    balances = checkpoint(transport.compute_county_balances(scores, counties))
    transfers = transport.plan_min_cost_transfers(balances, counties, borders)
    store.commit(COUNTY_TRANSFERS.replace(transfers))
    return transport.summarize_transfer_plan(balances, store.read(COUNTY_TRANSFERS))
