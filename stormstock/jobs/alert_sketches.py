"""Mergeable daily HyperLogLog sketches for approximate distinct counts over the alert history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    xxhash64,
)

from stormstock.operators.geography import with_area
from stormstock.scale.staging import checkpoint
from stormstock.sources.store import Store, Table

# HyperLogLog with 2^14 registers: at most about 8 KB per sketch, with a standard error under 1%.
_REGISTER_BITS = 14

DAILY_SKETCHES = Table(
    "daily_sketches", "area string, alert_day string, row_count bigint, sketch binary"
)


def write_daily_sketches(alerts: DataFrame, counties: DataFrame, folder: str) -> Store:
    """Write one alert id sketch per area and UTC day, overwriting only the days in ``alerts``."""
    store = Store(alerts.sparkSession, folder)
    sketches = checkpoint(
        with_area(alerts, counties)
        .groupBy("area", to_date("retrieved_at").alias("alert_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("alert_id"), _REGISTER_BITS).alias("sketch"),
        )
        .withColumn("alert_day", col("alert_day").cast("string"))
    )
    unchanged_df = store.read(DAILY_SKETCHES).join(sketches, "alert_day", "left_anti")
    store.commit(DAILY_SKETCHES.replace(sketches.unionByName(unchanged_df)))
    return store


def estimate_distinct_alerts(store: Store) -> DataFrame:
    """Merge sketches into row counts and estimated distinct alerts by area and day, with totals."""
    return (
        store.read(DAILY_SKETCHES)
        .cube("area", "alert_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_alerts"),
        )
        .fillna("all", ["area", "alert_day"])
    )
