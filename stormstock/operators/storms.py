"""Severe storm tracking across counties and runs, and storm impact summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    format_string,
    split,
    zeroifnull,
)

from stormstock.functions.scoring import SEVERE_RANK
from stormstock.functions.times import add_hours
from stormstock.operators import stock, weather
from stormstock.operators.geography import build_border_edges
from stormstock.operators.runs import RunCalendar
from stormstock.scale.components import with_component
from stormstock.scale.staging import broadcast_if_small, checkpoint

# How long after a storm's last hit on a county stockouts there are still attributed to it.
AFTERMATH_HOURS = 72
_STORM_KEYS = ["first_as_of", "origin_fips"]


def build_storm_tracks(
    alerts: DataFrame, borders: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Label each hit (a county and run with a severe alert) with its storm's first run and county.

    A storm is a connected component of hits, with edges between the same or adjacent counties in
    the same or consecutive runs. This allows storms to move, split and merge.
    """

    def build_node_id(run_column: str, county_column: str) -> Column:
        """Build an id that sorts by run, then county, so a storm's minimum id is its origin."""
        return format_string("%010d/%s", run_column, county_column)

    severe_alerts = alerts.filter(col("severity_rank") >= SEVERE_RANK)
    hits = checkpoint(weather.aggregate_county_ranks_by_run(severe_alerts, runs))
    nodes = hits.select("county_fips", "run_index")
    same_county_edges = nodes.withColumn("neighbor_fips", col("county_fips"))
    target_keys = ["neighbor_fips", "later_run"]
    edges = (
        nodes.join(build_border_edges(borders), "county_fips")
        .unionByName(same_county_edges)
        .withColumn("later_run", explode(array("run_index", col("run_index") + 1)))
        .join(nodes.toDF(*target_keys), target_keys, "left_semi")
        .select(
            build_node_id("run_index", "county_fips"),
            build_node_id("later_run", "neighbor_fips"),
        )
    )
    origin = split("component", "/", 2)
    return with_component(
        hits, build_node_id("run_index", "county_fips"), edges
    ).select(
        runs.time_at(origin[0].cast("int")).alias("first_as_of"),
        origin[1].alias("origin_fips"),
        runs.time_at(col("run_index")).alias("as_of"),
        "county_fips",
        "highest_severity_rank",
    )


def summarize_storm_impact(
    storm_tracks: DataFrame,
    counties: DataFrame,
    facilities: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """Total the counties, population, facilities and stockouts per ``build_storm_tracks`` storm.

    A county is in at most one storm per two consecutive runs, which bounds join fan-out per count.
    """
    storm_county_keys = [*_STORM_KEYS, "county_fips"]
    impact_periods = storm_tracks.groupBy(storm_county_keys).agg(
        F.min("as_of").alias("first_hit"), F.max("as_of").alias("last_hit")
    )
    attribution_end = add_hours("last_hit", AFTERMATH_HOURS)
    stockouts = (
        stock.usable_counts(counts)
        .filter(col("on_hand_units") == 0)
        .join(facilities.select("facility_id", "county_fips"), "facility_id")
        .join(broadcast_if_small(impact_periods), "county_fips")
        .filter(col("counted_at").between(col("first_hit"), attribution_end))
        .groupBy(storm_county_keys)
        .agg(count_distinct("facility_id").alias("stockout_count"))
    )
    facility_counts = facilities.groupBy("county_fips").agg(
        count("*").alias("facility_count")
    )
    metric_columns = "population", "facility_count", "stockout_count"
    return (
        impact_periods.join(
            counties.select("county_fips", "population"), "county_fips", "left"
        )
        .join(facility_counts, "county_fips", "left")
        .join(stockouts, storm_county_keys, "left")
        .groupBy(_STORM_KEYS)
        .agg(
            F.max("last_hit").alias("last_as_of"),
            count("*").alias("county_count"),
            *[zeroifnull(F.sum(name)).alias(name) for name in metric_columns],
        )
    )
