"""Population and facility exposure to alerts. Facilities are aggregated by county before joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)

from stormstock.functions.scoring import SEVERE_RANK
from stormstock.operators import weather
from stormstock.operators.risk import county_supply
from stormstock.operators.runs import RunCalendar
from stormstock.scale.components import with_component
from stormstock.scale.staging import broadcast_if_small, checkpoint

_SUPPLY_COUNT_COLUMNS = ["facility_count", "critical_count"]
_RUNS_PER_WORD = 64


def with_county_supply(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add the total and critical facility counts for each row's county, defaulting to 0."""
    supply = broadcast_if_small(county_supply(facilities))
    return df.join(supply, "county_fips", "left").fillna(0, _SUPPLY_COUNT_COLUMNS)


def compute_alert_impact(
    active_alerts: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Count the counties, facilities, critical facilities and population under each active alert."""
    alert_counties = active_alerts.groupBy("alert_id", "county_fips").agg(
        F.max("severity_rank").alias("rank")
    )
    return (
        with_county_supply(alert_counties, facilities)
        .join(counties.select("county_fips", "population"), "county_fips", "left")
        .groupBy("alert_id")
        .agg(
            F.max("rank").alias("severity_rank"),
            count("*").alias("county_count"),
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in [*_SUPPLY_COUNT_COLUMNS, "population"]
            ],
        )
    )


def compute_population_exposure(
    alerts: DataFrame, facilities: DataFrame, counties: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Compute the total, alerted, severely alerted and unserved population per run and area.

    A county under severe weather is unserved if it has no facilities or all of them are CRITICAL.
    """
    ranks = weather.aggregate_county_ranks(
        weather.get_active_alerts_by_run(alerts, runs), ["as_of"]
    )
    rank = col("highest_severity_rank")
    conditions = {
        "population": lit(True),
        "alerted_population": rank.isNotNull(),
        "severe_population": rank >= SEVERE_RANK,
        "unserved_population": (rank >= SEVERE_RANK)
        & (col("critical_count") == col("facility_count")),
    }
    return (
        with_county_supply(counties, facilities)
        .withColumn("as_of", explode(runs.times()))
        .join(ranks, ["as_of", "county_fips"], "left")
        .groupBy("as_of", "area")
        .agg(
            *[
                zeroifnull(F.sum(when(condition, col("population")))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def compound_hazards(
    alerts: DataFrame, facilities: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Find pairs of events that co-occur in a county and run, with their frequency and coverage.

    To avoid a self-join on individual alerts or runs, the active runs of each county and event
    are packed into bitmasks, so one bitwise AND finds the co-occurrences across 64 runs.
    The join operates on these aggregates, regardless of the number of alert rows.
    """
    run_index = col("run_index")
    bitmasks = checkpoint(
        weather.get_active_alerts_by_run(alerts, runs)
        .select("county_fips", "event", runs.last_index_by("as_of").alias("run_index"))
        .groupBy(
            "county_fips", floor(run_index / _RUNS_PER_WORD).alias("word"), "event"
        )
        .agg(bit_or(expr(f"shiftleft(1L, run_index % {_RUNS_PER_WORD})")).alias("runs"))
    )
    event_totals = bitmasks.groupBy("event").agg(
        F.sum(bit_count("runs")).alias("total")
    )

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in ("event", "runs", "total")}
        return df.withColumnsRenamed(renames)

    shared_run_count = bit_count(col("runs_a").bitwiseAND(col("runs_b")))
    county_pairs = (
        add_suffix(bitmasks, "a")
        .join(add_suffix(bitmasks, "b"), ["county_fips", "word"])
        .filter((col("event_a") < col("event_b")) & (shared_run_count > 0))
        .groupBy("event_a", "event_b", "county_fips")
        .agg(F.sum(shared_run_count).alias("occasions"))
    )
    pairs = (
        with_county_supply(county_pairs, facilities)
        .groupBy("event_a", "event_b")
        .agg(
            F.sum("occasions").alias("occasion_count"),
            count("*").alias("county_count"),
            F.sum("facility_count").alias("facility_count"),
        )
    )
    union_count = col("total_a") + col("total_b") - col("occasion_count")
    return (
        pairs.join(add_suffix(event_totals, "a"), "event_a")
        .join(add_suffix(event_totals, "b"), "event_b")
        .select(*pairs.columns, (col("occasion_count") / union_count).alias("overlap"))
    )


def find_storm_regions(
    alerts: DataFrame, facilities: DataFrame, borders: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Label each run's alerted counties with their region (connected component) and its totals."""

    def build_node_id(county_col: str) -> Column:
        return concat_ws("/", unix_micros("as_of"), county_col)

    alerted_counties = checkpoint(
        weather.get_active_alerts_by_run(alerts, runs)
        .select("as_of", "county_fips")
        .distinct()
    )
    alerted_neighbors = alerted_counties.withColumnRenamed(
        "county_fips", "neighbor_fips"
    )
    edges = (
        alerted_counties.join(borders, "county_fips")
        .join(alerted_neighbors, ["as_of", "neighbor_fips"], "left_semi")
        .select(build_node_id("county_fips"), build_node_id("neighbor_fips"))
    )
    members = with_component(
        alerted_counties, build_node_id("county_fips"), edges
    ).select(
        "as_of", "county_fips", substring_index("component", "/", -1).alias("region_id")
    )
    regions = (
        with_county_supply(members, facilities)
        .groupBy("as_of", "region_id")
        .agg(
            count("*").alias("county_count"),
            *[F.sum(name).alias(name) for name in _SUPPLY_COUNT_COLUMNS],
        )
    )
    return members.join(regions, ["as_of", "region_id"]).select(
        *members.columns, "county_count", *_SUPPLY_COUNT_COLUMNS
    )
