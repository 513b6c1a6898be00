"""Allocation of existing stock across facilities to minimize expected shortages.

Each facility gets a few demand scenarios for the planning horizon. The probability of each
severity rank comes from its county's weather history, with the rank announced in the latest run
as a lower bound. Stock counts provide its baseline demand, the demand uplift per rank for its
resource type, and the variability of demand.

A unit's marginal value at a facility is the probability that demand reaches that unit. This value
is non-increasing, so greedily allocating a pool's stock by marginal value is optimal and needs
only a sort and a running total, with no solver. Units already in place get a bonus, which is
equivalent to charging a cost for every unit moved.
"""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
    zeroifnull,
)

from stormstock.functions import scoring
from stormstock.functions.times import add_hours
from stormstock.operators import weather
from stormstock.operators.consumption import join_counts_with_weather
from stormstock.operators.geography import UNLISTED_AREA, build_intra_area_edges
from stormstock.operators.runs import RunCalendar
from stormstock.operators.stock import History
from stormstock.scale.components import with_component
from stormstock.scale.ordered import OrderedGroups, over_group, sum_before
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.scale.tasks import run_concurrently

_POOL_KEYS = ["pool_id", "resource_type"]
# Equally likely low, medium and high demand: the median of each tercile of a normal distribution.
_SCENARIO_Z_SCORES = [
    NormalDist().inv_cdf(quantile) for quantile in (1 / 6, 1 / 2, 5 / 6)
]


def _get_announced_ranks(alerts: DataFrame, runs: RunCalendar, days: int) -> DataFrame:
    """Return each county's highest rank among the latest run's alerts active within ``days``."""
    now = col("retrieved_at")
    start = greatest(now, "effective_at")
    upcoming_alerts = weather.filter_alerts_for_runs(alerts, runs.latest()).filter(
        weather.is_active_at(start) & (start <= add_hours(now, 24 * days))
    )
    return weather.aggregate_county_ranks(upcoming_alerts).toDF(
        "county_fips", "announced_rank"
    )


def _estimate_rank_probabilities(
    alerts: DataFrame, runs: RunCalendar, days: int
) -> DataFrame:
    """Estimate an array of rank probabilities per alerted county from their share of past runs.

    Runs below the currently announced rank are counted as the announced rank.
    """
    past_rank = col("highest_severity_rank")
    announced_rank = zeroifnull(F.max("announced_rank"))

    def count_runs_at_least(rank: int) -> Column:
        return when(announced_rank >= rank, len(runs)).otherwise(
            count_if(past_rank >= rank)
        )

    probabilities = [
        (count_runs_at_least(rank) - count_runs_at_least(rank + 1)) / len(runs)
        for rank in scoring.RANKS
    ]
    return (
        weather.aggregate_county_ranks_by_run(alerts, runs)
        .unionByName(_get_announced_ranks(alerts, runs, days), allowMissingColumns=True)
        .groupBy("county_fips")
        .agg(array(*probabilities).alias("rank_chances"))
    )


def _uplift_at(rank: Column) -> Column:
    return zeroifnull(get("uplifts", rank))


def _estimate_demand_factors(history: History) -> tuple[DataFrame, DataFrame]:
    """Estimate per-resource ``uplifts`` by rank, and per-facility ``level`` and ``scatter``.

    ``level`` and ``scatter`` are the mean and standard deviation after removing the weather uplift.
    All three are log-scale multipliers of the declared demand.
    """
    rank = col("highest_severity_rank")
    log_ratio = col("log_ratio")
    observations = checkpoint(
        join_counts_with_weather(history).select(
            "facility_id", "resource_type", rank, log("demand_ratio").alias("log_ratio")
        )
    )
    means = [avg(when(rank == rank_value, log_ratio)) for rank_value in scoring.RANKS]
    uplifts = array(*[mean - means[0] for mean in means]).alias("uplifts")
    by_resource = broadcast_if_small(observations.groupBy("resource_type").agg(uplifts))
    baseline = log_ratio - _uplift_at(rank)
    by_facility = (
        observations.join(by_resource, "resource_type")
        .groupBy("facility_id")
        .agg(avg(baseline).alias("level"), stddev_pop(baseline).alias("scatter"))
    )
    return by_resource, by_facility


def with_demand_scenarios(history: History, days: int = 3) -> DataFrame:
    """Add ``scenarios`` to each facility: possible demand over ``days``, with probabilities."""

    def build_rank_scenarios(probability: Column, rank: Column) -> Column:
        def build_scenario(z_score: Column) -> Column:
            factor = exp(col("level") + _uplift_at(rank) + z_score * col("scatter"))
            demand = floor(factor * col("daily_demand_units") * days + 0.5)
            return struct(
                demand.alias("demand"),
                (probability / len(_SCENARIO_Z_SCORES)).alias("chance"),
            )

        return transform(lit(_SCENARIO_Z_SCORES), build_scenario)

    (by_resource, by_facility), by_county = run_concurrently(
        history.facilities.sparkSession,
        lambda: _estimate_demand_factors(history),
        lambda: broadcast_if_small(
            _estimate_rank_probabilities(history.alerts, history.runs, days)
        ),
    )
    scenarios = flatten(
        transform(coalesce("rank_chances", lit([1.0])), build_rank_scenarios)
    )
    possible_scenarios = F.filter(scenarios, lambda scenario: scenario.chance > 0)
    return (
        history.facilities.join(by_facility, "facility_id", "left")
        .fillna(0.0, ["level", "scatter"])
        .join(by_resource, "resource_type", "left")
        .join(by_county, "county_fips", "left")
        .select(*history.facilities.columns, possible_scenarios.alias("scenarios"))
    )


def with_pool(
    facilities: DataFrame, counties: DataFrame, borders: DataFrame
) -> DataFrame:
    """Add ``area`` and ``pool_id``, the lowest county FIPS code reachable within the area.

    Each isolated or unlisted county forms its own pool.
    """
    edges = build_intra_area_edges(borders, counties).select(
        "county_fips", "neighbor_fips"
    )
    pools = with_component(
        counties.select("county_fips", "area"), col("county_fips"), edges
    )
    return facilities.join(broadcast_if_small(pools), "county_fips", "left").select(
        *facilities.columns,
        coalesce("area", lit(UNLISTED_AREA)).alias("area"),
        coalesce("component", "county_fips").alias("pool_id"),
    )


def _expected_value(value_func: Callable[[Column], Column]) -> Column:
    def accumulate(acc: Column, scenario: Column) -> Column:
        return acc + scenario.chance * value_func(scenario.demand)

    return aggregate("scenarios", lit(0.0), accumulate)


def _expected_shortage(units_col: str) -> Column:
    return _expected_value(lambda demand: greatest(demand - col(units_col), lit(0)))


def _build_marginal_value_tiers(facilities: DataFrame, move_cost: float) -> DataFrame:
    """Split each facility's potential stock into tiers of units with equal marginal value."""
    on_hand = col("on_hand_units").cast("long")
    upper_bound = col("top")
    levels = sort_array(array_union(col("scenarios.demand"), array(lit(0), on_hand)))
    upper_bounds = F.slice("levels", 2, array_size("levels"))
    units = upper_bound - get("levels", "layer")
    in_place = (upper_bound <= on_hand).cast("int")
    marginal_value = (
        _expected_value(lambda demand: (demand >= upper_bound).cast("int"))
        + in_place * move_cost
    )
    return (
        facilities.withColumn("levels", levels)
        .select("*", posexplode(upper_bounds).alias("layer", "top"))
        .select(
            *_POOL_KEYS,
            "facility_id",
            "layer",
            units.alias("units"),
            (units * in_place).alias("units_in_place"),
            (-marginal_value).alias("turn"),
        )
    )


def allocate(facilities: DataFrame, move_cost: float = 0.05) -> DataFrame:
    """Allocate stock to the facilities, which must have ``scenarios``, ``area`` and ``pool_id``.

    Each pool's total per resource type is preserved. The plan minimizes expected shortage plus
    ``move_cost`` per unit moved, given as a positive fraction of the cost of one unit of shortage.
    """
    facilities = checkpoint(facilities)
    tiers = _build_marginal_value_tiers(facilities, move_cost)
    ranked_tiers = OrderedGroups.of(
        tiers, _POOL_KEYS, ["turn", "layer", "facility_id"]
    ).with_aggregates(
        given_out=sum_before("units"), pool_units=over_group(F.sum, "units_in_place")
    )
    allocated = least("units", greatest(col("pool_units") - col("given_out"), lit(0)))
    planned = ranked_tiers.rows.groupBy("facility_id").agg(
        F.sum(allocated).alias("planned_units")
    )
    return (
        facilities.join(planned, "facility_id", "left")
        .fillna({"planned_units": 0})
        .select(
            "facility_id",
            "county_fips",
            "area",
            *_POOL_KEYS,
            "on_hand_units",
            "planned_units",
            (col("planned_units") - col("on_hand_units")).alias("net_units"),
            _expected_value(lambda demand: demand).alias("expected_demand"),
            _expected_shortage("on_hand_units").alias("expected_shortage_now"),
            _expected_shortage("planned_units").alias("expected_shortage_planned"),
        )
    )
