"""Tests for logistics plans. Optimal plans aren't unique, so check feasibility and optimality."""

from __future__ import annotations

import itertools
from collections import Counter
from operator import itemgetter
from random import Random

import pytest

from stormstock import schemas
from stormstock.jobs.transfer_plan import COUNTY_TRANSFERS
from stormstock.operators import prepositioning, transport
from stormstock.operators.stock import History
from stormstock.plans.logistics import optimal_transfer_plan, stock_prepositioning_plan
from stormstock.sources.store import Store
from stormstock.sources.tables import Tables
from tests.support import plain_graphs
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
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


def test_stored_transfers_are_feasible_and_reconcile_with_totals(
    spark, data_dir, tmp_path
):
    totals_df = optimal_transfer_plan(spark, data_dir, tmp_path)
    tables = Tables(spark, data_dir)
    adjacency = plain_graphs.build_adjacency(
        row.values() for row in read_table_rows(data_dir, "county_borders")
    )
    area_by_county = {
        row["county_fips"]: row["area"] for row in read_table_rows(data_dir, "counties")
    }
    sent = Counter()
    received = Counter()
    moved = Counter()
    cost = Counter()
    transfers = collect_tuples(Store(spark, tmp_path).read(COUNTY_TRANSFERS))
    for area, resource, sender, receiver, units, crossings in transfers:
        distances = plain_graphs.distances(
            adjacency, sender, lambda county: area_by_county.get(county) == area
        )
        assert units > 0 and crossings == distances[receiver]
        sent[sender, resource] += units
        received[receiver, resource] += units
        moved[area, resource] += units
        cost[area, resource] += units * crossings
    for row in collect_dicts(
        transport.compute_county_balances(tables.latest_scores(), tables["counties"])
    ):
        key = row["county_fips"], row["resource_type"]
        assert sent.pop(key, 0) <= row["offer"] and received.pop(key, 0) <= row["need"]
    assert not sent and not received
    assert all(
        row[4:] == (moved[row[:2]], cost[row[:2]]) for row in collect_tuples(totals_df)
    )


def test_transfer_plans_match_min_cost_flow_on_random_graphs(spark):
    rng = Random(11)
    counties = []
    borders = []
    balances = []
    expected = []
    for area in map(str, range(150)):
        fips_codes = [f"{area:0>3}{i:02}" for i in range(12)]
        edges = {tuple(rng.sample(fips_codes, 2)) for _ in range(13)}
        demand = {fips: rng.randint(1, 9) for fips in rng.sample(fips_codes, 5)}
        supply = {fips: rng.randint(1, 9) for fips in rng.sample(fips_codes, 5)}
        counties += [{"county_fips": fips, "area": area} for fips in fips_codes]
        borders += edges
        balances += [
            (fips, "water", demand.get(fips, 0), supply.get(fips, 0), area)
            for fips in fips_codes
        ]
        distances = {
            fips: plain_graphs.distances(plain_graphs.build_adjacency(edges), fips)
            for fips in supply
        }
        costs = {
            (src, dst): distances[src][dst]
            for src in supply
            for dst in demand
            if dst in distances[src]
        }
        expected.append(
            (area, *plain_graphs.solve_min_cost_flow(supply, demand, costs))
        )
    schema = "county_fips string, resource_type string, need bigint, offer bigint, area string"
    balances = create_df(spark, schema, balances)
    geography_dfs = (
        create_df(spark, schemas.COUNTIES, counties),
        create_df(spark, schemas.COUNTY_BORDERS, borders),
    )
    totals_df = transport.summarize_transfer_plan(
        balances, transport.plan_min_cost_transfers(balances, *geography_dfs)
    )
    assert_same_rows(
        totals_df.select("area", "moved_units", "unit_crossings"), expected
    )


def test_prepositioning_conserves_pool_stock_and_reduces_expected_shortage(
    spark, data_dir
):
    plan = collect_dicts(stock_prepositioning_plan(spark, data_dir))
    facilities = read_table_rows(data_dir, "facilities")
    get_facility_stock = itemgetter("facility_id", "on_hand_units")
    assert sorted(map(get_facility_stock, plan)) == sorted(
        map(get_facility_stock, facilities)
    )

    def compute_shortage_reduction(rows):
        return sum(
            row["expected_shortage_now"] - row["expected_shortage_planned"]
            for row in rows
        )

    assert (
        compute_shortage_reduction(plan) > 0
        and min(row["planned_units"] for row in plan) >= 0
    )
    for pool in group_rows(plan, itemgetter("pool_id", "resource_type")).values():
        assert (
            sum(row["net_units"] for row in pool) == 0
            and compute_shortage_reduction(pool) >= -1e-6
        )
        assert len({row["area"] for row in pool}) == 1


def test_small_pool_allocation_matches_brute_force_optimum(spark):
    rng, move_cost, rows = Random(2), 0.15, []
    for pool, member in itertools.product(range(40), range(3)):
        scenarios = [(rng.randrange(8), probability) for probability in (0.1, 0.3, 0.6)]
        rows.append(
            (
                f"{pool}-{member}",
                "",
                "",
                str(pool),
                "water",
                rng.randrange(6),
                scenarios,
            )
        )
    schema = (
        "facility_id string, county_fips string, area string, pool_id string, "
        "resource_type string, on_hand_units int, "
        "scenarios array<struct<demand: bigint, chance: double>>"
    )
    plan_df = prepositioning.allocate(spark.createDataFrame(rows, schema), move_cost)
    planned_units = dict(collect_tuples(plan_df.select("facility_id", "planned_units")))

    def compute_loss(row, units):
        shortage = sum(
            probability * max(demand - units, 0) for demand, probability in row[6]
        )
        return shortage + move_cost * max(units - row[5], 0)

    for pool in group_rows(rows, itemgetter(3)).values():
        total = sum(row[5] for row in pool)
        allocations = [
            allocation
            for allocation in itertools.product(range(total + 1), repeat=3)
            if sum(allocation) == total
        ]
        min_loss = min(
            sum(map(compute_loss, pool, allocation)) for allocation in allocations
        )
        assert sum(
            compute_loss(row, planned_units[row[0]]) for row in pool
        ) == pytest.approx(min_loss)


def compute_demand_probabilities(spark, *latest_alerts) -> dict[str, dict[int, float]]:
    """Return each facility's demand distribution after four runs, two in a storm with 4x demand."""
    facilities_df = create_facilities_df(
        spark,
        facility("observed"),
        facility("stormy"),
        facility("calm", county="02002"),
    )
    counts_df = create_stock_counts_df(
        spark,
        count(1, "observed", 1, 5, demand=10),
        count(2, "observed", 13, 5, demand=40),
    )
    alerts_df = create_alerts_df(
        spark, make_alert("a1", 12), make_alert("a1", 24), *latest_alerts
    )
    history = History(facilities_df, counts_df, alerts_df, make_calendar(0, 12, 24, 36))
    probabilities = {}
    for row in collect_dicts(prepositioning.with_demand_scenarios(history)):
        scenarios_by_demand = group_rows(row["scenarios"], itemgetter("demand"))
        probabilities[row["facility_id"]] = {
            units: sum(s["chance"] for s in scenarios)
            for units, scenarios in scenarios_by_demand.items()
        }
    return probabilities


def test_county_with_storm_history_has_higher_expected_demand(spark):
    probabilities = compute_demand_probabilities(spark)
    assert probabilities["calm"] == pytest.approx({30: 1})
    assert (
        probabilities["stormy"]
        == probabilities["observed"]
        == pytest.approx({30: 0.5, 120: 0.5})
    )


def test_demand_scenarios_include_alerts_within_planning_horizon(spark):
    upcoming_alert = make_alert("a2", 36, start=60, county="02002")
    beyond_horizon_alert = make_alert("a3", 36, start=109)
    expired_alert = make_alert("a4", 36, end=35)
    probabilities = compute_demand_probabilities(
        spark, upcoming_alert, beyond_horizon_alert, expired_alert
    )
    assert probabilities["calm"] == pytest.approx({120: 1})
    assert probabilities["stormy"] == pytest.approx({30: 0.5, 120: 0.5})
