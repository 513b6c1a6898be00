"""Compute point-in-time risk scores and backtest them against observed stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from stormstock.functions.times import add_hours
from stormstock.operators import risk, stock, weather
from stormstock.operators.runs import RunCalendar

# Stockout prediction horizon, measured from the time of a score or stock count.
HORIZON_HOURS = 72

_COUNT_COLUMNS = [*stock.RECENCY_COLUMNS, *stock.QUANTITY_COLUMNS]
_SCORE_COLUMNS = [
    "as_of",
    "facility_id",
    "count_id",
    *stock.QUANTITY_COLUMNS,
    "days_of_supply",
    "highest_severity_rank",
    "supply_status",
    "risk_score",
    "risk_band",
]


def _get_newly_known_counts(counts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return the latest newly available stock count for each facility and run."""
    first_available_run = runs.first_index_from(greatest("counted_at", "received_at"))
    return (
        counts.filter(stock.has_valid_quantities())
        .groupBy("facility_id", first_available_run.alias("from_run"))
        .agg(F.max(struct(*_COUNT_COLUMNS)).alias("count"))
    )


def _get_horizon_counts(counts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return the latest count and stockout times that enter each run's horizon, per facility."""
    counted_at = col("counted_at")
    first_horizon_run = runs.first_index_from(add_hours(counted_at, -HORIZON_HOURS))
    return (
        stock.usable_counts(counts)
        .groupBy("facility_id", first_horizon_run.alias("from_run"))
        .agg(
            F.max(counted_at).alias("last_count_at"),
            F.max(when(col("on_hand_units") == 0, counted_at)).alias("last_empty_at"),
        )
    )


def _score_by_run(history: stock.History, updates: DataFrame) -> DataFrame:
    """Score every facility at every run, using the running maximum of each ``updates`` column.

    The as-of join is implemented as a union and a window. ``updates`` is pre-aggregated by
    facility and ``from_run``, so window size is bounded by the number of runs, not stock counts.
    """
    runs = history.runs
    initial_state = stock.mark_uncounted(history.facilities).select(
        "facility_id",
        lit(-1).alias("from_run"),
        struct(*_COUNT_COLUMNS).alias("count"),
        struct("county_fips", "safety_stock_days").alias("facility"),
    )
    timeline = initial_state.unionByName(updates, allowMissingColumns=True)
    state_columns = timeline.drop("facility_id", "from_run").columns
    ordered_window = Window.partitionBy("facility_id").orderBy("from_run")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    facility_states = (
        timeline.select(
            "facility_id",
            *[F.max(name).over(running_window).alias(name) for name in state_columns],
            greatest("from_run", lit(0)).alias("first"),
            (lead("from_run", default=len(runs)).over(ordered_window) - 1).alias(
                "last"
            ),
        )
        .filter(col("facility").isNotNull() & (col("first") <= col("last")))
        .select("*", "facility.*", "count.*")
        .withColumn("run_index", explode(sequence("first", "last")))
        .withColumn("as_of", runs.time_at(col("run_index")))
    )
    county_ranks = weather.aggregate_county_ranks_by_run(history.alerts, runs)
    return risk.with_score(
        risk.with_weather(facility_states, county_ranks, ["run_index"])
    )


def compute_point_in_time_risk(history: stock.History) -> DataFrame:
    """Score every facility at every run, using the latest count taken and received by then."""
    return _score_by_run(
        history, _get_newly_known_counts(history.counts, history.runs)
    ).select(_SCORE_COLUMNS)


def build_labeled_cases(history: stock.History) -> DataFrame:
    """Return the point-in-time scores that have a count within the horizon, labeled ``ran_out``.

    Known counts and future outcomes share one timeline, which avoids joining two tables that
    each have a row per facility and run.
    """
    updates = _get_newly_known_counts(history.counts, history.runs).unionByName(
        _get_horizon_counts(history.counts, history.runs), allowMissingColumns=True
    )
    has_stockout = (col("last_empty_at") > col("as_of")).eqNullSafe(True)
    return (
        _score_by_run(history, updates)
        .filter(col("last_count_at") > col("as_of"))
        .select(*_SCORE_COLUMNS, has_stockout.alias("ran_out"))
    )


def compute_stockout_rates(labeled_cases: DataFrame) -> DataFrame:
    """Compute the observed stockout rate for each risk band and severity rank."""
    return labeled_cases.groupBy("risk_band", "highest_severity_rank").agg(
        count("*").alias("case_count"),
        count_if("ran_out").alias("stockout_count"),
        (count_if("ran_out") / count("*")).alias("stockout_rate"),
        avg("risk_score").alias("mean_risk_score"),
    )
