"""Track changes to each county's alerts between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from stormstock.operators import weather
from stormstock.operators.runs import RunCalendar
from stormstock.scale.ordered import in_skewed_group

_ALERT_COUNTY_KEYS = ["alert_id", "county_fips"]
_TRACKED_COLUMNS = ["severity_rank", "effective_at", "expires_at"]


def diff_consecutive_runs(alerts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Count the added, removed, raised, lowered and unchanged alerts per run and county.

    Each row is emitted for its own run and, as the previous state, for the next run. A single
    aggregation then aligns the two, avoiding a self-join.
    """
    is_current = col("runs_later") == 0
    current_rank = col("now")
    previous_rank = col("before")
    change_conditions = {
        "added": previous_rank.isNull(),
        "removed": current_rank.isNull(),
        "raised": current_rank > previous_rank,
        "lowered": current_rank < previous_rank,
        "unchanged": current_rank == previous_rank,
    }
    return (
        weather.filter_alerts_for_runs(alerts, runs)
        .withColumn("run_index", runs.last_index_by("retrieved_at"))
        .withColumn("runs_later", explode(lit([0, 1])))
        .withColumn("run_index", col("run_index") + col("runs_later"))
        .filter(col("run_index").between(1, len(runs) - 1))
        .groupBy("run_index", *_ALERT_COUNTY_KEYS)
        .agg(
            F.max(when(is_current, col("severity_rank"))).alias("now"),
            F.max(when(~is_current, col("severity_rank"))).alias("before"),
        )
        .groupBy(runs.time_at(col("run_index")).alias("as_of"), "county_fips")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )


def is_skewed_alert(alerts: DataFrame, runs: RunCalendar) -> Column:
    """Return a predicate for alerts estimated to have too many rows in these runs for one task."""
    return in_skewed_group(weather.filter_alerts_for_runs(alerts, runs), ["alert_id"])


def _state(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate or window expressions for an alert-county pair's state at one run."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    def null_if_unbounded(bound_name: str, aggregate: Column) -> Column:
        return when(
            apply_window(bool_and(col(bound_name).isNotNull())), apply_window(aggregate)
        ).alias(bound_name)

    return [
        apply_window(F.max("severity_rank")).alias("severity_rank"),
        null_if_unbounded("effective_at", F.min("effective_at")),
        null_if_unbounded("expires_at", F.max("expires_at")),
    ]


def extend_versions(
    open_versions: DataFrame,
    alerts: DataFrame,
    runs: RunCalendar,
    is_skewed: Column | None = None,
) -> DataFrame:
    """Return the updated open SCD Type 2 versions plus any new versions from the given runs.

    The runs must directly follow the open versions. A version stays open while consecutive runs
    list its alert and county with the same rank and validity period.

    Rows are shuffled once, by alert, since an alert's rows are similar and compress well
    together. Rows matching ``is_skewed_alert`` are pre-aggregated to one per alert-county pair
    and run to bound task size. Callers with many loads can detect skew once and pass
    ``is_skewed``.
    """
    if is_skewed is None:
        is_skewed = is_skewed_alert(alerts, runs)
    run_alerts = weather.filter_alerts_for_runs(alerts, runs).select(
        *_ALERT_COUNTY_KEYS, col("retrieved_at").alias("valid_from"), *_TRACKED_COLUMNS
    )
    # All windows share one sort. Sort by county first, because alert ids tend to share a prefix.
    partition_keys = ["county_fips", "alert_id"]
    run_states = (
        run_alerts.filter(~is_skewed)
        .unionByName(
            run_alerts.filter(is_skewed)
            .groupBy(*partition_keys, "valid_from")
            .agg(*_state())
        )
        .unionByName(open_versions.drop("valid_to"))
        .repartition("alert_id")
        .select(
            *partition_keys,
            "valid_from",
            *_state(Window.partitionBy(*partition_keys, "valid_from")),
        )
        .withColumn("run_index", runs.last_index_by("valid_from"))
    )
    ordered_window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(*_TRACKED_COLUMNS)
    previous_run = col("run_before")
    follows_gap = previous_run.isNull() | (col("run_index") > previous_run + 1)
    last_run = coalesce(lead(previous_run).over(ordered_window), "pair_last_run")
    return (
        run_states.withColumns(
            {
                "run_before": lag("run_index").over(ordered_window),
                "state_before": lag(state).over(ordered_window),
                "pair_last_run": F.max("run_index").over(full_window),
            }
        )
        .filter(follows_gap | (state != col("state_before")))
        .withColumn("valid_to", runs.time_at(last_run + 1))
        .select(open_versions.columns)
    )
