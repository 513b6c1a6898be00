"""Filter active alerts and aggregate them by county."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    sort_array,
    struct,
    unix_micros,
)

from stormstock.operators.runs import RunCalendar

# Defaults for counties with no active alert. 'None' is a literal string, as shown in the report.
NO_ALERT_DEFAULTS = {
    "active_alert_count": 0,
    "highest_severity_rank": 0,
    "highest_severity": "None",
    "active_events": "None",
}


def is_active_at(timestamp: Column) -> Column:
    """Check if an alert is active at ``timestamp``. Bounds are inclusive; null means unbounded."""
    start = col("effective_at")
    end = col("expires_at")
    return (start.isNull() | (start <= timestamp)) & (end.isNull() | (timestamp <= end))


def filter_active_at_retrieval(alerts: DataFrame) -> DataFrame:
    """Keep rows active at their own retrieval time, so results never depend on wall-clock time."""
    return alerts.filter(is_active_at(col("retrieved_at")))


def filter_alerts_for_runs(alerts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Keep rows retrieved for any of the given runs, whether active or not."""
    return alerts.filter(runs.has_run_at("retrieved_at"))


def count_rows_per_run(alerts: DataFrame, runs: RunCalendar) -> dict[int, int]:
    """Count the rows retrieved for each run, keyed by run timestamp in microseconds."""
    row_counts = (
        filter_alerts_for_runs(alerts, runs)
        .groupBy(unix_micros("retrieved_at"))
        .count()
    )
    return dict.fromkeys(runs.micros, 0) | dict(row_counts.collect())


def active_alerts(alerts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return rows retrieved for any of the given runs and active at the time of that run."""
    return filter_active_at_retrieval(filter_alerts_for_runs(alerts, runs))


def get_active_alerts_by_run(alerts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return each run's active alerts, with ``retrieved_at`` renamed to ``as_of``."""
    return active_alerts(alerts, runs).withColumnRenamed("retrieved_at", "as_of")


def alert_count() -> Column:
    """Return an aggregate expression that counts distinct alerts among active alert rows."""
    return count_distinct("alert_id").alias("active_alert_count")


def label_aggregates() -> list[Column]:
    """Return aggregates over active alerts: highest severity rank, its label and the event list.

    Labels tie only at rank 0; taking the maximum label keeps the result independent of row order.
    Only event names, which have low cardinality, are collected into a set.
    """
    max_severity = F.max(struct("severity_rank", "severity"))
    return [
        max_severity["severity_rank"].alias("highest_severity_rank"),
        max_severity["severity"].alias("highest_severity"),
        array_join(sort_array(collect_set("event")), "; ").alias("active_events"),
    ]


def aggregate_county_labels(
    active_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the highest severity and events of active alerts by county and ``group_keys``."""
    return (
        active_df.groupBy(*group_keys, "county_fips", "event", "severity")
        .agg(F.max("severity_rank").alias("severity_rank"))
        .groupBy(*group_keys, "county_fips")
        .agg(*label_aggregates())
    )


def county_weather(active_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate active alert count, highest severity and events by county and ``group_keys``.

    IDs and labels are deduplicated separately, each by a plain hash aggregate that spreads a skewed
    county across all tasks. A single aggregation would buffer a set of events for every ID.
    """
    county_keys = [*group_keys, "county_fips"]
    return (
        active_df.groupBy(county_keys)
        .agg(alert_count())
        .join(aggregate_county_labels(active_df, group_keys), county_keys)
    )


def aggregate_county_ranks(
    active_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate only each alerted county's highest rank: far cheaper, and enough for scoring."""
    return active_df.groupBy(*group_keys, "county_fips").agg(
        F.max("severity_rank").alias("highest_severity_rank")
    )


def aggregate_county_ranks_by_run(alerts: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return the highest severity rank per alerted county and ``run_index``."""
    return aggregate_county_ranks(
        get_active_alerts_by_run(alerts, runs), ["as_of"]
    ).select(
        runs.last_index_by("as_of").alias("run_index"),
        "county_fips",
        "highest_severity_rank",
    )
