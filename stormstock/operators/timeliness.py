"""Data freshness metrics: late-arriving data, stale reports and underreported weather severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, to_date, when

from stormstock.functions import scoring
from stormstock.functions.times import hours_between, snapshot_time
from stormstock.operators import alert_rules, risk, weather
from stormstock.operators.snapshots import is_regular_snapshot
from stormstock.scale.percentiles import exact_percentiles
from stormstock.scale.staging import broadcast_if_small, checkpoint


def compute_arrival_delays(snapshots: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute percentiles of the hours from retrieval or count to arrival, per feed and UTC day.

    These indicate how long late-arriving data can still change a day's reports.
    """
    snapshot_arrivals = snapshots.select(
        lit("snapshots"), snapshot_time(col("file_name")), "landed_at"
    )
    count_arrivals = (
        counts.select("count_id", "counted_at", "received_at")
        .distinct()
        .select(lit("stock_counts"), "counted_at", "received_at")
    )
    arrivals = snapshot_arrivals.union(count_arrivals).toDF(
        "feed", "made_at", "arrived_at"
    )
    return exact_percentiles(
        arrivals.withColumn("day", to_date("made_at")),
        ["feed", "day"],
        hours_between("made_at", "arrived_at"),
        {"median_hours": 0.5, "p99_hours": 0.99, "longest_hours": 1.0},
    ).withColumnRenamed("value_count", "arrival_count")


def compute_report_staleness(snapshots: DataFrame) -> DataFrame:
    """Return each office's latest valid snapshot time and its lag behind the latest of any office.

    ``is_blocked`` is true if the office's latest file is invalid, which makes its build fail.
    """
    file_keys = ["office_id", "file_name"]
    validated = alert_rules.validate_snapshots(
        snapshots.filter(is_regular_snapshot()), file_keys
    )
    is_valid = col("violation_count") == 0
    office_stats = checkpoint(
        alert_rules.summarize_file_validation(validated, file_keys)
        .groupBy("office_id")
        .agg(
            count("*").alias("snapshot_count"),
            count_if(~is_valid).alias("faulty_count"),
            max_by(~is_valid, "file_name").alias("is_blocked"),
            F.max(when(is_valid, col("retrieved_at"))).alias("last_sound_at"),
        )
    )
    latest_valid_at = office_stats.select(F.max("last_sound_at")).scalar()
    return office_stats.withColumn(
        "hours_behind", hours_between("last_sound_at", latest_valid_at)
    )


def find_underreported_facilities(
    facilities: DataFrame, alerts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find facilities whose reported severity is below the active severity known to any office.

    ``alerts`` holds the records from every office's latest snapshot, and ``reports`` holds the
    ``as_of`` of each office with a report. The latest ``as_of`` is used as the current time.
    """
    reports = broadcast_if_small(reports.select("office_id", "as_of"))
    latest_as_of = reports.select(F.max("as_of")).scalar()
    global_ranks = weather.aggregate_county_ranks(
        alerts.filter(weather.is_active_at(latest_as_of))
    )
    office_ranks = weather.aggregate_county_ranks(
        weather.filter_active_at_retrieval(alerts), ["office_id"]
    )
    days = scoring.days_of_supply()
    reported_rank = col("reported_rank")
    known_rank = col("known_rank")
    return (
        risk.with_weather(
            facilities.join(reports, "office_id"), office_ranks, ["office_id"]
        )
        .withColumnRenamed("highest_severity_rank", "reported_rank")
        .join(
            broadcast_if_small(global_ranks.toDF("county_fips", "known_rank")),
            "county_fips",
        )
        .filter(known_rank > reported_rank)
        .select(
            "office_id",
            "facility_id",
            "county_fips",
            "as_of",
            reported_rank,
            known_rank,
            scoring.risk_band(scoring.raw_score(days, reported_rank)).alias(
                "reported_band"
            ),
            scoring.risk_band(scoring.raw_score(days, known_rank)).alias("known_band"),
        )
    )
