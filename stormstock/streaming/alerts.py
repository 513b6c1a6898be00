"""Jobs on the stream of alert-county records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from stormstock.functions.scoring import SEVERE_RANK
from stormstock.operators.risk import county_supply
from stormstock.operators.weather import filter_active_at_retrieval
from stormstock.scale.staging import broadcast_if_small, checkpoint
from stormstock.sources.store import Store, Table, TableWrite
from stormstock.streaming import runner
from stormstock.streaming.arrivals import MicroBatch, with_bucket

_WINDOW_KEYS = ["window_start", "window_end", "county_fips"]
_WINDOW_ALERT_KEYS = [*_WINDOW_KEYS, "alert_id"]
_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, county_fips string"


def _merge_notices(notices: DataFrame) -> DataFrame:
    return notices.groupBy("alert_id", "county_fips").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("peak_severity_rank").alias("peak_severity_rank"),
        max_by("facility_count", "issued_in_batch").alias("facility_count"),
        max_by("critical_count", "issued_in_batch").alias("critical_count"),
        F.min("issued_in_batch").alias("issued_in_batch"),
    )


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*_WINDOW_KEYS).agg(
        F.sum("alert_count").alias("alert_count"),
        F.sum("severe_alert_count").alias("severe_alert_count"),
        F.max("highest_severity_rank").alias("highest_severity_rank"),
    )


NOTICES = Table(
    "notices",
    "alert_id string, county_fips string, first_seen_at timestamp, peak_severity_rank int, "
    "facility_count bigint, critical_count bigint, issued_in_batch bigint",
    merge=_merge_notices,
)
WINDOW_ALERTS = Table(
    "window_alerts",
    f"{_WINDOW_SCHEMA}, alert_id string, bucket int, severity_rank int",
    partition="to_date(window_start)",
    sorted_by="bucket",
)
WINDOWS = Table(
    "windows",
    f"{_WINDOW_SCHEMA}, alert_count bigint, severe_alert_count bigint, highest_severity_rank int",
    merge=_merge_window_counts,
)


def issue_notices(
    alerts: DataFrame, facilities: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Keep one notice per severe alert and county with facilities that it reaches before expiry.

    Later rows can correct a notice but never change its ``issued_in_batch``, so a sender that
    remembers the last batch it has seen sends every notice once.
    """
    supply = broadcast_if_small(county_supply(facilities))
    has_expired = (col("expires_at") < col("retrieved_at")).eqNullSafe(True)
    sightings = alerts.filter(
        (col("severity_rank") >= SEVERE_RANK) & ~has_expired
    ).select("alert_id", "county_fips", "retrieved_at", "severity_rank")

    def writes_for(batch: DataFrame, batch_id: int) -> list[TableWrite]:
        reached = batch.groupBy("alert_id", "county_fips").agg(
            F.min("retrieved_at").alias("first_seen_at"),
            F.max("severity_rank").alias("peak_severity_rank"),
            lit(batch_id).alias("issued_in_batch"),
        )
        return [NOTICES.append(reached.join(supply, "county_fips"))]

    return runner.start(
        sightings, Store(alerts.sparkSession, folder), writes_for, interval
    )


def track_windows(
    alerts: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Keep exact counts of each county's active alerts in one-day windows that start twice a day.

    Distinct counts can only be added to if the alerts already counted are known, so those are
    stored too. A batch looks up its own alerts among them, and appends what it adds.
    """
    store = Store(alerts.sparkSession, folder)
    in_windows = (
        filter_active_at_retrieval(alerts)
        .withColumn("window", window("retrieved_at", "24 hours", "12 hours"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*_WINDOW_KEYS, "alert_id", "severity_rank")
    )

    def writes_for(batch: DataFrame, _: int) -> list[TableWrite]:
        ranks = batch.groupBy(_WINDOW_ALERT_KEYS).agg(
            F.max("severity_rank").alias("severity_rank")
        )
        arrived = MicroBatch.of(
            with_bucket(ranks, "county_fips"), WINDOW_ALERTS.partition_labels()
        )
        counted = arrived.among(
            store.read(WINDOW_ALERTS, arrived.days), _WINDOW_ALERT_KEYS
        )
        news = checkpoint(_filter_new_or_escalated_alerts(arrived.rows, counted))
        return [
            WINDOW_ALERTS.append(news),
            WINDOWS.upsert(_compute_window_deltas(news)),
        ]

    return runner.start(in_windows, store, writes_for, interval)


def _filter_new_or_escalated_alerts(
    arrived: DataFrame, counted: DataFrame
) -> DataFrame:
    """The alerts that a window hasn't counted yet, or only at a lower ``counted_rank``."""
    before = counted.withColumnRenamed("severity_rank", "counted_rank")
    return (
        arrived.unionByName(before, allowMissingColumns=True)
        .groupBy(*_WINDOW_ALERT_KEYS, "bucket")
        .agg(*[F.max(name).alias(name) for name in ("severity_rank", "counted_rank")])
        .filter(
            col("counted_rank").isNull() | (col("severity_rank") > col("counted_rank"))
        )
    )


def _compute_window_deltas(news: DataFrame) -> DataFrame:
    """What each new or raised alert adds to its window."""
    rank = col("severity_rank")
    before = col("counted_rank")
    turned_severe = (rank >= SEVERE_RANK) & (zeroifnull(before) < SEVERE_RANK)
    return news.select(
        *_WINDOW_KEYS,
        before.isNull().cast("long").alias("alert_count"),
        turned_severe.cast("long").alias("severe_alert_count"),
        rank.alias("highest_severity_rank"),
    )
