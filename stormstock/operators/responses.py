"""Validation of alert service responses for archiving, and feed health and outage metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    to_date,
    unix_micros,
    when,
)

from stormstock.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from stormstock.operators.snapshots import parse_features, raw_alert_count
from stormstock.scale.ordered import OrderedGroups, max_before
from stormstock.session import configure

# Maximum gap between consecutive failures in the same outage.
OUTAGE_GAP_HOURS = 12


def is_successful() -> Column:
    """Return whether a response was received with a 2xx HTTP status."""
    return coalesce(col("http_status").between(200, 299), lit(False))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``refusal`` (the rejection reason, null if accepted), ``alert_count`` and ``is_empty``.

    Only the HTTP status and JSON syntax are validated. The payload's content is checked later, so
    that the archive keeps what the service sent even when its schema has changed.
    """
    configure(responses.sparkSession)
    parsed = col("parsed")
    rejection_reason = (
        when(col("http_status").isNull(), "unanswered")
        .when(~is_successful(), "error_status")
        .when(parsed.isNull(), "unreadable_body")
    )
    return responses.withColumn(
        "parsed", when(is_successful(), parse_features(col("body")))
    ).select(
        *responses.columns,
        rejection_reason.alias("refusal"),
        raw_alert_count(parsed).alias("alert_count"),
        array_size(parsed.root.features).eqNullSafe(0).alias("is_empty"),
    )


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Count request outcomes per office and day, with the longest gap between accepted responses."""
    rejection_reason = col("refusal")
    accepted_at = when(rejection_reason.isNull(), col("requested_at"))
    requests = (
        validate_responses(responses)
        .select("office_id", "requested_at", "response_id", "refusal", "is_empty")
        .distinct()
    )
    timeline = OrderedGroups.of(
        requests, ["office_id"], ["requested_at", "response_id"]
    )
    gap_seconds = micros_between("previous_at", accepted_at) / MICROS_PER_SECOND
    return (
        timeline.with_aggregates(previous_at=max_before(accepted_at))
        .rows.groupBy("office_id", to_date("requested_at").alias("request_date"))
        .agg(
            count("*").alias("request_count"),
            count_if(rejection_reason == "unanswered").alias("unanswered_count"),
            count_if(rejection_reason == "error_status").alias("error_count"),
            count_if(rejection_reason == "unreadable_body").alias("unreadable_count"),
            count_if(rejection_reason.isNull()).alias("accepted_count"),
            count_if("is_empty").alias("empty_count"),
            F.max(gap_seconds).alias("longest_gap_seconds"),
        )
    )


def filter_failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests with no response or a non-2xx status. Response bodies are not read."""
    return responses.filter(~is_successful()).select(
        "response_id", "office_id", "requested_at", "http_status"
    )


def failures_to_outages(failures: DataFrame) -> DataFrame:
    """Convert each failed request to a single-failure outage, as input for ``merge_outages``."""
    return failures.select(
        "office_id",
        col("requested_at").alias("first_failure_at"),
        col("requested_at").alias("last_failure_at"),
        lit(1).cast("long").alias("failure_count"),
        col("http_status").isNull().cast("long").alias("unanswered_count"),
    )


def merge_outages(outages: DataFrame) -> DataFrame:
    """Merge each office's outages that overlap or are at most ``OUTAGE_GAP_HOURS`` apart.

    Outages starting in the same gap-sized time bucket always merge, so they are pre-aggregated.
    This limits an office's window partition to two rows per day, regardless of failure volume.
    """
    gap_micros = OUTAGE_GAP_HOURS * MICROS_PER_HOUR
    agg_funcs = {
        "first_failure_at": F.min,
        "last_failure_at": F.max,
        "failure_count": F.sum,
        "unanswered_count": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    office_window = Window.partitionBy("office_id").orderBy("first_failure_at")
    previous_end = F.max("last_failure_at").over(
        office_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        outages.groupBy(
            "office_id", floor(unix_micros("first_failure_at") / gap_micros)
        )
        .agg(*agg_exprs)
        .withColumn("pause", micros_between(previous_end, "first_failure_at"))
        .withColumn("outage", count_if(col("pause") > gap_micros).over(office_window))
        .groupBy("office_id", "outage")
        .agg(*agg_exprs)
        .drop("outage")
    )
