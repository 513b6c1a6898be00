"""Data quality checks on stored alerts for issues that silently lower scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from stormstock.functions.scoring import SEVERITY_LABELS

_LABEL_FIELDS = ["event", "severity", "certainty", "urgency"]


def profile_labels(alerts: DataFrame) -> DataFrame:
    """Return each label's row count, alert count and first and last seen times.

    Unranked severities are flagged. Rows are pre-aggregated by alert before the four label
    columns are unpivoted.
    """
    per_alert = alerts.groupBy("alert_id", *_LABEL_FIELDS).agg(
        count("*").alias("rows"),
        F.min("retrieved_at").alias("first_seen_at"),
        F.max("retrieved_at").alias("last_seen_at"),
    )
    id_columns = ["alert_id", "rows", "first_seen_at", "last_seen_at"]
    is_unranked = (col("field_name") == "severity") & ~col("label").isin(
        *SEVERITY_LABELS
    )
    return (
        per_alert.unpivot(id_columns, _LABEL_FIELDS, "field_name", "label")
        .groupBy("field_name", "label")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("alert_id").alias("alert_count"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .withColumn("is_unranked", is_unranked)
    )


def audit_county_keys(
    alerts: DataFrame, facilities: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return every county join key across the three tables, with its match status as ``finding``."""
    facility_counts = facilities.groupBy("county_fips").agg(
        count("*").alias("facility_count")
    )
    alert_counts = alerts.groupBy("county_fips").agg(
        count_distinct("alert_id").alias("alert_count")
    )
    no_facility = col("facility_count") == 0
    no_alert = col("alert_count") == 0
    finding = (
        when(col("area").isNull(), "unlisted_code")
        .when(no_facility & no_alert, "unused")
        .when(no_facility, "no_facility")
        .when(no_alert, "never_alerted")
        .otherwise("matched")
    )
    return (
        counties.select("county_fips", "area")
        .unionByName(facility_counts, allowMissingColumns=True)
        .unionByName(alert_counts, allowMissingColumns=True)
        .groupBy("county_fips")
        .agg(
            F.max("area").alias("area"),
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("facility_count", "alert_count")
            ],
        )
        .withColumn("finding", finding)
    )
