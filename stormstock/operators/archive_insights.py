"""Analyze the full raw archive: alert lifecycles, update threads and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    posexplode_outer,
    size,
    struct,
    zeroifnull,
)

from stormstock.functions.json_values import json_type, string_value
from stormstock.functions.scoring import severity_rank
from stormstock.operators import alert_rules
from stormstock.operators.snapshots import explode_features
from stormstock.scale.components import with_component
from stormstock.scale.staging import broadcast_if_small, checkpoint


def summarize_alert_lifecycle(snapshots: DataFrame) -> DataFrame:
    """Summarize when and where each valid alert with counties was seen, and its latest state.

    Observations are aggregated by file and then by office to avoid distinct counts on either.
    Counties are counted separately so that exploding them doesn't duplicate observations.
    """
    state_columns = ["event", "severity", "expires_at"]
    observations = checkpoint(
        alert_rules.validate_snapshots(snapshots).select(
            "alert_id",
            "office_id",
            "file_id",
            "counties",
            col("retrieved_at").alias("first_seen_at"),
            severity_rank(col("severity")).alias("peak_severity_rank"),
            struct("retrieved_at", "file_id", "feature_index", *state_columns).alias(
                "last"
            ),
        )
    ).filter(size("counties") > 0)
    agg_funcs = {"first_seen_at": F.min, "peak_severity_rank": F.max, "last": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    county_counts = (
        observations.select("alert_id", explode("counties").alias("county_fips"))
        .groupBy("alert_id")
        .agg(count_distinct("county_fips").alias("county_count"))
    )
    return (
        observations.groupBy("alert_id", "office_id", "file_id")
        .agg(*agg_exprs)
        .groupBy("alert_id", "office_id")
        .agg(*agg_exprs, count("*").alias("files"))
        .groupBy("alert_id")
        .agg(
            *agg_exprs,
            F.sum("files").alias("file_count"),
            count("*").alias("office_count"),
        )
        .join(county_counts, "alert_id")
        .select(
            "alert_id",
            "first_seen_at",
            col("last.retrieved_at").alias("last_seen_at"),
            "file_count",
            "office_count",
            "county_count",
            "peak_severity_rank",
            *[f"last.{name}" for name in state_columns],
        )
    )


def profile_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen times of each property key and JSON type."""
    files = snapshots.select("file_id", "file_name", "content")
    features = explode_features(
        files, "struct<properties: map<string, variant>>"
    ).filter(col("feature.properties").isNotNull())
    # Count each feature once: at its first key, or at its outer-explode row if it has no keys.
    is_first_key = zeroifnull("position") == 0
    property_stats = checkpoint(
        features.select(
            "file_id",
            "retrieved_at",
            posexplode_outer("feature.properties").alias(
                "position", "property_name", "value"
            ),
        )
        .groupBy("property_name", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("feature_count"),
            count_distinct("file_id").alias("file_count"),
            count_if(is_first_key).alias("entries"),
            F.min("retrieved_at").alias("first_seen_at"),
            F.max("retrieved_at").alias("last_seen_at"),
        )
    )
    total_features = property_stats.select(F.sum("entries")).scalar()
    return property_stats.filter(col("property_name").isNotNull()).select(
        "property_name",
        "json_type",
        "feature_count",
        "file_count",
        (col("feature_count") / total_features).alias("feature_share"),
        "first_seen_at",
        "last_seen_at",
    )


def build_update_threads(snapshots: DataFrame) -> DataFrame:
    """Assign each archived alert to a thread, its connected component in the update graph.

    An id that is referenced but not archived links the alerts that reference it, but isn't counted.
    """
    features = alert_rules.parse_readable_features(
        snapshots.select("file_name", "content"), property_keys=["references"]
    )
    references = col("feature.properties.references").try_cast(
        "array<struct<`@id`: variant>>"
    )
    alert_references = checkpoint(
        features.select("alert_id", "retrieved_at", inline_outer(references))
        .groupBy("alert_id", string_value(col("`@id`")).alias("replaced_id"))
        .agg(F.min("retrieved_at").alias("seen_at"))
    )
    edges = alert_references.filter(col("replaced_id") != "").select(
        "alert_id", "replaced_id"
    )
    archived_alerts = alert_references.groupBy("alert_id").agg(
        F.min("seen_at").alias("seen_at")
    )
    members = checkpoint(with_component(archived_alerts, col("alert_id"), edges))
    threads = members.groupBy("component").agg(
        F.min("alert_id").alias("thread_id"),
        count("*").alias("thread_size"),
        F.min("seen_at").alias("thread_first_seen_at"),
    )
    return members.join(broadcast_if_small(threads), "component").drop(
        "component", "seen_at"
    )
