"""Cluster counties by hazard profile so that they can share stocking rules."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from stormstock.scale.ordered import OrderedGroups, sum_before
from stormstock.scale.staging import checkpoint, checkpoint_with_size
from stormstock.scale.tasks import run_concurrently
from stormstock.sources.store import Store, Table

ASSIGNMENTS = Table(
    "assignments",
    "county_fips string, top_event string, cluster_id int, squared_distance double",
)
MEAN_PROFILES = Table("mean_profiles", "cluster_id int, event string, share double")

# Distances below this are floating-point error from averaging identical profiles.
_DISTANCE_EPSILON = 1e-24


def _build_event_profiles(
    alert_counts: DataFrame, events: DataFrame, event_count: int
) -> DataFrame:
    """Return one row per county with its top event and ``shares``, indexed by event position."""
    by_position = map_from_entries(collect_list(struct("position", "alerts")))
    shares = transform(
        sequence(lit(0), lit(event_count - 1)),
        lambda position: zeroifnull(try_element_at("by_position", position))
        / col("total"),
    )
    return (
        alert_counts.join(events, "event")
        .groupBy("county_fips")
        .agg(
            F.min(struct(-col("alerts"), "event"))["event"].alias("top_event"),
            F.sum("alerts").alias("total"),
            by_position.alias("by_position"),
        )
        .select("county_fips", "top_event", shares.alias("shares"))
        .withColumn("features", array_to_vector(col("shares")))
        # K-means initialization depends on row order, even with a fixed seed.
        .sortWithinPartitions("county_fips")
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    mean = vector_to_array(Summarizer.mean(col("features")))
    return assignments.groupBy("cluster_id").agg(mean.alias("mean_shares"))


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    squared_diffs = zip_with(
        "shares", "mean_shares", lambda share, mean: (share - mean) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(_compute_centroids(assignments), "cluster_id").withColumn(
        "squared_distance", distance
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning the profile farthest from its centroid."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    for empty_id in sorted(set(range(num_clusters)) - used_ids):
        farthest = (
            _with_centroid_distance(assignments)
            .orderBy(desc("squared_distance"), "county_fips")
            .first()
        )
        if farthest.squared_distance < _DISTANCE_EPSILON:
            break
        new_cluster_id = when(col("shares") == lit(farthest.shares), empty_id)
        assignments = assignments.withColumn(
            "cluster_id", coalesce(new_cluster_id, "cluster_id")
        )
    return assignments


def cluster_counties(
    alerts: DataFrame, output_dir: str, num_clusters: int = 6, num_inits: int = 2
) -> Store:
    """Store the county assignments and centroids from the best of ``num_inits`` k-means fits.

    A county's profile is each event's share of its distinct alerts. The alerts are scanned
    once; k-means only iterates over one row per county.
    """
    store = Store(alerts.sparkSession, output_dir)
    alert_counts = checkpoint(
        alerts.groupBy("county_fips", "event").agg(
            count_distinct("alert_id").alias("alerts")
        )
    )
    event_names = alert_counts.select("event", lit(0).alias("vocabulary")).distinct()
    events = checkpoint_with_size(
        OrderedGroups.of(event_names, ["vocabulary"], ["event"])
        .with_aggregates(position=sum_before(lit(1)))
        .rows.select("event", col("position").cast("int"))
    )
    if not events.row_count:
        tables = ASSIGNMENTS, MEAN_PROFILES
        store.commit(*[table.replace(table.empty(store.spark)) for table in tables])
        return store

    profiles = checkpoint(
        _build_event_profiles(alert_counts, events.rows, events.row_count)
    )
    kmeans = KMeans(k=num_clusters, maxIter=100, predictionCol="cluster_id")
    fit_tasks = [
        partial(kmeans.fit, profiles, {kmeans.seed: seed}) for seed in range(num_inits)
    ]
    models = run_concurrently(store.spark, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = _fill_empty_clusters(
        checkpoint(best_model.transform(profiles)), num_clusters
    )
    exploded_shares = posexplode("mean_shares").alias("position", "share")
    centroid_shares = _compute_centroids(assignments).select(
        "cluster_id", exploded_shares
    )
    store.commit(
        ASSIGNMENTS.replace(_with_centroid_distance(assignments)),
        MEAN_PROFILES.replace(centroid_shares.join(events.rows, "position")),
    )
    return store
