"""Raw snapshot files: filtering by name, cataloging and exploding their JSON documents.

A snapshots DataFrame has the columns ``file_id``, ``office_id``, ``file_name`` and ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from stormstock.functions.json_values import parse_json_as
from stormstock.functions.times import snapshot_time
from stormstock.scale.staging import broadcast_if_small
from stormstock.session import configure

FILE_KEY_COLUMNS = ["file_id", "office_id", "file_name"]
# Sentinel ``feature_index`` for rows that describe a whole file rather than a feature.
FILE_LEVEL_INDEX = -1


def stable_file_id(office_id: Column, file_name: Column) -> Column:
    """Return a deterministic surrogate key for a file that has no id."""
    return xxhash64(office_id, file_name)


def with_file_id(files: DataFrame) -> DataFrame:
    """Build a snapshots DataFrame, deriving a stable ``file_id`` from the office and file name."""
    file_id = stable_file_id(col("office_id"), col("file_name"))
    return files.withColumn("file_id", file_id).select(*FILE_KEY_COLUMNS, "content")


def is_json_file() -> Column:
    """Return whether the name ends in ``.json``, which excludes files left by interrupted writes."""
    return col("file_name").endswith(".json")


def is_regular_snapshot() -> Column:
    """Return whether the name matches ``alerts_*.json``, as an office's latest snapshot must."""
    return col("file_name").startswith("alerts_") & is_json_file()


def parse_features(document: Column, feature_schema: str = "struct<>") -> Column:
    """Parse an alert document. ``root.features`` is null if there is no such top-level array."""
    return parse_json_as(document, f"struct<features: array<{feature_schema}>>")


def raw_alert_count(parsed: Column) -> Column:
    """Count features, valid or not. Return 0 if the array is missing, or null if parsing failed."""
    return when(
        parsed.isNotNull(), zeroifnull(array_size(parsed.root.features)).cast("long")
    )


def deduplicate_by_file_name(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by office and file name, keeping the highest ``file_id``."""
    dedup_keys = ["office_id", "file_name"]
    duplicates = (
        snapshots.groupBy(dedup_keys)
        .agg(F.max("file_id").alias("last_id"), count("*").alias("files"))
        .filter(col("files") > 1)
    )
    joined = snapshots.join(broadcast_if_small(duplicates), dedup_keys, "left")
    has_max_id = col("file_id") == coalesce("last_id", "file_id")
    return joined.filter(has_max_id).select(snapshots.columns)


def get_latest_file_names(snapshots: DataFrame) -> DataFrame:
    """Return each office's last regular snapshot name in sort order, without reading content."""
    regular_snapshots = snapshots.filter(is_regular_snapshot())
    return regular_snapshots.groupBy("office_id").agg(
        F.max("file_name").alias("file_name")
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each office's latest file, even if invalid: an older one would hide a broken feed.

    The minimum of the latest names is pushed down as a filter so the scan can skip older files.
    """
    latest_names = broadcast_if_small(get_latest_file_names(snapshots))
    earliest = latest_names.orderBy("file_name").first()
    candidates = (
        snapshots.filter(col("file_name") >= earliest.file_name)
        if earliest
        else snapshots
    )
    return candidates.join(latest_names, ["office_id", "file_name"], "left_semi")


def catalog(snapshots: DataFrame) -> DataFrame:
    """List each file's retrieval time, raw alert count, and ``is_json`` and ``is_latest`` flags."""
    configure(snapshots.sparkSession)
    metadata = snapshots.withColumn("parsed", parse_features(col("content"))).select(
        "file_id",
        "office_id",
        "file_name",
        snapshot_time(col("file_name")).alias("retrieved_at"),
        col("parsed").isNotNull().alias("is_json"),
        raw_alert_count(col("parsed")).alias("alert_count"),
    )
    latest_names = broadcast_if_small(
        get_latest_file_names(snapshots).withColumn("is_latest", lit(True))
    )
    return (
        metadata.join(latest_names, ["office_id", "file_name"], "left")
        .select(*metadata.columns, "is_latest")
        .fillna({"is_latest": False})
    )


def explode_features(snapshots: DataFrame, feature_schema: str) -> DataFrame:
    """Explode each file's ``features`` array into rows, parsing each document once.

    ``content`` is replaced by ``retrieved_at``, ``file_error``, ``feature_index`` and ``feature``,
    which is null for non-object elements. An invalid file, or one with an empty array, produces
    a single row with the index ``FILE_LEVEL_INDEX``.
    """
    configure(snapshots.sparkSession)
    passthrough_columns = [name for name in snapshots.columns if name != "content"]
    parsed = col("parsed")
    file_error = (
        when(parsed.isNull(), "invalid_json")
        .when(col("retrieved_at").isNull(), "invalid_snapshot_time")
        .when(parsed.root.features.isNull(), "features_not_list")
    )
    features = when(col("retrieved_at").isNotNull(), parsed.root.features)
    return (
        snapshots.select(
            *passthrough_columns,
            snapshot_time(col("file_name")).alias("retrieved_at"),
            parse_features(col("content"), feature_schema).alias("parsed"),
        )
        .select(
            *passthrough_columns,
            "retrieved_at",
            file_error.alias("file_error"),
            posexplode_outer(features).alias("feature_index", "feature"),
        )
        .fillna({"feature_index": FILE_LEVEL_INDEX})
    )
