"""Validate the alerts in raw snapshots and flatten them to alert-county records.

Validation and flattening require no shuffle. Rule violations are recorded in an error code
column, so each job can decide whether to fail an office's build or only quarantine the alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from stormstock.functions.json_values import is_empty, is_missing, string_value
from stormstock.functions.scoring import severity_rank
from stormstock.functions.text import county_of_same_code, strip_to_null
from stormstock.functions.times import is_naive_datetime, parse_timestamp
from stormstock.operators.snapshots import (
    FILE_KEY_COLUMNS,
    is_json_file,
    explode_features,
)
from stormstock.scale.staging import with_pushdown_barrier
from stormstock.schemas import ALERT_COLUMNS

# Column name to JSON key for an alert's six text fields, in validation order.
TEXT_KEYS = {
    "alert_id": "id",
    "event": "event",
    "severity": "severity",
    "certainty": "certainty",
    "urgency": "urgency",
    "area_description": "areaDesc",
}
# Labels that default to 'Unknown' when their key is absent. An explicit null is invalid.
_OPTIONAL_KEYS = ("severity", "certainty", "urgency")
_TIME_KEYS = {"effective_at": "effective", "expires_at": "expires"}


def _build_feature_schema(
    feature_keys: Sequence[str], property_keys: Sequence[str]
) -> str:
    def format_variant_fields(*keys: str) -> str:
        return ", ".join(f"`{key}`: variant" for key in keys)

    property_fields = format_variant_fields(*TEXT_KEYS.values(), *property_keys)
    return (
        f"struct<{format_variant_fields('id', *feature_keys)}, "
        f"properties: struct<{property_fields}, geocode: struct<SAME: variant>>>"
    )


def _property(key: str) -> Column:
    return col("feature.properties")[key]


def _clean_text(key: str) -> Column:
    """Return the trimmed value of a text field, or null if it is invalid."""
    text = string_value(_property(key))
    if key == "id":
        feature_id = col("feature.id")
        text = coalesce(
            nullif(string_value(feature_id), lit("")), when(is_empty(feature_id), text)
        )
    if key in _OPTIONAL_KEYS:
        text = when(_property(key).isNull(), "Unknown").otherwise(text)
    return strip_to_null(text)


def _with_texts(
    snapshots: DataFrame, feature_keys: Sequence[str], property_keys: Sequence[str]
) -> DataFrame:
    """Explode features and add their text fields and ``same_codes``; non-string codes are null."""
    codes = _property("geocode")["SAME"].try_cast("array<variant>")
    return explode_features(
        snapshots, _build_feature_schema(feature_keys, property_keys)
    ).withColumns(
        {name: _clean_text(key) for name, key in TEXT_KEYS.items()}
        | {"same_codes": transform(codes, string_value)}
    )


def _with_validity_times(features: DataFrame) -> DataFrame:
    """Add ``effective_at``, ``expires_at`` and the first of their parse errors as ``time_error``."""

    def get_time_error(name: str, key: str) -> Column:
        text = string_value(_property(key))
        return (
            when(col(name).isNotNull() | is_missing(_property(key)), None)
            .when(text.isNull(), "timestamp_not_string")
            .when(is_naive_datetime(text), "timestamp_naive")
            .otherwise("timestamp_invalid")
        )

    return features.withColumns(
        {
            name: parse_timestamp(string_value(_property(key)))
            for name, key in _TIME_KEYS.items()
        }
    ).withColumn(
        "time_error", coalesce(*[get_time_error(*pair) for pair in _TIME_KEYS.items()])
    )


def parse_readable_features(
    snapshots: DataFrame,
    feature_keys: Sequence[str] = (),
    property_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the alerts whose six text fields are valid, without validating codes or timestamps.

    ``feature_keys`` and ``property_keys`` select additional keys to parse. They are returned as
    variants in the ``feature`` struct.
    """
    features = _with_texts(snapshots, feature_keys, property_keys)
    return with_pushdown_barrier(features, *TEXT_KEYS).dropna(subset=list(TEXT_KEYS))


def alert_features(snapshots: DataFrame) -> DataFrame:
    """Return the cleaned text fields of each readable alert, including alerts with no county."""
    return parse_readable_features(
        snapshots.select("file_id", "file_name", "content")
    ).select(
        "file_id",
        "feature_index",
        *TEXT_KEYS,
        zeroifnull(array_size("same_codes")).alias("code_count"),
    )


def extract_validity_times(snapshots: DataFrame) -> DataFrame:
    """Return each readable alert's start and expiry, with an error code if either fails to parse."""
    files = snapshots.select("file_id", "file_name", "content")
    features = parse_readable_features(files, property_keys=list(_TIME_KEYS.values()))
    return _with_validity_times(features).select(
        "file_id", "feature_index", *_TIME_KEYS, col("time_error").alias("error_code")
    )


def _first_feature_error() -> Column:
    first_invalid_pos = array_position(transform("counties", isnull), True).cast("int")
    is_string = get("same_codes", first_invalid_pos - 1).isNotNull()
    code_error = when(is_string, "unsupported_same_code").otherwise("same_not_string")
    has_non_array_codes = col("same_codes").isNull() & ~is_empty(
        _property("geocode")["SAME"]
    )
    return coalesce(
        when(col("feature").isNull(), "feature_not_object"),
        when(col("feature.properties").isNull(), "properties_not_object"),
        *[
            when(col(name).isNull(), f"invalid_text:{key}")
            for name, key in TEXT_KEYS.items()
        ],
        when(has_non_array_codes, "same_not_list"),
        # The first record needs the timestamps, so check them between the first and second code.
        when(first_invalid_pos == 1, code_error),
        when(array_size("same_codes") > 0, col("time_error")),
        when(first_invalid_pos > 1, code_error),
    )


def validate_snapshots(
    snapshots: DataFrame, key_columns: Sequence[str] = FILE_KEY_COLUMNS
) -> DataFrame:
    """Validate the ``.json`` files and return one row per feature with its first ``error_code``.

    An invalid or empty file yields one row with ``feature_index`` -1, so it isn't silently dropped.
    ``counties`` lists the codes of a valid alert and is null on every other row. Pass the result
    to ``violations``, ``extract_alert_records`` and ``summarize_file_validation``. Also supports
    streaming DataFrames.
    """
    features = _with_texts(
        snapshots.filter(is_json_file()), (), list(_TIME_KEYS.values())
    )
    feature_error = when(col("feature_index") >= 0, _first_feature_error())
    result_columns = ["error_code", *TEXT_KEYS, *_TIME_KEYS, "counties"]
    validated_df = (
        _with_validity_times(features)
        .withColumn("counties", transform("same_codes", county_of_same_code))
        .withColumn("error_code", coalesce("file_error", feature_error))
        .withColumn("counties", when(col("error_code").isNull(), col("counties")))
        .select(*key_columns, "retrieved_at", "feature_index", *result_columns)
    )
    return with_pushdown_barrier(validated_df, *result_columns)


def violations(
    validated_df: DataFrame, key_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the files and alerts that failed validation."""
    return validated_df.filter(col("error_code").isNotNull()).select(
        *key_columns, "feature_index", "error_code"
    )


def extract_alert_records(
    validated_df: DataFrame, key_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per valid alert and listed code, keeping duplicate codes and inactive alerts."""
    return validated_df.select(
        "*",
        posexplode("counties").alias("code_index", "county_fips"),
        severity_rank(col("severity")).alias("severity_rank"),
        col("alert_id").alias("source_url"),
    ).select(*key_columns, "feature_index", "code_index", *ALERT_COLUMNS)


def summarize_file_validation(
    validated_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each file's record count, violation count, first ``error_code`` and load status."""
    error_index = when(col("error_code").isNotNull(), col("feature_index"))
    first_error_index = F.min(error_index)
    return validated_df.groupBy(*key_columns, "retrieved_at").agg(
        zeroifnull(F.sum(array_size("counties"))).alias("record_count"),
        count("error_code").alias("violation_count"),
        min_by("error_code", error_index).alias("error_code"),
        when(first_error_index < 0, "refused")
        .when(first_error_index >= 0, "partial")
        .otherwise("loaded")
        .alias("load_status"),
    )
