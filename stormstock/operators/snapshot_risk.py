"""Risk scoring of an office's facilities against each of its snapshots, as of the snapshot time.

The reports are by far the largest table here, so they are never shuffled. Each snapshot is first
aggregated to one row with a county-to-weather map, and facilities are scored by map lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from stormstock.functions.scoring import severity_rank
from stormstock.operators import risk, weather
from stormstock.operators.facility_files import ValidatedFacilityFiles
from stormstock.operators.snapshots import FILE_KEY_COLUMNS
from stormstock.scale.staging import broadcast_if_small, checkpoint_with_aggregate
from stormstock.scale.tasks import estimate_task_count
from stormstock.session import SLICE_ROWS


@dataclass(frozen=True)
class ScoredSnapshots:
    """Successfully built snapshots, rejected snapshots with their first error, and risk reports."""

    built: DataFrame
    refused: DataFrame
    reports: DataFrame


def score_snapshots(
    snapshots: DataFrame, facility_files: ValidatedFacilityFiles
) -> ScoredSnapshots:
    """Score each ``summarize_snapshots`` row independently against its office's facilities."""
    missing_file_error = when(col("facility_count").isNull(), "no_facility_file")
    first_error = coalesce("error_code", "file_error", missing_file_error)
    is_valid = col("error_code").isNull()
    validation_results, report_row_count = checkpoint_with_aggregate(
        snapshots.join(facility_files.verdicts, "office_id", "left").withColumn(
            "error_code", first_error
        ),
        zeroifnull(F.sum(when(is_valid, col("facility_count")))),
    )
    valid_snapshots = validation_results.filter(is_valid)
    facility_weather = (
        _with_facilities(valid_snapshots, facility_files.facilities, report_row_count)
        .withColumn("local", try_element_at("weather", "county_fips"))
        .select(
            "file_id",
            "file_name",
            "as_of",
            *facility_files.facilities.columns,
            "local.*",
        )
        .fillna(weather.NO_ALERT_DEFAULTS)
    )
    return ScoredSnapshots(
        valid_snapshots,
        validation_results.filter(~is_valid),
        risk.with_score(facility_weather),
    )


def summarize_snapshots(validated: DataFrame) -> DataFrame:
    """Return one row per file with its ``as_of``, first ``error_code`` and ``weather`` by county.

    Every aggregation over the ``validate_snapshots`` rows is scoped to a single file, so one
    shuffle on ``file_id`` is enough for all steps.
    """
    file_keys = [*FILE_KEY_COLUMNS, "as_of"]
    active_counties = when(weather.is_active_at(col("as_of")), col("counties"))
    error = when(col("error_code").isNotNull(), struct("feature_index", "error_code"))
    alert_count = (
        array_size(collect_set("alert_id")).cast("long").alias("active_alert_count")
    )
    county = col("county_fips")
    map_entry = when(
        county.isNotNull(), struct(county, struct(*weather.NO_ALERT_DEFAULTS))
    )
    return (
        validated.withColumnRenamed("retrieved_at", "as_of")
        .withColumn("severity_rank", severity_rank(col("severity")))
        .repartition("file_id")
        .withColumn("county_fips", explode_outer(active_counties))
        .groupBy(*file_keys, county)
        .agg(alert_count, *weather.label_aggregates(), F.min(error).alias("fault"))
        .groupBy(*file_keys)
        .agg(
            F.min("fault")["error_code"].alias("error_code"),
            map_from_entries(collect_list(map_entry)).alias("weather"),
        )
    )


def _with_facilities(
    snapshots: DataFrame, facilities: DataFrame, report_row_count: int
) -> DataFrame:
    """Join each snapshot to all of its office's facilities.

    An office with many snapshots and facilities causes join fan-out that adaptive query execution
    can't predict. Its snapshots are salted in proportion to the output size, and its facilities
    are replicated once per salt. Neither side is ever broadcast: in a streaming query, that would
    send the facilities through the driver on every micro-batch.
    """
    spark = snapshots.sparkSession
    num_partitions = estimate_task_count(spark, report_row_count)
    if num_partitions == 1:
        return snapshots.join(facilities.hint("merge"), "office_id")

    skewed_offices = broadcast_if_small(
        snapshots.groupBy("office_id")
        .agg(ceil(F.sum("facility_count") / SLICE_ROWS.of(spark)).alias("salts"))
        .filter(col("salts") > 1)
    )
    join_sides = [
        (snapshots, pmod(xxhash64("file_id"), "salts")),
        (facilities, explode(sequence(lit(0), col("salts") - 1))),
    ]
    salted_snapshots, replicated_facilities = (
        df.join(skewed_offices, "office_id", "left")
        .fillna({"salts": 1})
        .select(*df.columns, salt.alias("salt"))
        .repartition(num_partitions, "office_id", "salt")
        for df, salt in join_sides
    )
    return salted_snapshots.join(
        replicated_facilities.hint("merge"), ["office_id", "salt"]
    )
