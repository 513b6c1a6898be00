"""Facility risk scoring based on county-level weather alerts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from stormstock.functions import scoring
from stormstock.operators import weather
from stormstock.operators.runs import RunCalendar
from stormstock.scale.staging import broadcast_if_small, checkpoint_with_size
from stormstock.scale.tasks import estimate_task_count
from stormstock.schemas import RISK_MEASURE_COLUMNS
from stormstock.session import PIECE_BYTES

_BASE_ROW_BYTES = 160
_MAX_WIDTH_TO_MEAN_RATIO = 16


def with_weather(
    facilities: DataFrame, county_weather: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Left-join weather (one row per county and ``per``), filling nulls with no-alert defaults."""
    return _join_weather(facilities, broadcast_if_small(county_weather), per)


def _join_weather(
    facilities: DataFrame, county_weather: DataFrame, per: Sequence[str]
) -> DataFrame:
    defaults = {
        name: value
        for name, value in weather.NO_ALERT_DEFAULTS.items()
        if name in county_weather.columns
    }
    return facilities.join(county_weather, [*per, "county_fips"], "left").fillna(
        defaults
    )


def with_score(facility_weather: DataFrame) -> DataFrame:
    """Add days of supply, supply status, risk score and band. Requires ``highest_severity_rank``."""
    days = col("days_of_supply")
    raw_score = scoring.raw_score(days, col("highest_severity_rank"))
    return facility_weather.withColumn(
        "days_of_supply", scoring.days_of_supply()
    ).withColumns(
        {
            "supply_status": scoring.supply_status(days),
            "risk_score": scoring.published_score(raw_score),
            "risk_band": scoring.risk_band(raw_score),
        }
    )


def facility_risk(
    facilities: DataFrame, active: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add the eight risk measures to each facility row, based on its county's active alerts.

    ``per`` lists additional grouping and join keys in both inputs that identify a report, such as
    an office, snapshot or run. Alerts are aggregated to one row per county before the join, so
    counties with many alerts cause no fan-out.
    """
    facility_weather = with_weather(
        facilities, weather.county_weather(active, per), per
    )
    return with_score(facility_weather).select(
        *facilities.columns, *RISK_MEASURE_COLUMNS
    )


def lazy_risk(
    facilities: DataFrame, active: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build ``facility_risk`` lazily for use in a view, without running actions or size checks."""
    facility_weather = _join_weather(
        facilities, weather.county_weather(active, per), per
    )
    return with_score(facility_weather).select(
        *facilities.columns, *RISK_MEASURE_COLUMNS
    )


def score_facilities(facilities: DataFrame, active: DataFrame) -> DataFrame:
    """Compute ``facility_risk`` scores with an ``is_alerted`` flag instead of counts and labels.

    Use this when only scores are needed, as it avoids reading alert ids and text columns.
    """
    county_ranks = weather.aggregate_county_ranks(active).withColumn(
        "is_alerted", lit(True)
    )
    return with_score(
        with_weather(facilities, county_ranks).fillna({"is_alerted": False})
    )


def compute_risk_by_run(
    facilities: DataFrame, alerts: DataFrame, runs: RunCalendar
) -> DataFrame:
    """Score every facility at every run, including runs without alerts.

    Facilities are repartitioned before being exploded by run, to avoid shuffling the much
    larger result.
    """
    num_partitions = estimate_task_count(
        facilities.sparkSession, facilities.count() * len(runs)
    )
    partitioned = facilities.drop("name", "resource_type").repartition(
        num_partitions, "facility_id"
    )
    facility_runs = partitioned.withColumn("as_of", explode(runs.times()))
    return facility_risk(
        facility_runs, weather.get_active_alerts_by_run(alerts, runs), ["as_of"]
    ).select("as_of", "facility_id", "county_fips", *RISK_MEASURE_COLUMNS)


def rank_by_risk(risk: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sort a report by ``per``, then published score descending, then facility id.

    Each facility row repeats its county's event list, which grows with the number of alerts. Large
    reports are therefore range-partitioned by byte size, with each list replaced by its hash during
    the shuffle. The lists stay inline if the lookup is too large to broadcast or hashes collide.
    """
    sort_keys = [*per, desc("risk_score"), "facility_id"]
    events_hash = xxhash64("active_events")
    event_lists = checkpoint_with_size(risk.groupBy("active_events").count())
    size_bytes, hash_count = event_lists.rows.agg(
        _estimate_bytes_to_partition(), count_distinct(events_hash)
    ).first()
    num_partitions = math.ceil(size_bytes / PIECE_BYTES.of(risk.sparkSession))
    if num_partitions <= 1:
        return risk.orderBy(*sort_keys)
    if not event_lists.is_small or hash_count < event_lists.row_count:
        return risk.repartitionByRange(num_partitions, *sort_keys).orderBy(*sort_keys)
    return (
        risk.withColumn("_code", events_hash)
        .drop("active_events")
        .repartitionByRange(num_partitions, *sort_keys)
        .join(
            event_lists.for_join.select(events_hash.alias("_code"), "active_events"),
            "_code",
            "left",
        )
        .select(risk.columns)
        .orderBy(*sort_keys)
    )


def _estimate_bytes_to_partition() -> Column:
    """Return an aggregate that estimates report bytes from event lists and their row ``count``.

    Range partitions have equal row counts and the widest rows tend to sort together, so every row
    is counted at the maximum width. The cap stops one outlier from creating many tiny partitions.
    """
    row_bytes = zeroifnull(octet_length("active_events")) + _BASE_ROW_BYTES
    worst_case_bytes = F.sum("count") * F.max(row_bytes)
    total_bytes = F.sum(col("count") * row_bytes)
    return zeroifnull(least(worst_case_bytes, total_bytes * _MAX_WIDTH_TO_MEAN_RATIO))


def supply_shortfall(facilities: DataFrame) -> DataFrame:
    """Compute each facility's days of supply and needed or spare units, ignoring weather."""
    days = scoring.days_of_supply()
    return facilities.select(
        "facility_id",
        "resource_type",
        days.alias("days_of_supply"),
        scoring.shortfall_points(days).alias("shortfall_points"),
        scoring.supply_status(days).alias("supply_status"),
        scoring.needed_units().alias("needed_units"),
        scoring.spare_units().alias("spare_units"),
    )


def county_supply(facilities: DataFrame) -> DataFrame:
    """Count all facilities and those with critically low supply in each county."""
    return facilities.groupBy("county_fips").agg(
        count("*").alias("facility_count"),
        count_if(scoring.is_critical()).alias("critical_count"),
    )
