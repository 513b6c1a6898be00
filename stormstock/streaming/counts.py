"""Streaming jobs for stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    sequence,
    to_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from stormstock.operators import risk, shortages, stock, weather
from stormstock.schemas import column_names
from stormstock.sources.store import Store, Table, TableWrite
from stormstock.streaming import runner
from stormstock.streaming.arrivals import MicroBatch, materialize_by_bucket, with_bucket

_SHORTAGE_COUNT_SCHEMA = (
    "count_id bigint, facility_id string, county_fips string, counted_at timestamp, "
    "days_of_supply double"
)


def _merge_by_max_severity(matches: DataFrame) -> DataFrame:
    max_severity = F.max("highest_severity_rank").alias("highest_severity_rank")
    return matches.groupBy(column_names(_SHORTAGE_COUNT_SCHEMA)).agg(max_severity)


LIVE_RISK = Table(
    "live_risk",
    "facility_id string, count_id bigint, counted_at timestamp, on_hand_units int, "
    "daily_demand_units int, days_of_supply double, highest_severity_rank int, "
    "supply_status string, risk_score double, risk_band string",
    merge=stock.newest_per_facility,
)
SHORTAGE_COUNTS = Table(
    "short_counts",
    f"{_SHORTAGE_COUNT_SCHEMA}, day date, bucket int",
    partition="day",
    sorted_by="bucket",
)
SEVERE_PERIODS = Table(
    "severe_periods",
    "county_fips string, severity_rank int, starts_at timestamp, ends_at timestamp, day date, "
    "bucket int",
    partition="day",
    sorted_by="bucket",
)
SHORTAGES_UNDER_ALERT = Table(
    "shortages_under_alert",
    f"{_SHORTAGE_COUNT_SCHEMA}, highest_severity_rank int",
    merge=_merge_by_max_severity,
)


def rescore_facilities(
    counts: DataFrame,
    facilities: DataFrame,
    active: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each facility's risk score from its latest count and one run's active alerts.

    Each micro-batch scores its latest count per facility, and the table's merge function keeps the
    newer of the incoming and stored rows. Restarting with different facility or weather data
    rescores all facilities.
    """
    store = Store(counts.sparkSession, folder)
    facility_metrics = facilities.drop("name", "resource_type")
    exposure = risk.with_weather(
        facility_metrics, weather.aggregate_county_ranks(active)
    )
    exposure = materialize_by_bucket(exposure, "facility_id")
    version = exposure.agg(zeroifnull(bit_xor(xxhash64(*exposure.columns)))).first()[0]
    if store.notes.get("exposure_version") != version:
        exposure_with_counts = stock.with_latest_counts(
            exposure, store.read(LIVE_RISK).dropna()
        )
        store.commit(
            LIVE_RISK.replace(risk.with_score(exposure_with_counts)),
            exposure_version=version,
        )

    def build_writes(batch: DataFrame, _: int) -> list[TableWrite]:
        latest_counts = MicroBatch.of(
            with_bucket(stock.get_latest_valid_counts(batch), "facility_id")
        )
        batch_exposure = latest_counts.among(exposure, ["facility_id"]).drop("bucket")
        return [
            LIVE_RISK.append(
                risk.with_score(stock.with_facility(latest_counts.rows, batch_exposure))
            )
        ]

    return runner.start(counts, store, build_writes, interval)


def match_shortages(
    counts: DataFrame,
    alerts: DataFrame,
    facilities: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the count and alert streams to record shortages during a fresh, severe alert.

    Either side can arrive arbitrarily late, so both are stored, partitioned by day. New rows from
    each side are joined to the other side's stored rows on county and day.
    """
    store = Store(counts.sparkSession, folder)
    facility_lookup = materialize_by_bucket(
        facilities.drop("name", "resource_type"), "facility_id"
    )
    valid_counts = counts.filter(stock.has_valid_quantities()).drop("received_at")
    days = sequence(to_date("starts_at"), to_date("ends_at"))
    periods = shortages.get_severe_periods(alerts).withColumn("day", explode(days))
    is_count = col("count_id").isNotNull()

    def bucket_by_county(batch: DataFrame) -> MicroBatch:
        """Bucket periods and shortage counts by county, looking up only this batch's facilities."""
        deduplicated = MicroBatch.of(with_bucket(batch.distinct(), "facility_id"))
        batch_counts = deduplicated.rows.filter(is_count).select(valid_counts.columns)
        shortage_counts = shortages.filter_shortage_counts(
            batch_counts, deduplicated.among(facility_lookup, ["facility_id"], is_count)
        )
        dated_rows = shortage_counts.withColumn(
            "day", to_date("counted_at")
        ).unionByName(
            deduplicated.rows.filter(~is_count).select(periods.columns),
            allowMissingColumns=True,
        )
        return MicroBatch.of(
            with_bucket(dated_rows, "county_fips"), SHORTAGE_COUNTS.partition_labels()
        )

    def build_writes(batch: DataFrame, _: int) -> list[TableWrite]:
        micro_batch = bucket_by_county(batch)
        appends = []
        join_inputs = []
        for table, belongs_to_table in [
            (SHORTAGE_COUNTS, is_count),
            (SEVERE_PERIODS, ~is_count),
        ]:
            stored_matches = micro_batch.among(
                store.read(table, micro_batch.days),
                ["county_fips", "day"],
                ~belongs_to_table,
            )
            new_rows = micro_batch.rows.filter(belongs_to_table).select(
                stored_matches.columns
            )
            appends.append(table.append(new_rows))
            join_inputs.append(new_rows.union(stored_matches))
        return [
            SHORTAGES_UNDER_ALERT.append(
                shortages.match_counts_to_periods(*join_inputs)
            ),
            *appends,
        ]

    combined_stream = valid_counts.unionByName(periods, allowMissingColumns=True)
    return runner.start(combined_stream, store, build_writes, interval)
