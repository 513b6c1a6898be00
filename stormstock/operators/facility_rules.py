"""Type conversion, validation and deduplication of facility register records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from stormstock.errors import InvalidInput
from stormstock.functions.text import finite_number, is_county_code, whole_number
from stormstock.scale.ordered import OrderedGroups, min_before
from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint,
    with_pushdown_barrier,
)
from stormstock.schemas import FACILITY_COLUMNS

DUPLICATE_ID = "duplicate_facility_id"

# Parsers for the numeric columns, in validation order.
_NUMERIC_PARSERS = {
    "on_hand_units": whole_number,
    "daily_demand_units": whole_number,
    "safety_stock_days": finite_number,
}
_ATTRIBUTE_COLUMNS = FACILITY_COLUMNS[1:]


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``numbers`` (the parsed numeric columns) and ``error_code`` (the first failed rule).

    Raw values are preserved for quarantine, except that nulls become empty strings.
    """
    numbers = col("numbers")
    error_code = coalesce(
        *[
            when(numbers[name].isNull(), f"invalid_number:{name}")
            for name in _NUMERIC_PARSERS
        ],
        when(~is_county_code(col("county_fips")), "invalid_county"),
        when(numbers.on_hand_units < 0, "negative_on_hand"),
        when(numbers.daily_demand_units <= 0, "non_positive_demand"),
        when(numbers.safety_stock_days < 0, "negative_safety_stock"),
    )
    parsed = struct(
        *[parse(col(name)).alias(name) for name, parse in _NUMERIC_PARSERS.items()]
    )
    parsed_records = records.fillna("", FACILITY_COLUMNS).withColumn("numbers", parsed)
    return with_pushdown_barrier(parsed_records, "numbers").withColumn(
        "error_code", error_code
    )


def to_typed_facilities(validated: DataFrame, *id_columns: str) -> DataFrame:
    """Return the valid records, with numeric strings replaced by their parsed values."""
    columns = [
        f"numbers.{name}" if name in _NUMERIC_PARSERS else name
        for name in FACILITY_COLUMNS
    ]
    return validated.filter(col("error_code").isNull()).select(*id_columns, *columns)


def violations(register: DataFrame) -> DataFrame:
    """Return the register records that fail a row-level rule. Duplicate ids are not checked."""
    invalid_records = validate_records(register).filter(col("error_code").isNotNull())
    return invalid_records.select("row_id", "facility_id", "error_code")


def find_duplicate_keys(register: DataFrame) -> DataFrame:
    """Return duplicate facility ids with their record and distinct version counts."""
    return (
        register.fillna("", FACILITY_COLUMNS)
        .groupBy("facility_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct(*_ATTRIBUTE_COLUMNS).alias("version_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter(col("record_count") > 1)
    )


def find_similar_ids(register: DataFrame) -> DataFrame:
    """Find ids that differ from an earlier id (``first_spelling``) only in case or whitespace.

    These pass the uniqueness check and would double-count a facility's stock.
    """
    id_variants = (
        register.groupBy(coalesce("facility_id", lit("")).alias("facility_id"))
        .agg(F.min("row_id").alias("first_row_id"))
        .withColumn("folded", lower(regexp_replace("facility_id", r"(?U)\s", "")))
    )
    earliest = min_before(struct("first_row_id", "facility_id"))
    return (
        OrderedGroups.of(id_variants, ["folded"], ["first_row_id"])
        .with_aggregates(earliest=earliest)
        .rows.filter(col("earliest").isNotNull())
        .withColumn("first_spelling", col("earliest.facility_id"))
        .select("facility_id", "first_row_id", "first_spelling")
    )


def require_unique_ids(facilities: DataFrame) -> None:
    """Raise if ``facility_id`` is not unique, reporting the first duplicate in sort order."""
    duplicates = facilities.groupBy("facility_id").count().filter(col("count") > 1)
    for row in duplicates.orderBy("facility_id").take(1):
        raise InvalidInput(
            f"{DUPLICATE_ID}: {row.facility_id!r} occurs {row['count']} times"
        )


@dataclass(frozen=True)
class RegisterSplit:
    """A register split into loaded and rejected records. Each record is in exactly one part."""

    loaded: DataFrame
    refused: DataFrame


def split_register(
    register: DataFrame, order_col: str = "row_id", per: Sequence[str] = ()
) -> RegisterSplit:
    """Keep the first valid record for each id, rejecting invalid records and later duplicates.

    Uniqueness is scoped to the ``per`` columns. Duplicate detection shuffles only pre-aggregated
    ids and positions, so a hot key such as a common placeholder id does not cause skew.
    """
    dedup_keys = [*per, "facility_id"]
    validated = checkpoint(validate_records(register))
    duplicates = (
        validated.filter(col("error_code").isNull())
        .groupBy(dedup_keys)
        .agg(F.min(order_col).alias("first_position"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    is_duplicate = col(order_col) > col("first_position")
    flagged = validated.join(
        broadcast_if_small(duplicates), dedup_keys, "left"
    ).withColumn("error_code", coalesce("error_code", when(is_duplicate, DUPLICATE_ID)))
    rejected = flagged.filter(col("error_code").isNotNull())
    return RegisterSplit(
        loaded=to_typed_facilities(flagged, *per, order_col),
        refused=rejected.select(*per, order_col, *FACILITY_COLUMNS, "error_code"),
    )


def diff_register(stored: DataFrame, register: RegisterSplit) -> DataFrame:
    """Return one row per stored or incoming facility, with the merge ``action`` to apply.

    A stored facility whose incoming records are all invalid is held rather than deleted, so that
    a typo in the register doesn't remove it from the reports.
    """

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select("facility_id", struct(*_ATTRIBUTE_COLUMNS).alias(alias))

    rejected_ids = register.refused.select(
        "facility_id", lit(True).alias("is_refused")
    ).distinct()
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new == old, "unchanged")
        .when(new.isNotNull(), "updated")
        .when(col("is_refused"), "held")
        .otherwise("deleted")
    )
    return (
        pack_attributes(stored, "old")
        .join(rejected_ids, "facility_id", "left")
        .join(pack_attributes(register.loaded, "new"), "facility_id", "full")
        .select(
            "facility_id", coalesce(new, old).alias("current"), action.alias("action")
        )
        .select("facility_id", "current.*", "action")
    )
