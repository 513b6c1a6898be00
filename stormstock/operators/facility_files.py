"""Parsing and validation of per-office facility CSV files, each with its own header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    min_by,
    posexplode_outer,
    reverse,
    struct,
    when,
    zeroifnull,
)

from stormstock.functions.csv_text import parse_header, split_cells, split_records
from stormstock.operators import facility_rules
from stormstock.scale.staging import checkpoint
from stormstock.schemas import FACILITY_COLUMNS


def missing_columns(header: Column) -> Column:
    """Return the required columns missing from a header as a sorted, comma-separated string."""
    return array_join(array_except(lit(sorted(FACILITY_COLUMNS)), header), ",")


def column_positions(header: Column, names: Sequence[str]) -> Column:
    """Return a struct of each name's last index in the header, or the header length if absent."""
    indices = (
        array_size(header) - array_position(reverse(header), name) for name in names
    )
    return struct(
        *[index.cast("int").alias(name) for name, index in zip(names, indices)]
    )


def map_cells_to_columns(names: Sequence[str]) -> list[Column]:
    """Extract the named columns from a record's ``cells`` using its header's ``positions``."""
    return [get("cells", col("positions")[name]).alias(name) for name in names]


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, mapping cells to the seven columns by header.

    Each row also carries the file's ``missing_columns``. A file with missing columns or no
    records yields a single row with a null ``record_number``.
    """
    lines, header = col("lines"), col("header")
    missing = missing_columns(header)
    positions = column_positions(header, FACILITY_COLUMNS)
    records = when(
        missing == "", array_remove(F.slice(lines, 2, array_size(lines)), "")
    )
    return (
        files.select("office_id", split_records(col("content")).alias("lines"))
        .withColumn("header", split_cells(get(lines, 0)))
        .select(
            "office_id",
            missing.alias("missing_columns"),
            positions.alias("positions"),
            records.alias("records"),
        )
        .select(
            "office_id", "missing_columns", "positions", posexplode_outer("records")
        )
        .withColumn("cells", split_cells(col("col")))
        .select(
            "office_id",
            "missing_columns",
            (col("pos") + 1).alias("record_number"),
            *map_cells_to_columns(FACILITY_COLUMNS),
        )
        .fillna("", FACILITY_COLUMNS)
    )


def scan_records(files: DataFrame) -> DataFrame:
    """Return unvalidated string records from the files that have all seven required columns."""
    records = _explode_records(files).filter(col("record_number").isNotNull())
    return records.select("office_id", "record_number", *FACILITY_COLUMNS)


def find_incomplete_files(files: DataFrame) -> DataFrame:
    """Return the files that ``scan_records`` skips, with their missing columns."""
    missing = missing_columns(parse_header(col("content"))).alias("missing_columns")
    return files.select("office_id", missing).filter(col("missing_columns") != "")


def _invalid_record_number() -> Column:
    """Return an invalid record's number, or null for a valid record or an empty file's row."""
    return when(col("error_code").isNotNull(), col("record_number"))


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's missing columns, invalid record and duplicate id counts, and validity."""
    has_valid_header = col("missing_columns") == ""
    counts = {
        "record_count": F.sum("records"),
        "faulty_records": F.sum("faults"),
        "repeated_ids": count_if(col("records") > 1),
    }
    is_valid = (
        has_valid_header & (col("faulty_records") == 0) & (col("repeated_ids") == 0)
    )
    return (
        facility_rules.validate_records(_explode_records(files))
        .groupBy("office_id", "missing_columns", "facility_id")
        .agg(
            F.count("record_number").alias("records"),
            F.count(_invalid_record_number()).alias("faults"),
        )
        .groupBy("office_id", "missing_columns")
        .agg(
            *[
                when(has_valid_header, count).alias(name)
                for name, count in counts.items()
            ]
        )
        .withColumn("is_valid", is_valid)
    )


@dataclass(frozen=True)
class ValidatedFacilityFiles:
    """Per-file ``facility_count`` and ``file_error``, and the typed facilities from valid files."""

    verdicts: DataFrame
    facilities: DataFrame


def validate_files(files: DataFrame) -> ValidatedFacilityFiles:
    """Parse and validate the files once per build. Any invalid record rejects its whole file.

    A window propagates the result to every record of a file. Each window partition holds only
    data that already fit in a single input row, so no office can be too large for it.
    """
    file_window = Window.partitionBy("office_id")
    is_duplicate = lag("facility_id").over(file_window.orderBy("facility_id")) == col(
        "facility_id"
    )
    file_error = coalesce(
        when(col("missing_columns") != "", "missing_columns"),
        min_by("error_code", _invalid_record_number()).over(file_window),
        when(bool_or("is_repeat").over(file_window), facility_rules.DUPLICATE_ID),
    )
    facility_count = F.count("record_number").over(file_window)
    validated = checkpoint(
        facility_rules.validate_records(_explode_records(files))
        .withColumn("is_repeat", is_duplicate)
        .withColumns({"facility_count": facility_count, "file_error": file_error})
    )
    first_rows = validated.filter(zeroifnull("record_number") <= 1)
    valid_records = validated.filter(col("file_error").isNull())
    return ValidatedFacilityFiles(
        verdicts=first_rows.select("office_id", "facility_count", "file_error"),
        facilities=facility_rules.to_typed_facilities(valid_records, "office_id"),
    )
