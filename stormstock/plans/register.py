"""Queries on the offices' facility files and on the national facility register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormstock.jobs import register
from stormstock.operators import facility_files, facility_rules
from stormstock.session import new_output_path
from stormstock.sources import raw_files
from stormstock.sources.tables import Tables


def facility_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all facility files by header name and report files with missing columns."""
    files = Tables(spark, data_dir)["facility_files"]
    register.report_incomplete_files(
        files, output_dir or new_output_path(spark, "facility-files")
    )
    return facility_files.scan_records(files)


def facility_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each facility file for missing columns, invalid records and duplicate IDs."""
    return facility_files.audit_files(Tables(spark, data_dir)["facility_files"])


def facility_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return register records with an unparseable number or an out-of-range value."""
    return facility_rules.violations(Tables(spark, data_dir)["facility_rows"])


def facility_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate register IDs, distinguishing exact duplicates from conflicting records."""
    return facility_rules.find_duplicate_keys(Tables(spark, data_dir)["facility_rows"])


def similar_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register IDs that are likely spelling variants of an earlier ID."""
    return facility_rules.find_similar_ids(Tables(spark, data_dir)["facility_rows"])


def facility_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the register as CSV, load those files and return the typed facility table."""
    landing_dir = new_output_path(spark, "register-csv")
    raw_files.write_register(Tables(spark, data_dir)["facility_rows"], landing_dir)
    output_path = output_dir or new_output_path(spark, "register")
    store = register.load(raw_files.read_register(spark, landing_dir), output_path)
    return store.read(register.LOADED_FACILITIES)


def consolidate_facility_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the offices' CSV files, load them into one table and return the valid records."""
    landing_dir = new_output_path(spark, "facility-csv")
    raw_files.write_facility_files(
        Tables(spark, data_dir)["facility_files"], landing_dir
    )
    store = register.consolidate(
        spark, landing_dir, output_dir or new_output_path(spark, "consolidated")
    )
    return store.read(register.OFFICE_FACILITIES)


def facility_register_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync a facility table copy to the register; return inserts, updates, deletes and no-ops."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_output_path(spark, "register-sync")
    store = register.sync(
        tables["facility_rows"], output_path, initial=tables["facilities"]
    )
    return store.read(register.CHANGES)
