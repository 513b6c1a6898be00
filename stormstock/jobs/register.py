"""Ingest facility data from the national register (full load or sync) and from office files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormstock import schemas
from stormstock.operators import facility_files, facility_rules
from stormstock.scale.staging import checkpoint
from stormstock.sources.raw_files import read_facility_files, require_facility_columns
from stormstock.sources.store import Store, Table

LOADED_FACILITIES = Table("loaded_facilities", f"row_id bigint, {schemas.FACILITIES}")
REJECTED_RECORDS = Table(
    "refused_records", f"{schemas.FACILITY_ROWS}, error_code string"
)
SYNCED_FACILITIES = Table("facilities", schemas.FACILITIES)
CHANGES = Table("changes", f"{schemas.FACILITIES}, action string")
INCOMPLETE_FILES = Table("incomplete_files", "office_id bigint, missing_columns string")
_OFFICE_RECORD = "office_id bigint, record_number int"
OFFICE_FACILITIES = Table(
    "office_facilities", f"{_OFFICE_RECORD}, {schemas.FACILITIES}"
)
REJECTED_OFFICE_RECORDS = Table(
    "refused_office_records",
    f"{_OFFICE_RECORD}, {schemas.FACILITY_CELLS}, error_code string",
)


def report_incomplete_files(files: DataFrame, folder: str) -> Store:
    """Overwrite the table of offices whose facility file is missing required columns."""
    store = Store(files.sparkSession, folder)
    store.commit(INCOMPLETE_FILES.replace(facility_files.find_incomplete_files(files)))
    return store


def consolidate(spark: SparkSession, csv_folder: str, folder: str) -> Store:
    """Overwrite the typed, consolidated register with the valid records from all office CSV files.

    Each file is parsed using its own header and is rejected entirely only if a required column is
    missing. Invalid records and later duplicates of an ID within an office are quarantined
    individually.
    """
    files = checkpoint(read_facility_files(spark, csv_folder))
    store = Store(spark, folder)
    raw_records = facility_files.scan_records(files)
    records = facility_rules.split_register(
        raw_records, "record_number", per=["office_id"]
    )
    store.commit(
        OFFICE_FACILITIES.replace(records.loaded),
        REJECTED_OFFICE_RECORDS.replace(records.refused),
        INCOMPLETE_FILES.replace(facility_files.find_incomplete_files(files)),
    )
    return store


def load(register: DataFrame, folder: str) -> Store:
    """Overwrite the typed facility table with valid register records and quarantine the rest."""
    require_facility_columns(register)
    store = Store(register.sparkSession, folder)
    records = facility_rules.split_register(register)
    store.commit(
        LOADED_FACILITIES.replace(records.loaded),
        REJECTED_RECORDS.replace(records.refused),
    )
    return store


def sync(register: DataFrame, folder: str, initial: DataFrame | None = None) -> Store:
    """Apply the register's inserts, updates and deletes to the stored facilities.

    A new store is seeded from ``initial``. The latest register's changes and rejected records are
    committed with the table. Reapplying the same register leaves the facilities unchanged.
    """
    require_facility_columns(register)
    store = Store(register.sparkSession, folder)
    records = facility_rules.split_register(register)
    if initial is not None and not store.folders(SYNCED_FACILITIES):
        store.commit(SYNCED_FACILITIES.replace(initial))
    changes = checkpoint(
        facility_rules.diff_register(store.read(SYNCED_FACILITIES), records)
    )
    store.commit(
        SYNCED_FACILITIES.replace(changes.filter(col("action") != "deleted")),
        CHANGES.replace(changes),
        REJECTED_RECORDS.replace(records.refused),
    )
    return store
