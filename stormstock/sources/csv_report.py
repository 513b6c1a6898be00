"""A CSV report published to a fixed path, where downstream tools see only the current version."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormstock.errors import InvalidInput
from stormstock.sources import csv_files
from stormstock.sources.filesystem import Folder


@dataclass(frozen=True)
class CsvReport:
    """A folder of CSV files with headers. Row order continues across files sorted by name."""

    spark: SparkSession
    path: str
    schema: str

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` to a staging folder next to the report, then rename it into place.

        The previous report is backed up in the hidden sibling folder ``.<name>.earlier``, under
        its replacement timestamp. Raises ``InvalidInput`` if the path holds non-report data.
        """
        report = Folder(self.spark, self.path)
        parent_uri, _, name = report.uri.rpartition("/")
        parent = Folder(self.spark, parent_uri)
        already_exists = report.exists()
        report_entry_count = report.count("part-*.csv") + report.count("[._]*")
        if already_exists and (
            report.is_file() or report.count("*") > report_entry_count
        ):
            raise InvalidInput(f"{self.path} holds something other than a report.")

        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}Z-{uuid.uuid4().hex[:8]}"
        staging_path = f".{name}.drafts/{version}"
        backup_path = f".{name}.earlier/{version}"
        csv_files.csv_writer(df.to(StructType.fromDDL(self.schema))).save(
            f"{parent_uri}/{staging_path}"
        )
        if already_exists:
            parent.rename(name, backup_path)
        try:
            parent.rename(staging_path, name)
        finally:
            if already_exists and not report.exists():
                parent.rename(backup_path, name)

    def read(self) -> DataFrame:
        """Read the current report. The DataFrame is only valid until the report is replaced."""
        return csv_files.read_csv(self.spark, self.path, self.schema)

    def read_with_positions(self) -> DataFrame:
        """Return a checkpointed copy of the current report, with row numbers in ``report_position``."""
        return csv_files.with_file_position(self.read(), "report_position")
