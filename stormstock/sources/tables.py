"""Access to the input tables of a deployment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormstock import schemas
from stormstock.operators import risk, weather
from stormstock.operators.runs import RunCalendar
from stormstock.operators.stock import History
from stormstock.session import configure

TABLE_SCHEMAS = {
    "alert_responses": schemas.ALERT_RESPONSES,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "facility_files": schemas.FACILITY_FILES,
    "facility_rows": schemas.FACILITY_ROWS,
    "county_alerts": schemas.COUNTY_ALERTS,
    "facilities": schemas.FACILITIES,
    "report_runs": schemas.REPORT_RUNS,
    "stock_counts": schemas.STOCK_COUNTS,
    "counties": schemas.COUNTIES,
    "county_borders": schemas.COUNTY_BORDERS,
}


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def runs(self) -> RunCalendar:
        """Return the calendar of all report runs."""
        return RunCalendar.of(self["report_runs"])

    def latest_run(self) -> RunCalendar:
        """Return a calendar containing only the latest run."""
        return RunCalendar.latest_of(self["report_runs"])

    def history(self) -> History:
        """Return the facilities, stock counts and alerts across all runs."""
        return History(
            self["facilities"], self["stock_counts"], self["county_alerts"], self.runs()
        )

    def active_alerts(self) -> DataFrame:
        """Return the alerts that are active as of the latest run."""
        return weather.active_alerts(self["county_alerts"], self.latest_run())

    def latest_scores(self) -> DataFrame:
        """Return the facilities with their risk scores as of the latest run."""
        return risk.score_facilities(self["facilities"], self.active_alerts())
