"""National job: build the curated tables, the risk view and the ranked report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stormstock import schemas
from stormstock.jobs import risk_view
from stormstock.jobs.normalize import REJECTED_ALERTS
from stormstock.jobs.register import REJECTED_RECORDS
from stormstock.operators import alert_rules, facility_rules, risk, weather
from stormstock.operators.runs import RunCalendar
from stormstock.operators.snapshots import FILE_KEY_COLUMNS, get_latest_snapshots
from stormstock.scale.staging import checkpoint
from stormstock.scale.tasks import run_concurrently
from stormstock.sources.csv_report import CsvReport
from stormstock.sources.raw_files import require_facility_columns
from stormstock.sources.store import Store, Table, TableWrite

ALERTS = Table("alerts", schemas.COUNTY_ALERTS)
FACILITIES = Table("facilities", schemas.FACILITIES)
RUN = Table("run", schemas.REPORT_RUNS)

RISK_VIEW = "facility_risk"


class CuratedTables:
    """The alerts, facilities and run tables for a single run, always overwritten atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def rebuild(
        self,
        alerts: DataFrame,
        facilities: DataFrame,
        run: RunCalendar,
        *extra_writes: TableWrite,
    ) -> None:
        """Overwrite the curated tables with one run's data, including inactive alerts.

        Duplicate facility IDs raise an error before anything is written. Any ``extra_writes``,
        such as quarantine tables, are included in the same commit.
        """
        if len(run) > 1:
            raise ValueError("The curated tables hold a single run.")
        facility_rules.require_unique_ids(facilities)
        self.store = Store(self.store.spark, self.store.path)
        self.store.commit(
            ALERTS.replace(weather.filter_alerts_for_runs(alerts, run)),
            FACILITIES.replace(facilities),
            RUN.replace(run.as_table(self.store.spark)),
            *extra_writes,
        )
        risk_view.renew(self.store, _score_stored_facilities)

    def summary(self) -> DataFrame:
        """Return the stored run timestamp and the row counts of the three tables."""
        tables_by_metric = {
            "alert_rows": ALERTS,
            "facility_count": FACILITIES,
            "run_rows": RUN,
        }
        row_counts = {
            name: self.store.read(table).select(count("*")).scalar()
            for name, table in tables_by_metric.items()
        }
        return self.store.read(RUN).withColumns(row_counts)

    def publish_view(self, name: str = RISK_VIEW) -> risk_view.RiskView:
        """Register the scored facilities as a SQL view that is refreshed on every rebuild."""
        return risk_view.publish(self.store, name, _score_stored_facilities)

    def export(self, path: str) -> CsvReport:
        """Score the stored facilities and overwrite the ranked report at ``path``."""
        return export_report(
            _score_stored_facilities(self.store, risk.facility_risk), path
        )


def report_path(report_folder: str) -> str:
    """Return the path of the national report under ``report_folder``."""
    return f"{report_folder}/national_report"


def export_report(scored: DataFrame, path: str) -> CsvReport:
    """Overwrite the report at ``path`` as CSV with a header, sorted by descending risk.

    The sort is distributed and may produce multiple files. Read them in file name order to
    preserve the ranking.
    """
    report = CsvReport(scored.sparkSession, str(path), schemas.FACILITY_RISK)
    report.replace(risk.rank_by_risk(scored))
    return report


def build_with_quarantine(
    snapshots: DataFrame, register: DataFrame, table_folder: str, report_folder: str
) -> CsvReport:
    """Build and return the national report from the register and each office's latest snapshot.

    Unlike an office build, this never fails on invalid data. Invalid files, alerts and records are
    written to quarantine tables alongside the curated tables, and the report uses the remaining
    data. Each alert is evaluated as of its own snapshot's retrieval time.
    """
    require_facility_columns(register)
    store = Store(snapshots.sparkSession, table_folder)
    validated, records = run_concurrently(
        store.spark,
        lambda: checkpoint(
            alert_rules.validate_snapshots(get_latest_snapshots(snapshots))
        ),
        lambda: facility_rules.split_register(register),
    )
    store.commit(
        ALERTS.replace(alert_rules.extract_alert_records(validated)),
        FACILITIES.replace(records.loaded),
        REJECTED_ALERTS.replace(alert_rules.violations(validated, FILE_KEY_COLUMNS)),
        REJECTED_RECORDS.replace(records.refused),
    )
    risk_view.renew(store, _score_stored_facilities)
    return CuratedTables(store.spark, table_folder).export(report_path(report_folder))


def _score_stored_facilities(
    tables: Store, score: Callable = risk.lazy_risk
) -> DataFrame:
    return score(
        tables.read(FACILITIES), weather.filter_active_at_retrieval(tables.read(ALERTS))
    )
