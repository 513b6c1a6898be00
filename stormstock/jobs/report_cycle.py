"""Refresh the published national report in place and record the changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stormstock.functions.scoring import band_level
from stormstock.jobs.inventory import REJECTED_COUNTS
from stormstock.jobs.national import CuratedTables
from stormstock.jobs.register import REJECTED_RECORDS
from stormstock.operators import facility_rules, stock
from stormstock.operators.runs import RunCalendar
from stormstock.scale.staging import checkpoint
from stormstock.schemas import FACILITY_COLUMNS
from stormstock.sources.store import Table

REPORT_CHANGES = Table(
    "report_changes",
    "facility_id string, previous_position bigint, previous_score double, previous_band string, "
    "report_position bigint, risk_score double, risk_band string, change string",
)


@dataclass(frozen=True)
class PublishTargets:
    """Output locations for the national report: table folder, SQL view and CSV path."""

    table_folder: str
    view_name: str
    report_path: str


def run_cycle(
    history: stock.History, register: DataFrame, targets: PublishTargets
) -> DataFrame:
    """Publish the previous run, then the latest run with the register and stock counts applied.

    Each build starts from the inputs, so the cycle is idempotent. Returns the stored diff between
    the two runs, as seen by consumers of the CSV and the view.
    """
    spark = history.facilities.sparkSession
    curated = CuratedTables(spark, targets.table_folder)
    curated.rebuild(
        history.alerts, history.facilities, RunCalendar(history.runs.micros[-2:][:1])
    )
    view = curated.publish_view(targets.view_name)
    previous = curated.export(targets.report_path).read_with_positions()

    rebuild_with_updates(curated, history, register)
    positions = curated.export(targets.report_path).read_with_positions()
    current = positions.select("facility_id", "report_position").join(
        spark.table(view.name).select("facility_id", "risk_score", "risk_band"),
        "facility_id",
    )
    curated.store.commit(REPORT_CHANGES.replace(_diff_reports(previous, current)))
    return curated.store.read(REPORT_CHANGES)


def rebuild_with_updates(
    curated: CuratedTables, history: stock.History, register: DataFrame
) -> None:
    """Rebuild the latest run, applying register changes and then stock counts to the facilities.

    Rejected records and counts overwrite the quarantine tables in the same commit.
    """
    records = facility_rules.split_register(register)
    changes = facility_rules.diff_register(history.facilities, records)
    synced = checkpoint(changes.filter(col("action") != "deleted").drop("action"))
    curated.rebuild(
        history.alerts,
        checkpoint(
            stock.with_latest_counts(synced, history.counts).select(FACILITY_COLUMNS)
        ),
        history.runs.latest(),
        REJECTED_RECORDS.replace(records.refused),
        REJECTED_COUNTS.replace(
            stock.get_rejected_counts(history.counts, synced).distinct()
        ),
    )


def _diff_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    old_level = band_level(col("previous_band"))
    new_level = band_level(col("risk_band"))
    change = (
        when(old_level.isNull(), "added")
        .when(new_level.isNull(), "removed")
        .when(new_level > old_level, "raised")
        .when(new_level < old_level, "lowered")
        .otherwise("unchanged")
    )
    return (
        previous.select(
            "facility_id",
            col("report_position").alias("previous_position"),
            col("risk_score").alias("previous_score"),
            col("risk_band").alias("previous_band"),
        )
        .join(current, "facility_id", "full")
        .withColumn("change", change)
    )
