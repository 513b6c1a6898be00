"""Audit office reports for risk that was understated because of late-arriving snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lead,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from stormstock.functions.scoring import band_level
from stormstock.functions.times import snapshot_time
from stormstock.jobs.snapshot_reports import (
    REJECTED_SNAPSHOTS,
    SNAPSHOT_REPORTS,
    replay_named,
)
from stormstock.operators.runs import RunCalendar
from stormstock.operators.snapshots import is_regular_snapshot
from stormstock.scale.staging import checkpoint

_SNAPSHOT_KEY = ["office_id", "file_name"]
_HELD, _DUE = "held_file_name", "due_file_name"


def audit_reports(
    snapshots: DataFrame, facility_csvs: DataFrame, runs: RunCalendar, folder: str
) -> DataFrame:
    """Compare the actual (held) and expected (due) reports for each run and office.

    The held file is the latest snapshot that had landed by the run time, and the due file is the
    latest retrieved by then. Each file is replayed into ``folder`` once and each pair is compared
    once, regardless of how many runs it spans.
    """
    intervals = checkpoint(_build_snapshot_intervals(snapshots, runs))
    keys = intervals.select("office_id", explode(array(_HELD, _DUE)).alias("file_name"))
    keys = keys.dropna().distinct()
    store = replay_named(snapshots, facility_csvs, keys, folder)
    reports = store.read(SNAPSHOT_REPORTS)

    high_counts = reports.groupBy(_SNAPSHOT_KEY).agg(
        count_if(col("risk_band") == "HIGH").alias("high")
    )
    valid_keys = keys.join(store.read(REJECTED_SNAPSHOTS), _SNAPSHOT_KEY, "left_anti")
    high_counts = valid_keys.join(high_counts, _SNAPSHOT_KEY, "left").fillna(
        {"high": 0}
    )
    has_both_reports = (
        col("held_high_count").isNotNull() & col("due_high_count").isNotNull()
    )
    return (
        intervals.join(
            _find_understated_risk(intervals, reports),
            ["office_id", _HELD, _DUE],
            "left",
        )
        .join(
            high_counts.toDF("office_id", _HELD, "held_high_count"),
            ["office_id", _HELD],
            "left",
        )
        .join(
            high_counts.toDF("office_id", _DUE, "due_high_count"),
            ["office_id", _DUE],
            "left",
        )
        .withColumn("run", explode(sequence("first_run", "last_run")))
        .select(
            runs.time_at(col("run")).alias("as_of"),
            "office_id",
            _HELD,
            _DUE,
            "held_high_count",
            "due_high_count",
            when(has_both_reports, zeroifnull("understated")).alias(
                "understated_count"
            ),
        )
    )


def _build_snapshot_intervals(snapshots: DataFrame, runs: RunCalendar) -> DataFrame:
    """Return the run intervals over which each office's held and due file names are constant.

    Files are first aggregated to one row per office and run, which bounds each window partition
    by the number of runs.
    """
    name = col("file_name")
    first_run = col("first_run")
    files = (
        snapshots.filter(is_regular_snapshot())
        .groupBy(_SNAPSHOT_KEY)
        .agg(max_by("landed_at", "file_id").alias(_HELD))
        .withColumn(_DUE, snapshot_time(name))
    )
    office_window = Window.partitionBy("office_id").orderBy(first_run)
    return (
        files.unpivot(_SNAPSHOT_KEY, [_HELD, _DUE], "role", "since")
        .dropna()
        .groupBy("office_id", runs.first_index_from("since").alias("first_run"))
        .agg(
            *[
                F.max(when(col("role") == role, name)).alias(role)
                for role in (_HELD, _DUE)
            ]
        )
        .filter(first_run < len(runs))
        .withColumns({role: F.max(role).over(office_window) for role in (_HELD, _DUE)})
        .withColumn(
            "last_run", lead(first_run, default=len(runs)).over(office_window) - 1
        )
        .filter(col(_HELD).isNotNull())
    )


def _find_understated_risk(intervals: DataFrame, reports: DataFrame) -> DataFrame:
    """Count facilities with a higher risk band in the due file, per differing held/due pair."""
    pair_key = ["office_id", _HELD, _DUE]
    levels = reports.select(*_SNAPSHOT_KEY, "facility_id", band_level(col("risk_band")))
    held_levels = levels.toDF("office_id", _HELD, "facility_id", "held_level")
    due_levels = levels.toDF("office_id", _DUE, "facility_id", "due_level")
    return (
        intervals.filter(col(_HELD) != col(_DUE))
        .select(pair_key)
        .distinct()
        .join(held_levels, ["office_id", _HELD])
        .join(due_levels, ["office_id", _DUE, "facility_id"])
        .groupBy(pair_key)
        .agg(count_if(col("due_level") > col("held_level")).alias("understated"))
    )
