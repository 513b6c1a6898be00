"""The calendar of report runs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    timestamp_micros,
    transform,
    unix_micros,
)

from stormstock.functions.arrays import count_at_most


@dataclass(frozen=True)
class RunCalendar:
    """Run timestamps in ascending order, as epoch microseconds. Runs are indexed from 0.

    The calendar's size is independent of facility and alert volume. It is embedded in the query
    plan as one array literal, so mapping a timestamp to its run is a per-row search instead of a
    non-equi join. Only the first and last timestamps are pushed down to Parquet scans as a filter.
    """

    micros: tuple[int, ...]

    @classmethod
    def of(cls, report_runs: DataFrame) -> RunCalendar:
        """Build a calendar from the distinct ``as_of`` values in a DataFrame."""
        arrow_table = report_runs.select(unix_micros("as_of")).toArrow()
        return cls(tuple(sorted(set(arrow_table[0].to_pylist()))))

    @classmethod
    def latest_of(cls, report_runs: DataFrame) -> RunCalendar:
        """Build a calendar with only the latest ``as_of``, or no runs if the input is empty."""
        return cls.of(report_runs.orderBy(desc("as_of")).limit(1))

    def __len__(self) -> int:
        return len(self.micros)

    def latest(self) -> RunCalendar:
        """Return a calendar containing only the latest run."""
        return RunCalendar(self.micros[-1:])

    def without(self, micros: Iterable[int]) -> RunCalendar:
        """Return a calendar excluding the given run timestamps."""
        return RunCalendar(tuple(sorted(set(self.micros).difference(micros))))

    def increments(self, batch_size: int) -> Iterator[RunCalendar]:
        """Yield consecutive batches of at most ``batch_size`` runs."""
        for start in range(0, len(self), batch_size):
            yield RunCalendar(self.micros[start : start + batch_size])

    def times(self) -> Column:
        """Return all run timestamps as an array column."""
        return transform(self._array(), lambda micros: timestamp_micros(micros))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``as_of`` row per run."""
        return spark.range(1, numPartitions=1).select(
            explode(self.times()).alias("as_of")
        )

    def time_at(self, index: Column | int) -> Column:
        """Return the timestamp of the run at ``index``, or null if out of range."""
        return timestamp_micros(get(self._array(), index))

    def has_run_at(self, column: str) -> Column:
        """Return whether the named timestamp column matches a run timestamp."""
        if not self.micros:
            return lit(False)
        first_run, last_run = (
            timestamp_micros(lit(self.micros[index])) for index in (0, -1)
        )
        if len(self) == 1:
            return col(column) == first_run
        # Codegen turns IN into a hash set lookup; an array search would slow the whole scan.
        is_run_time = expr(f"unix_micros({column}) IN {self.micros}")
        return col(column).between(first_run, last_run) & is_run_time

    def last_index_by(self, timestamp: Column | str) -> Column:
        """Return the index of the last run at or before ``timestamp``, or -1 if none."""
        return self._runs_up_to(unix_micros(timestamp)) - 1

    def first_index_from(self, timestamp: Column | str) -> Column:
        """Return the index of the first run at or after ``timestamp``, or ``len(self)`` if none."""
        return self._runs_up_to(unix_micros(timestamp) - 1)

    def _runs_up_to(self, micros: Column) -> Column:
        return count_at_most(self._array(), len(self), micros)

    def _array(self) -> Column:
        """Build one constant-folded array from JSON; a list would add an expression per run."""
        return from_json(lit(json.dumps(self.micros)), "array<bigint>")
