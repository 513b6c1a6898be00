"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes the old files before it writes the new ones, cannot write a table
that the same job reads, and covers one table at a time. Instead, each write goes to a new folder,
and a small JSON manifest then lists the folders that make up each table::

    <store>/alerts/000002-5f0c9a1e/part-*.parquet
    <store>/_commits/000000000002.json

If a job stops before writing the manifest, readers see no changes. This module never deletes
data; ``Store.unused_folders`` lists candidates for a retention policy to remove. A store must have
one writer at a time; only a file system with an atomic, exclusive rename can enforce that.
"""

from __future__ import annotations

import itertools
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from stormstock.scale.tasks import run_concurrently
from stormstock.session import configure
from stormstock.sources.filesystem import Folder

_LOGGER = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
# Compact a table or partition once appends have spread it across this many folders.
_MAX_PIECES = 32


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``partition`` is a SQL expression that produces a short, path-safe partition value, such as a
    date; partitions can be read and overwritten independently. ``merge`` reduces rows to one per
    key. It is applied across writes at read time (merge-on-read), so upsert cost scales with the
    new rows, not the table. ``sorted_by`` names a sort column, which enables data skipping for
    filters on that column.
    """

    name: str
    schema: str
    partition: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    sorted_by: str | None = None

    def replace(self, df: DataFrame) -> TableWrite:
        """Return a write that overwrites the entire table."""
        return TableWrite(self, df, keeps=lambda folder: False)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str]
    ) -> TableWrite:
        """Return a write that clears the given partitions, then appends all rows of ``df``."""
        return TableWrite(
            self,
            df,
            keeps=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def append(self, df: DataFrame) -> TableWrite:
        """Return a write that appends rows as is. If ``merge`` is set, keys must be unique."""
        return TableWrite(self, df, keeps=lambda folder: True)

    def upsert(self, df: DataFrame) -> TableWrite:
        """Return a write that upserts rows using ``merge``. Duplicate keys are allowed."""
        return self.append(self.merged(self.conformed(df)))

    def partition_labels(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return collect_set(expr(self.partition)).cast("array<string>")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return set(df.agg(self.partition_labels()).first()[0])

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the table's schema."""
        return df.to(StructType.fromDDL(self.schema))

    def merged(self, df: DataFrame) -> DataFrame:
        """Apply the table's merge function, if it has one."""
        return self.merge(df).select(df.columns) if self.merge else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        row = lit(None).cast(StructType.fromDDL(self.schema)).alias("row")
        return spark.range(1).select(row).select("row.*").limit(0)


@dataclass(frozen=True)
class TableWrite:
    """A pending write: the rows to add and a predicate for the existing folders to retain."""

    table: Table
    rows: DataFrame
    keeps: Callable[[str], bool]


@dataclass(frozen=True)
class _State:
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Store:
    """The tables in an output folder, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self._root = Folder(spark, self.path)
        latest_commit = self._root.last_match("_commits/*.json")
        self._state = (
            _State(**json.loads(self._root.read_text(latest_commit)))
            if latest_commit
            else _State()
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. Later commits don't affect the result."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        if not folders:
            return table.empty(self.spark)
        df = self.spark.read.schema(table.schema).parquet(*folders)
        needs_merge = len(folders) > len(set(map(_parse_partition_value, folders)))
        return table.merged(df) if needs_merge else df

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, for tools that read the files directly."""
        return self.current_folders().get(table.name, [])

    def current_folders(self) -> dict[str, list[str]]:
        """Return the current data folders of every table, keyed by table name."""
        return {
            name: [f"{self.path}/{folder}" for folder in folders]
            for name, folders in self._state.tables.items()
        }

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders: superseded versions and aborted or in-progress writes."""
        folders = itertools.chain(*self._state.tables.values())
        referenced = {folder.split(f"/{_PARTITION_COLUMN}=")[0] for folder in folders}
        all_folders = self._root.glob("[a-z]*/[0-9]*-????????")
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Commit metadata recorded by jobs, such as progress or model quality metrics."""
        return self._state.notes

    def commit(self, *writes: TableWrite, **notes: Any) -> None:
        """Run the writes concurrently, then publish them and the ``notes`` metadata atomically.

        If another job has committed in the meantime, this commit fails and nothing is published.
        """
        version = self._state.number + 1
        targets = [
            f"{write.table.name}/{version:06d}-{uuid.uuid4().hex[:8]}"
            for write in writes
        ]
        save_tasks = [
            partial(_create_writer(w).save, f"{self.path}/{target}")
            for w, target in zip(writes, targets)
        ]
        run_concurrently(self.spark, *save_tasks)

        tables = dict(self._state.tables)
        for write, target in zip(writes, targets):
            retained_folders = filter(write.keeps, tables.get(write.table.name, []))
            new_folders = self._root.glob(
                f"{target}/{_PARTITION_COLUMN}=*" if write.table.partition else target
            )
            tables[write.table.name] = [*retained_folders, *new_folders]
        state = _State(version, tables, self._state.notes | notes)
        self._root.create_text(
            f"_commits/{version:012d}.json", json.dumps(asdict(state), indent=1)
        )
        self._state = state
        _LOGGER.info(
            "Published commit %d of %s, which wrote %s", version, self.path, targets
        )

        for write in writes:
            self.compact(write.table, _MAX_PIECES)

    def compact(self, table: Table, min_folders: int = 2) -> None:
        """Compact each partition, or an unpartitioned table, with at least ``min_folders``."""
        folder_counts = Counter(map(_parse_partition_value, self.folders(table)))
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }:
            self.commit(
                table.replace_partitions(self.read(table, fragmented), fragmented)
            )


def _parse_partition_value(folder: str) -> str:
    """Return a folder's partition value, or an empty string if the table is unpartitioned."""
    return folder.rpartition("/")[2].partition(f"{_PARTITION_COLUMN}=")[2]


def _create_writer(write: TableWrite) -> DataFrameWriter:
    table = write.table
    df = table.conformed(write.rows)
    partition_columns = [_PARTITION_COLUMN] if table.partition else []
    if table.partition:
        df = df.withColumn(_PARTITION_COLUMN, expr(table.partition))
    if table.sorted_by:
        df = df.sortWithinPartitions(*partition_columns, table.sorted_by)
    return df.write.format("parquet").partitionBy(partition_columns)
