"""Readers and writers for raw input files: snapshots, facility files and the register.

Multiple offices are read together from partition folders named ``office_id=<number>``. Files
outside these folders default to office 0, which supports single-office deployments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    col,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    zeroifnull,
)

from stormstock.errors import InvalidInput
from stormstock.functions.csv_text import split_cells
from stormstock.operators.facility_files import (
    map_cells_to_columns,
    column_positions,
    missing_columns,
)
from stormstock.operators.snapshots import with_file_id, stable_file_id
from stormstock.scale.ordered import OrderedGroups, sum_before
from stormstock.scale.staging import checkpoint_with_size
from stormstock.schemas import FACILITY_COLUMNS
from stormstock.session import configure
from stormstock.sources import csv_files, csv_records, feeds, task_files
from stormstock.sources.filesystem import Folder

# Each raw file holds a single document, so the batch size is much larger than for Parquet files.
SNAPSHOTS_PER_BATCH = 20_000

_REGULAR_SNAPSHOT_GLOB = "alerts_*.json"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_REGISTER_COLUMNS = ["row_id", *FACILITY_COLUMNS]


def _extract_office_id(path: Column) -> Column:
    return zeroifnull(
        regexp_extract(path, r"/office_id=(-?[0-9]+)/", 1).try_cast("long")
    )


def _extract_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def _select_file_columns(files: DataFrame, path: Column, content: Column) -> DataFrame:
    """Select each file's ``office_id``, ``file_name`` and ``content``."""
    return files.select(
        _extract_office_id(path).alias("office_id"),
        _extract_file_name(path).alias("file_name"),
        content.cast("string").alias("content"),
    )


def _read_non_empty_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read matching files with a ``binaryFile`` scan, which skips empty files."""
    reader = configure(spark).read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        str(path)
    )
    return _select_file_columns(files, col("path"), col("content"))


def _list_empty_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    listing = task_files.list_files(spark, Folder(spark, path).uri, pattern)
    return _select_file_columns(listing.filter(col("size") == 0), col("path"), lit(""))


def _read_whole_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return one row per file with its office, name and ``content``, including empty files.

    Spark scans skip empty files, but an empty latest snapshot must fail the build rather than
    cause a fallback to an older one. Empty files are found by listing folders on the executors.
    """
    return _read_non_empty_files(spark, path, pattern).union(
        _list_empty_files(spark, path, pattern)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots from a single ``.json`` file or from all those under a folder."""
    return with_file_id(_read_whole_files(spark, path, "*.json"))


def read_snapshot_stream(
    spark: SparkSession,
    path: str,
    job_folder: str,
    handled: DataFrame,
    files_per_batch: int = SNAPSHOTS_PER_BATCH,
) -> DataFrame:
    """Read the ``alerts_*.json`` files currently under a folder as a stream of snapshots.

    Spark's file source would collect every file's status on the driver at each trigger and keep
    all file names there. Instead, the executors list the folders, new paths are appended to a feed
    in the job's folder, and each micro-batch's tasks read the files in place. Call this again to
    pick up files that arrive later. Files whose ``file_id`` is in ``handled`` are skipped.

    Files must be published atomically, e.g. by a rename. An empty file triggers a micro-batch but
    produces no row; use ``empty_snapshots`` to get those files.
    """
    uri = Folder(configure(spark), path).uri
    path_col = col("path")
    unprocessed_files = (
        task_files.list_files(spark, uri, _REGULAR_SNAPSHOT_GLOB)
        .withColumn(
            "file_id",
            stable_file_id(_extract_office_id(path_col), _extract_file_name(path_col)),
        )
        .join(handled.select("file_id").hint("merge"), "file_id", "left_anti")
    )
    path_stream = feeds.stream_new_paths(
        unprocessed_files, f"{job_folder}/feeds/raw_files", files_per_batch
    )
    non_empty_files = task_files.read_files(path_stream, uri).filter(
        length("content") > 0
    )
    return with_file_id(_select_file_columns(non_empty_files, path_col, col("content")))


def empty_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot row for each zero-byte ``alerts_*.json`` file under a folder."""
    return with_file_id(_list_empty_files(spark, path, _REGULAR_SNAPSHOT_GLOB))


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write each snapshot unchanged to its office's folder, skipping files that already exist."""
    name = col("file_name")
    for row in (
        snapshots.select(name).filter(name.rlike(r"[/\x00]|\A\.{0,2}\z")).take(1)
    ):
        raise InvalidInput(f"{row.file_name!r} can't be the name of a file.")
    _write_office_files(snapshots, name, path)


def write_facility_files(files: DataFrame, path: str) -> None:
    """Write each facility file unchanged to its office's subfolder of a new output folder."""
    _write_office_files(files, lit("facilities.csv"), path)


def _write_office_files(files: DataFrame, name: Column, path: str) -> None:
    folder = Folder(files.sparkSession, path)
    folder.create()
    relative_path = format_string("office_id=%d/%s", "office_id", name)
    task_files.write_files(
        files.select(relative_path.alias("name"), "content"), folder.uri
    )


def read_facility_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single ``.csv`` file or all those under a folder, allowing only one per office."""
    files = _read_whole_files(spark, path, "*.csv")
    for row in files.groupBy("office_id").count().filter(col("count") > 1).take(1):
        raise InvalidInput(f"Office {row.office_id} has {row['count']} facility files.")
    return files.select("office_id", "content")


def read_offices(spark: SparkSession, path: str) -> DataFrame:
    """Read the offices and their monitored areas from CSV with a header row."""
    return csv_files.read_csv(spark, str(path), "office_id bigint, area string")


def write_register(register: DataFrame, path: str) -> None:
    """Write register records, including ``row_id``, to a new folder as CSV files with headers."""
    csv_files.csv_writer(register).save(str(path))


def require_facility_columns(df: DataFrame) -> None:
    """Raise if any of the seven facility columns are missing, listing them in sorted order."""
    if missing := sorted(set(FACILITY_COLUMNS) - set(df.columns)):
        raise InvalidInput(f"missing_columns: {','.join(missing)}")


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the register's CSV files as strings, mapping columns by each file's own header.

    Extra columns are ignored. The source ``row_id`` is used if every file has that column;
    otherwise records are numbered by position.
    """
    records = csv_records.read_records(configure(spark), str(path))
    records = records.withColumn("cells", split_cells(col("record")))
    cells = col("cells")
    headers = checkpoint_with_size(
        records.filter("is_header").select(
            "file",
            column_positions(cells, _REGISTER_COLUMNS).alias("positions"),
            nullif(missing_columns(cells), lit("")).alias("missing"),
            array_contains(cells, "row_id").alias("has_ids"),
        )
    )
    missing, has_ids = headers.rows.agg(F.min("missing"), bool_and("has_ids")).first()
    if missing or has_ids is None:
        raise InvalidInput(
            f"missing_columns: {missing or ','.join(sorted(FACILITY_COLUMNS))}"
        )

    parsed = (
        records.filter(~col("is_header") & (col("record") != ""))
        .join(headers.for_join, "file")
        .select(
            lit(0).alias("register"), "line", *map_cells_to_columns(_REGISTER_COLUMNS)
        )
    )
    if not has_ids:
        ordered = OrderedGroups.of(parsed, ["register"], ["line"])
        parsed = ordered.with_aggregates(earlier=sum_before(lit(1))).rows
        parsed = parsed.withColumn("row_id", col("earlier") + 1)
    return parsed.select(col("row_id").cast("long"), *FACILITY_COLUMNS).fillna("")
