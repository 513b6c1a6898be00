"""Parquet file stream sources, and replay of stored tables as streams."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, substring_index, unix_micros, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from stormstock.scale.staging import StagedTable
from stormstock.session import configure
from stormstock.sources.filesystem import Folder
from stormstock.sources.tables import TABLE_SCHEMAS, Tables

FILES_PER_BATCH = 1000
# Number of path manifests (one per micro-batch) that each task writes.
_LISTS_PER_TASK = 10


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader with effectively no file age limit (Spark's default is one week)."""
    reader = configure(spark).readStream
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def read_feed(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files in a folder using the table's declared schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(str(folder))
    )


def replay(
    tables: Tables, table_name: str, job_folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    A file stream only detects new files, but a table may be a single file or be rewritten as it
    grows. Rows not yet replayed are therefore copied to a new ``delivery_*`` folder in the job's
    own feed. That folder's name records the table version that the feed is now up to date with.
    """
    path = f"{job_folder}/feeds/{table_name}"
    feed = Folder(tables.spark, path)
    delivery_glob = f"{path}/delivery_*"
    latest = feed.last_match("delivery_*")
    sequence, last_modified, last_version = map(
        int, (latest or "delivery_0_-1_0").split("_")[1:]
    )
    modified, version, old_files_version = _get_table_fingerprints(
        tables.spark, tables.path(table_name), last_modified
    )
    if not latest or version != last_version:
        df = tables[table_name]
        if old_files_version == last_version:
            new_rows = df.filter(
                unix_micros("_metadata.file_modification_time") > last_modified
            )
        else:
            new_rows = df.exceptAll(
                tables.spark.read.schema(df.schema).parquet(delivery_glob)
            )
        temp_name = f"draft-{uuid.uuid4().hex}"
        _split_into_files(new_rows, num_batches, f"{path}/{temp_name}")
        latest = f"delivery_{sequence + 1:09d}_{modified}_{version}"
        feed.rename(temp_name, latest)
    files_per_batch = math.ceil(feed.count(f"{latest}/part-*") / num_batches)
    return read_feed(
        tables.spark,
        table_name,
        delivery_glob,
        min(FILES_PER_BATCH, max(1, files_per_batch)),
    )


def stream_new_paths(
    listing: DataFrame, folder: str, paths_per_batch: int
) -> DataFrame:
    """Append each unseen ``path`` in a file listing to a feed and return the feed as a stream.

    Each micro-batch is one Parquet manifest of paths, so the driver only sees manifest names.
    Paths are batched in file name order. Each ``delivery_*`` folder is published atomically.
    """
    spark = listing.sparkSession
    paths = listing.select("path")
    feed = Folder(spark, folder)
    delivery_glob = f"{folder}/delivery_*"
    if num_deliveries := feed.count("delivery_*"):
        existing_paths = spark.read.schema(paths.schema).parquet(delivery_glob)
        # Force a sort-merge join: paths compress so well that Spark would broadcast millions.
        paths = paths.join(existing_paths.hint("merge"), "path", "left_anti")
    new_paths = StagedTable.of(paths, "paths")
    if num_tasks := math.ceil(
        new_paths.rows.count() / (paths_per_batch * _LISTS_PER_TASK)
    ):
        sort_keys = [substring_index("path", "/", -1), "path"]
        temp_name = f"draft-{uuid.uuid4().hex}"
        sorted_paths = new_paths.rows.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_paths.write.option("maxRecordsPerFile", paths_per_batch).parquet(
            f"{folder}/{temp_name}"
        )
        feed.rename(temp_name, f"delivery_{num_deliveries + 1:09d}")
    new_paths.discard()
    return file_stream_reader(spark, 1).schema(paths.schema).parquet(delivery_glob)


def _get_table_fingerprints(
    spark: SparkSession, path: str, cutoff: int
) -> tuple[int, int, int]:
    """Return the last modification time, a hash of all files and a hash of those up to a cutoff."""
    modified = unix_micros("modificationTime")
    file_hash = xxhash64("path", "length", modified)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .agg(
            F.max(modified),
            bit_xor(file_hash),
            bit_xor(when(modified <= cutoff, file_hash)),
        )
        .toDF("modified", "version", "older_version")
        .fillna(0)
        .first()
    )


def _split_into_files(df: DataFrame, num_files: int, folder: str) -> None:
    """Write roughly ``num_files`` files to a new folder, each with one row group per core."""
    rows_per_file = max(1, math.ceil(df.count() / num_files))
    rows_per_group = math.ceil(
        rows_per_file / df.sparkSession.sparkContext.defaultParallelism
    )
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.option(
        "parquet.block.row.count.limit", min(rows_per_group, 2**31 - 1)
    ).parquet(folder)
