"""Executor-side file listing and I/O for cases that Spark's readers and writers don't support.

Paths must be fully qualified (see ``Folder.uri``) and on a file system that Arrow supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stormstock.scale.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

# The size of a folder is null.
_FILE_LISTING_SCHEMA = "path string, size long"
# A task flushes its buffered file contents once they reach this many bytes.
_MAX_BUFFER_BYTES = 4 * 1024 * 1024


def list_files(spark: SparkSession, uri: str, pattern: str) -> DataFrame:
    """List the ``path`` and ``size`` of matching files at or under ``uri``, including empty files.

    One task lists the root folder, and its subfolders are then distributed across tasks. As in a
    Spark scan, names that start with a dot or an underscore are skipped.
    """
    root = spark.range(1, numPartitions=1).select(
        lit(_resolve_filesystem(uri)[1]).alias("path"),
        lit(None).cast("long").alias("size"),
    )
    children = root.mapInArrow(
        partial(_expand_directories, uri, pattern, False), _FILE_LISTING_SCHEMA
    )
    repartitioned = children.repartition(spark.sparkContext.defaultParallelism, "path")
    return repartitioned.mapInArrow(
        partial(_expand_directories, uri, pattern, True), _FILE_LISTING_SCHEMA
    )


def read_files(files: DataFrame, uri: str) -> DataFrame:
    """Return the ``path`` and full ``content`` of files that ``list_files`` found under ``uri``.

    Also supports streaming DataFrames. Files deleted since the listing are skipped, but an error
    is raised if ``uri`` itself no longer exists.
    """
    repartitioned = files.select("path").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned.mapInArrow(
        partial(_read_file_batches, uri), "path string, content binary"
    )


def write_files(files: DataFrame, folder_uri: str) -> None:
    """Write each row's ``content`` to the file ``name`` under a folder, skipping existing files."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _resolve_filesystem(folder_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if not filesystem.get_file_info(f"{folder}/{name}").is_file:
                    with new_file(f"{folder_uri}/{name}") as file:
                        file.write(content.as_py())
            yield batch.select(["name"])

    contents = files.select("name", col("content").cast("binary"))
    contents.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, so that tasks can be retried safely."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapped if local and with range reads otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _read_file_batches(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    buffer, buffer_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with filesystem.open_input_file(path) as file:
                content = file.read()
        except FileNotFoundError:
            if filesystem.get_file_info(root).type == fs.FileType.NotFound:
                raise
            continue
        buffer.append({"path": path, "content": content})
        buffer_bytes += len(content)
        if buffer_bytes >= _MAX_BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _expand_directories(
    uri: str, pattern: str, to_the_bottom: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep file rows and replace folders with their entries, recursively if ``to_the_bottom``."""
    filesystem = _resolve_filesystem(uri)[0]

    def list_entries(path: str) -> Iterator[dict]:
        info = filesystem.get_file_info(path)
        for entry in (
            [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(path))
        ):
            if entry.base_name.startswith((".", "_")):
                continue
            if to_the_bottom and not entry.is_file:
                yield from list_entries(entry.path)
            elif not entry.is_file or fnmatchcase(entry.base_name, pattern):
                yield {
                    "path": entry.path,
                    "size": entry.size if entry.is_file else None,
                }

    for batch in batches:
        yield batch.drop_null()
        for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
            yield pa.RecordBatch.from_pylist(list(list_entries(folder)), batch.schema)
