"""Folder listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names and globs are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = str(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self._path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._to_path(self._path)).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._to_path(self._path)).getLength()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._to_path(self._path))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_path(self._path))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.getFileStatus(self._to_path(self._path)).isFile()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [_path_suffix(status, pattern) for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return (
            _path_suffix(matches[len(matches) - 1], pattern) if len(matches) else None
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raise ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"Another job has written {self._path}/{new_name}.")

    def remove(self, name: str) -> None:
        """Delete a child recursively. Only for paths the caller created and named in this run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(f"{self._path}/{name}")

    def _matches(self, pattern: str):
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self._path)
        return self._files.globStatus(self._to_path(f"{escaped_root}/{pattern}")) or []


def _path_suffix(status, pattern: str) -> str:
    """Return the trailing segments of a matched path, one for each segment of the pattern."""
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
