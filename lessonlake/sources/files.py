"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a listing."""

    name: str
    path: str


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, target = _resolve(spark, path)
    return file_system.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    file_system, target = _resolve(spark, path)
    return file_system.getContentSummary(target).getLength()


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries sorted by name, skipping hidden ones (leading dot or underscore).

    Returns an empty list if the directory doesn't exist.
    """
    file_system, directory = _resolve(spark, path)
    if not file_system.exists(directory):
        return []
    paths = sorted(
        status.getPath().toString() for status in file_system.listStatus(directory)
    )
    entries = [
        FileEntry(entry_path.rpartition("/")[2], entry_path) for entry_path in paths
    ]
    return [entry for entry in entries if not entry.name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, target = _resolve(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, raising `FileExistsError` if it already exists.

    Writes to a temporary file and then renames it, so an interrupted write leaves no partial file at `path`.
    """
    file_system, target = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


class PathAllocator:
    """Allocates unique paths and deletes only the paths it owns."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        """Allocate a unique path under `parent` whose name starts with `prefix`."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._made.add(path)
        return path

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file owned by this allocator. The file must not already exist."""
        write_text(self._spark, path, text)
        self._made.add(path)

    def new_until_exit(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the Spark application exits."""
        path = self.new(parent, prefix)
        file_system, directory = _resolve(self._spark, path)
        file_system.mkdirs(directory)
        file_system.deleteOnExit(directory)
        return path

    def release(self, unused_paths: set[str]) -> None:
        """Delete the paths in `unused_paths` that this allocator owns."""
        for path in self._made & unused_paths:
            file_system, target = _resolve(self._spark, path)
            file_system.delete(target, True)
            self._made.discard(path)
