"""Hadoop file system helpers for listings, marker files and small metadata files. They never process table data."""

import re
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files and folders matching a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of a path or pattern, qualified with its file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rstrip("/").rpartition("/")[2]


def path_of(file_uri: str) -> str:
    """Convert a file URI reported by Spark to the path format returned by ``glob_paths``."""
    return unquote(file_uri).replace(":///", ":/", 1)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_all(spark: SparkSession, sources: Mapping[str, str], folder: str) -> None:
    """Move files into ``folder`` without overwriting. ``sources`` maps each target name to its source path."""
    fs, parent = _resolve(spark, folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    if sources:
        fs.mkdirs(parent)
    for name, source in sources.items():
        target_path = path_class(parent, name)
        if fs.exists(target_path):
            raise FileExistsError(f"{folder}/{name}")
        if not fs.rename(path_class(source), target_path):
            raise OSError(f"Could not move {source} to {folder}/{name}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating its parent folder if needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating its parent folder if needed."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def set_modification_times(
    spark: SparkSession, folder: str, mtimes_ms: Mapping[str, int]
) -> None:
    """Set the modification times of a folder's files from a mapping of file name to epoch milliseconds."""
    fs, parent = _resolve(spark, folder)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for name, mtime_ms in mtimes_ms.items():
        fs.setTimes(path_class(parent, name), mtime_ms, -1)


def write_marker(
    spark: SparkSession, folder: str, marker: str = FINISHED_MARKER
) -> None:
    """Write an empty marker file to a folder. Overwriting the folder's data also deletes the marker."""
    write_text(spark, f"{folder}/{marker}")


def has_marker(spark: SparkSession, folder: str, marker: str = FINISHED_MARKER) -> bool:
    """Return whether the folder contains the marker file."""
    return exists(spark, f"{folder}/{marker}")


class ManagedFolder:
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"Could not create {self.path}")

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application ends."""
        self._system.deleteOnExit(self._location)
