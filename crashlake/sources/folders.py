"""Folder operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def make(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within one file system. The parent folder of ``target`` must exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}")


def names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base names of the paths matching a glob pattern, sorted by name."""
    return (status.getPath().getName() for status in _glob_status(spark, pattern))


def list_names_by_size(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matching a glob pattern, sorted by ascending file size."""
    return [
        name
        for _, name in sorted(
            (status.getLen(), status.getPath().getName())
            for status in _glob_status(spark, pattern)
        )
    ]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    return len(_glob_status(spark, pattern))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def list_completed_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match a glob pattern and contain a ``_SUCCESS`` marker, sorted by path."""
    return sorted(
        marker.getPath().getParent().toString()
        for marker in _glob_status(spark, f"{pattern}/_SUCCESS")
    )


class ManagedFolder:
    """A newly created, uniquely named folder. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = (
            f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        )
        self._file_system, self._location = _resolve(spark, self.path)
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise OSError(f"Could not create a new folder at {self.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
