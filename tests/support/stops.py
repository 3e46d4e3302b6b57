"""Fault injection helpers that fail a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class SimulatedProcessFailure(RuntimeError):
    """Raised to simulate a process crash."""


@contextmanager
def stop_after_write(folder: str, occurrence: int = 1) -> Iterator[None]:
    """Fail right after the nth Parquet write at or under ``folder`` completes, where n is ``occurrence``."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if folder in path and next(write_counter) == occurrence:
            raise SimulatedProcessFailure(f"Stopped after writing {path}")

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield


@contextmanager
def stop_during_write(table: str) -> Iterator[None]:
    """Fail a task in every Parquet write to the exact path ``table``, after Spark has started overwriting it."""
    original_write = DataFrameWriter.parquet

    def inject_task_failure(writer: DataFrameWriter, path: str) -> None:
        if path == table:
            writer = writer._df.filter(
                "assert_true(rand() > 1, 'Stopped') IS NULL"
            ).write.mode("overwrite")
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", inject_task_failure):
        yield
