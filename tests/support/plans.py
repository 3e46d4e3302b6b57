"""Helpers for inspecting physical plans."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each file scan in the plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@contextmanager
def scans_while_writing(folder: str) -> Iterator[list[str]]:
    """Capture the file scans of each Parquet write in the block that reads files under ``folder``."""
    original_write = DataFrameWriter.parquet
    scans = []

    def record_scans(writer: DataFrameWriter, path: str) -> None:
        if any(folder in file for file in writer._df.inputFiles()):
            scans.extend(
                re.findall(
                    "FileScan .*",
                    writer._df._jdf.queryExecution().sparkPlan().toString(),
                )
            )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_scans):
        yield scans


@contextmanager
def plans_written() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan):
        yield plans


@contextmanager
def rows_written() -> Iterator[list[tuple[str, int]]]:
    """Capture the output path and row count of each Parquet write in the block."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_row_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        files = Path(path.removeprefix("file:")).rglob("part-*.parquet")
        writes.append((path, sum(pq.read_metadata(file).num_rows for file in files)))

    with patch.object(DataFrameWriter, "parquet", record_row_count):
        yield writes
