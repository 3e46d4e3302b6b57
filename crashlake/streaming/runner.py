"""Helpers for starting streaming queries and reading stored tables as streaming sources.

Every stream keeps its checkpoint in the lake and resumes from there. Spark replays an interrupted batch on
restart, so batch writes are idempotent: appends are identified by batch id,
and merges upsert by key.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashlake.datasets import STORAGE_COLUMNS, input_path
from crashlake.functions.columns import column, string_schema
from crashlake.lake import Lake
from crashlake.session import materialized
from crashlake.sources import folders
from crashlake.sources.tables import Table, read_parquet

DEFAULT_NUM_BATCHES = 3

_LOCAL_STATE_PARTITIONS = 8
_MAX_FILES_PER_BATCH = 10_000
_DATA_FILE_GLOB = "[^_.]*"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_settings_lock = threading.Lock()


class NonAppendOnlyInputError(RuntimeError):
    """Raised when a stream's input changed other than by adding files, so continuing would lose or duplicate rows."""


def extend_input_schema(
    spark: SparkSession, data_dir: str, table: str, base_schema: StructType
) -> StructType:
    """Return ``base_schema`` extended with any other columns currently in the input table, typed as strings."""
    path = input_path(data_dir, table)
    has_data_files = folders.is_file(spark, path) or folders.count(
        spark, f"{path}/{_DATA_FILE_GLOB}"
    )
    input_columns = (
        spark.read.parquet(path, mergeSchema=True).columns if has_data_files else []
    )
    return StructType(
        [
            *base_schema,
            *string_schema(
                name
                for name in input_columns
                if name not in (*base_schema.names, *STORAGE_COLUMNS)
            ),
        ]
    )


def stream_input(
    lake: Lake,
    stream_name: str,
    data_dir: str,
    table: str,
    schema: StructType,
    batches: int,
    ignores_repeats: bool = False,
) -> DataFrame:
    """Read an append-only input table as a stream, processing its backlog in roughly ``batches`` micro-batches.

    A directory is read in place, including files added later. Rewriting it would redeliver all its rows, which is
    an error unless ``ignores_repeats`` is set. Spark never splits a single file across batches, so on each start
    the new rows of a single-file table are staged in the lake as several files.
    """
    spark = lake.spark
    source_path = input_path(data_dir, table)
    staging_table = Table(spark, lake.folder("inbox", stream_name, table))
    marker_dir = lake.folder("state", "followed", stream_name, table)
    if staging_table.exists() or (
        folders.is_file(spark, source_path) and not folders.exists(spark, marker_dir)
    ):
        _append_new_rows(
            read_parquet(spark, source_path), schema, staging_table, batches
        )
        source_path = staging_table.path
    else:
        _check_append_only(spark, source_path, marker_dir, ignores_repeats)
    num_files = folders.count(spark, f"{source_path}/{_DATA_FILE_GLOB}")
    files_per_batch = min(max(1, math.ceil(num_files / batches)), _MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def start_stream(
    df: DataFrame,
    lake: Lake,
    stream_name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream. It runs every ``trigger_interval`` (e.g. "1 minute"), or until caught up if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    defaults = {
        # Reports can arrive months late and none may be dropped, so state never expires and is kept on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    # The first run permanently fixes the number of state partitions. On a cluster, use Spark's setting regardless of
    # how many executors are up. In local mode, opening that many state stores in every batch only adds overhead.
    if lake.spark.sparkContext.master.partition("[")[0] == "local":
        defaults["spark.sql.shuffle.partitions"] = str(_LOCAL_STATE_PARTITIONS)
    with _use_default_settings(lake.spark, defaults):
        return writer.option(
            "checkpointLocation", lake.folder("checkpoints", stream_name)
        ).start()


def batch_name(batch_id: int) -> str:
    """Return the name under which a batch is appended, which makes replays idempotent."""
    return f"stream-{batch_id}"


def update_running_totals(
    lake: Lake,
    stream_name: str,
    batch_id: int,
    amounts: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Update and return the running totals of all non-key columns of ``amounts``, grouped by ``key_columns``.

    Writes alternate between two state tables. Each batch adds its amounts to the previous batch's totals in the
    other table, so replays are idempotent.
    """
    if batch_id:
        amounts = amounts.unionByName(
            lake.state(f"{stream_name}_totals_{(batch_id - 1) % 2}").read()
        )
    sums = (
        F.sum(name).alias(name) for name in amounts.columns if name not in key_columns
    )
    return lake.state(f"{stream_name}_totals_{batch_id % 2}").replace(
        amounts.groupBy(*key_columns).agg(*sums)
    )


def _check_append_only(
    spark: SparkSession, source_path: str, marker_dir: str, ignores_repeats: bool
) -> None:
    """Detect rewrites by recording one source file's name in ``marker_dir``. Any rewrite removes that source file."""
    if folders.is_file(spark, source_path) or not Table(spark, source_path).is_plain():
        raise NonAppendOnlyInputError(
            f"{source_path} is not a folder of plain Parquet files at present; fold it first"
        )
    tracked_file = next(folders.names(spark, f"{marker_dir}/*"), None)
    if tracked_file is None:
        for name in islice(folders.names(spark, f"{source_path}/{_DATA_FILE_GLOB}"), 1):
            folders.touch(spark, f"{marker_dir}/{name}")
    elif not (
        ignores_repeats or folders.exists(spark, f"{source_path}/{tracked_file}")
    ):
        raise NonAppendOnlyInputError(
            f"{source_path} was rewritten since this stream read it; start over in a new lake"
        )


def _append_new_rows(
    source_df: DataFrame, schema: StructType, staging_table: Table, num_files: int
) -> None:
    def align_to_schema(df: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in schema
            if field.name not in df.columns
        }
        return df.withColumns(missing_columns).select(*map(column, schema.names))

    if not staging_table.exists():
        staging_table.append(
            _split_into_partitions(align_to_schema(source_df), num_files), "first"
        )
        return
    staged_df = staging_table.read()
    with materialized(
        align_to_schema(source_df).exceptAll(align_to_schema(staged_df))
    ) as new_rows:
        if not new_rows.isEmpty():
            staging_table.append(
                _split_into_partitions(new_rows, num_files),
                f"after-{staged_df.count()}",
            )


def _split_into_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition the rows into contiguous ranges."""
    return (
        df.withColumn("_row", monotonically_increasing_id())
        .repartitionByRange(num_partitions, "_row")
        .drop("_row")
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A stream copies the settings when it starts."""
    with _settings_lock:
        unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
        for name in unset_keys:
            spark.conf.set(name, defaults[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
