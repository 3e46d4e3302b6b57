"""Streaming job that applies the portal's corrections to the clean and wide tables as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from crashlake.corrections.wide_table import apply_corrections, compact_corrected_tables
from crashlake.datasets import DATASETS, Dataset, DatasetFrames
from crashlake.lake import Lake
from crashlake.operators.columns import select_columns
from crashlake.plans.merge import WIDE_COLUMNS, ensure_lake_tables
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.session import materialize, scratch_scope
from crashlake.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    start_stream,
    stream_input,
    extend_input_schema,
)

_STREAM = "corrections"


def start_corrections_stream(
    updates: DatasetFrames,
    lake: Lake,
    rules: Rules = STANDARD_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of the three update streams to the clean and wide tables.

    The streams run as one query because they all write to the wide table. The lake tracks the applied version of
    each record, so replayed batches and stale versions have no effect.
    """
    struct_dfs = (
        updates[dataset].select(struct("*").alias(dataset.name)) for dataset in DATASETS
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            df = materialize(batch_df)
            batch_updates = {
                dataset: df.dropna(subset=dataset.name).select(f"{dataset.name}.*")
                for dataset in DATASETS
            }
            apply_corrections(batch_updates, lake, rules)

    return start_stream(combined_df, lake, _STREAM, write_batch, trigger_interval)


def stream_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    rules: Rules = STANDARD_RULES,
    compact: bool = True,
) -> DataFrame:
    """Apply the three update tables as streams, resuming from the last checkpoint, and return the wide table.

    Missing lake tables are first built from the raw tables. If ``compact`` is true, the corrected tables are
    compacted to plain Parquet at the end.
    """
    lake = ensure_lake_tables(spark, data_dir, output)

    def read_update_stream(dataset: Dataset) -> DataFrame:
        schema = extend_input_schema(
            spark, data_dir, dataset.updates_table, dataset.update_schema
        )
        return stream_input(
            lake,
            _STREAM,
            data_dir,
            dataset.updates_table,
            schema,
            batches,
            ignores_repeats=True,
        )

    start_corrections_stream(
        {dataset: read_update_stream(dataset) for dataset in DATASETS}, lake, rules
    ).awaitTermination()
    if compact:
        compact_corrected_tables(lake)
    return select_columns(lake.wide.read(), WIDE_COLUMNS)
