"""Upsert corrected and new records into a stored raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crashlake.datasets import CRASH, read_raw, read_updates
from crashlake.lake import Lake
from crashlake.operators.versions import split_by_time, get_unapplied_versions
from crashlake.sources.tables import Table


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to the rows of an initial load, so that any update supersedes them."""
    return df.withColumns(
        {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def upsert(table: Table, updates: DataFrame) -> None:
    """Replace all stored rows of each record with its latest update, unless they are already at least as recent.

    Batches can therefore be replayed or arrive out of order. Only changed records are written.
    """
    (record_id,) = table.key
    table.merge(
        get_unapplied_versions(updates.drop("landed_at"), table.read(), record_id)
    )


def upsert_crashes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 2,
    fold: bool = True,
) -> DataFrame:
    """Load the raw crashes, upsert their updates in batches ordered by ``landed_at``, and return the table.

    Upserted rows carry their ``update_id``. ``fold`` compacts the table to plain Parquet at the end.
    """
    table = Lake.at(spark, output).report("current_crashes", CRASH.record_id)
    table.create_if_absent(lambda: with_null_version(read_raw(spark, data_dir, CRASH)))
    for batch in split_by_time(
        read_updates(spark, data_dir, CRASH), "landed_at", batches
    ).values():
        upsert(table, batch)
    return (table.fold() if fold else table.read()).drop("updated_at")
