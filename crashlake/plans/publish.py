"""Publish tables to a relational store for SQL users and tools."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crashlake.dashboard.charts import REPORT_COLUMNS
from crashlake.datasets import (
    CRASH,
    DATASETS,
    PEOPLE,
    STORAGE_COLUMNS,
    VEHICLE,
    Dataset,
    input_path,
    read_all_raw,
)
from crashlake.lake import Lake
from crashlake.plans.clean import read_raw_for_missing_tables, write_clean_tables
from crashlake.plans.merge import build_wide_rows_from_raw
from crashlake.sources.relational import (
    RelationalStore,
    JdbcPartitioning,
    get_configured_store,
)
from crashlake.sources.tables import read_parquet

# Crash ids are hexadecimal, so splitting on the first digit gives evenly sized partitions.
BY_CRASH_ID = JdbcPartitioning(CRASH.record_id, tuple("123456789abcdef"))
BY_HOUR = JdbcPartitioning("crash_hour", range(0, 24, 2))

STANDARD_NAMES = {dataset: dataset.name for dataset in DATASETS}


def default_store(spark: SparkSession, output: str | None) -> RelationalStore:
    """Return the session's JDBC store, falling back to catalog tables in the lake's ``warehouse`` folder."""
    return get_configured_store(spark, Lake.at(spark, output).folder("warehouse"))


def copy_raw(
    spark: SparkSession, raw_path: str, store: RelationalStore, table: str
) -> DataFrame:
    """Overwrite a relational table with the raw crashes, excluding storage columns, and read it back."""
    store.replace(table, read_parquet(spark, raw_path).drop(*STORAGE_COLUMNS))
    return store.read(table, BY_CRASH_ID)


def publish_clean(
    lake: Lake,
    store: RelationalStore,
    table_names: Mapping[Dataset, str] = STANDARD_NAMES,
) -> None:
    """Overwrite each dataset's relational table with its current clean table, including unknown columns."""
    clean = lake.read_clean(tuple(table_names))
    for dataset, table_name in table_names.items():
        store.replace(table_name, clean[dataset])


def publish_lake(lake: Lake, store: RelationalStore) -> None:
    """Overwrite the relational tables ``crash``, ``vehicle``, ``people`` and ``wide`` with the lake's tables."""
    publish_clean(lake, store)
    store.replace("wide", lake.wide.read())


def query_report_columns(store: RelationalStore, table: str) -> DataFrame:
    """Query the columns that the dashboard needs from a published wide table."""
    columns = ", ".join(map(store.sql_column, REPORT_COLUMNS))
    return store.query(f"SELECT {columns} FROM {store.sql_name(table)}", BY_HOUR)


def copy_raw_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "raw_crash",
) -> DataFrame:
    """Copy the raw crash records into a relational table and return that table's rows."""
    return copy_raw(
        spark, input_path(data_dir, CRASH.table), default_store(spark, output), table
    )


def publish_report_table(
    spark: SparkSession, data_dir: str, output: str | None = None, table: str = "wide"
) -> DataFrame:
    """Publish the wide table to the relational store and read back the dashboard's columns.

    Uses the lake's wide table if it exists; otherwise builds the rows from the raw tables.
    """
    lake = Lake.at(spark, output)
    store = default_store(spark, lake.root)
    store.replace(
        table,
        (
            lake.wide.read()
            if lake.wide.exists()
            else build_wide_rows_from_raw(read_all_raw(spark, data_dir))
        ),
    )
    return query_report_columns(store, table)


def publish_clean_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crash_table: str = CRASH.name,
    vehicle_table: str = VEHICLE.name,
    people_table: str = PEOPLE.name,
) -> DataFrame:
    """Publish the lake's three clean tables to the relational store, read them back, and return their union.

    Missing clean tables are built from the raw tables first.
    """
    lake = Lake.at(spark, output)
    write_clean_tables(read_raw_for_missing_tables(lake, data_dir), lake)
    store = default_store(spark, lake.root)
    table_names = {CRASH: crash_table, VEHICLE: vehicle_table, PEOPLE: people_table}
    publish_clean(lake, store, table_names)
    published_dfs = (
        store.read(table_names[dataset], BY_CRASH_ID).select(
            lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in table_names
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), published_dfs
    )
