"""Standalone read and write steps. Each write step reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crashlake.datasets import (
    CRASH,
    PEOPLE,
    VEHICLE,
    Dataset,
    read_feed,
    read_raw,
    read_updates,
)
from crashlake.lake import Lake
from crashlake.operators.columns import select_columns, union_all
from crashlake.operators.profile import profile_columns
from crashlake.operators.versions import UPDATE_METADATA_COLUMNS
from crashlake.plans.clean import read_and_clean
from crashlake.plans.etl import generate_run_name
from crashlake.plans.extract import (
    STANDARD_PERIOD,
    download_folder,
    read_downloaded_records,
)
from crashlake.plans.publish import BY_CRASH_ID, default_store
from crashlake.sources.portal import RecordedPortal, Request, download
from crashlake.sources.relational import RelationalStore


def source_paged_json(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Fetch one year of crashes from the recorded portal, with each record's page number and position."""
    request = Request(CRASH.name, CRASH.columns, STANDARD_PERIOD, limit)
    records_df = download(RecordedPortal(read_feed(spark, data_dir)), [request]).records
    return records_df.select(
        "page_no", "record_no", *(f"record.{name}" for name in CRASH.columns)
    )


def scan_json_array(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Download all people records to JSON array files and read back the known columns."""
    return select_columns(
        _download_dataset(spark, data_dir, output, PEOPLE), PEOPLE.columns
    )


def scan_sparse_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read downloaded vehicles, whose JSON keys vary between records, and profile the resulting columns."""
    return profile_columns(_download_dataset(spark, data_dir, output, VEHICLE))


def sink_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the Parquet staging table with the raw crashes."""
    return (
        Lake.at(spark, output).staging(CRASH).replace(read_raw(spark, data_dir, CRASH))
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw people table from Parquet."""
    return read_raw(spark, data_dir, PEOPLE)


def sink_raw_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Append the raw crashes and then their updates to the raw zone, which retains every load.

    Pass the ``run_name`` of an interrupted run to resume it. New runs are named after the current time.
    """
    raw_table = Lake.at(spark, output).raw(CRASH)
    run_name = run_name or generate_run_name()
    raw_table.append(read_raw(spark, data_dir, CRASH), f"{run_name}-records")
    raw_table.append(
        read_updates(spark, data_dir, CRASH).drop(*UPDATE_METADATA_COLUMNS),
        f"{run_name}-updates",
    )
    return raw_table.read()


def scan_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read batches of raw people records with differing schemas, without writing anything.

    Use the lake's raw zone if it exists; otherwise union the people and their updates from ``data_dir``.
    """
    if output and (raw_table := Lake.at(spark, output).raw(PEOPLE)).exists():
        return raw_table.read()
    people_df = read_raw(spark, data_dir, PEOPLE)
    updates_df = read_updates(spark, data_dir, PEOPLE)
    return people_df.unionByName(updates_df, allowMissingColumns=True)


def sink_table_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the relational table ``crash`` with the clean crashes."""
    store = default_store(spark, output)
    store.replace(CRASH.name, read_and_clean(spark, data_dir, CRASH))
    return store.read(CRASH.name, BY_CRASH_ID)


def scan_sql_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the clean crashes and sum injuries per hour in a query pushed down to the relational store."""
    store = default_store(spark, output)
    store.replace(CRASH.name, read_and_clean(spark, data_dir, CRASH))
    table = store.sql_name(CRASH.name)
    hour = store.sql_column("crash_hour")
    injuries = store.sql_column("injuries_total")
    return store.query(
        f"SELECT {hour}, CAST(SUM({injuries}) AS BIGINT) AS {injuries} FROM {table} GROUP BY {hour}"
    )


def table_copy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a working copy of the relational table of clean vehicles."""
    store = _create_store_with_vehicles(spark, data_dir, output)
    store.drop("vehicle_copy")
    store.copy(VEHICLE.name, "vehicle_copy", BY_CRASH_ID)
    return store.read("vehicle_copy", BY_CRASH_ID)


def table_create_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the relational table of clean vehicles if it does not exist."""
    return _create_store_with_vehicles(spark, data_dir, output).read(
        VEHICLE.name, BY_CRASH_ID
    )


def table_drop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count clean vehicles per make using a staging table, then drop that table and its files."""
    store = default_store(spark, output)
    with store.staging(
        "vehicle_staging",
        read_and_clean(spark, data_dir, VEHICLE).select(CRASH.record_id, "make"),
    ):
        staged_df = store.read("vehicle_staging", BY_CRASH_ID)
        store.replace(
            "vehicles_by_make",
            staged_df.groupBy("make").agg(count("*").alias("vehicle_count")),
        )
    return store.read("vehicles_by_make")


def _download_dataset(
    spark: SparkSession, data_dir: str, output: str | None, dataset: Dataset
) -> DataFrame:
    lake = Lake.at(spark, output)
    result = download(
        RecordedPortal(read_feed(spark, data_dir)), [Request(dataset.name)]
    )
    download_folder(lake).write_records(result)
    return union_all(read_downloaded_records(result, lake, dataset))


def _create_store_with_vehicles(
    spark: SparkSession, data_dir: str, output: str | None
) -> RelationalStore:
    store = default_store(spark, output)
    store.create_if_absent(VEHICLE.name, read_and_clean(spark, data_dir, VEHICLE))
    return store
