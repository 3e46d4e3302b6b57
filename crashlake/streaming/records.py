"""Stateful record-level streams: join crashes to vehicles and track the latest version of each record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from crashlake.datasets import CRASH, CRASH_ID, PEOPLE, VEHICLE, Dataset, read_raw
from crashlake.functions.columns import string_schema
from crashlake.functions.parsing import parse_timestamp
from crashlake.lake import Lake
from crashlake.operators.skew import SALT_COLUMN, estimate_hot_keys, salt_count
from crashlake.operators.versions import VERSION_COLUMNS
from crashlake.session import materialized, create_small_dataframe
from crashlake.sources.tables import Table
from crashlake.streaming.copies import deduplicate_stream
from crashlake.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    batch_name,
    start_stream,
    stream_input,
    extend_input_schema,
)

MATCHES = "crash_vehicle_matches"

_MATCH_DETAILS = {
    CRASH: ("lighting_condition",),
    VEHICLE: ("crash_unit_id", "unit_type"),
}


def match_crashes_and_vehicles(
    crashes: DataFrame,
    vehicles: DataFrame,
    lake: Lake,
    hot_keys: Mapping[str, int] | None = None,
    trigger_interval: str | None = None,
    min_salt_buckets: int = 8,
) -> StreamingQuery:
    """Join crashes to vehicles on crash id, within one hour of event time, and append the matches to a report.

    Either side may arrive first, with any delay. Both are deduplicated before the join, so matches are unique.
    Any id may become a hot key later, so every id is salted across ``min_salt_buckets``, at the cost of replicating
    its few crash columns once per bucket. ``hot_keys`` gives the bucket counts of ids known to need more. Both
    settings are persisted on the first run and cannot change, because they determine how the state is partitioned.
    """
    requested_salt_counts = {**(hot_keys or {}), None: min_salt_buckets}
    salt_counts_df = lake.state("crash_slices").create_if_absent(
        lambda: create_small_dataframe(
            lake.spark, requested_salt_counts.items(), f"{CRASH_ID} string, slices int"
        )
    )
    salt_counts = dict(salt_counts_df.collect())
    num_salt_buckets = greatest(
        salt_count(CRASH_ID, salt_counts), lit(salt_counts[None])
    )

    def prepare_join_input(
        df: DataFrame, time_column: str, *detail_columns: str
    ) -> DataFrame:
        parsed_df = df.select(
            CRASH_ID, parse_timestamp("crash_date").alias(time_column), *detail_columns
        )
        return deduplicate_stream(
            parsed_df.dropna(subset=[CRASH_ID, time_column]), parsed_df.columns
        )

    crash_reports = prepare_join_input(crashes, "crash_time", *_MATCH_DETAILS[CRASH])
    vehicle_reports = prepare_join_input(
        vehicles, "vehicle_time", *_MATCH_DETAILS[VEHICLE]
    )
    matches = (
        crash_reports.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), num_salt_buckets - 1))
        )
        .join(
            vehicle_reports.withColumn(
                SALT_COLUMN, pmod(F.hash("*"), num_salt_buckets)
            ),
            [CRASH_ID, SALT_COLUMN],
        )
        .filter("abs(crash_time - vehicle_time) <= INTERVAL 1 HOUR")
        .select(
            CRASH_ID,
            "crash_unit_id",
            "crash_time",
            "vehicle_time",
            "lighting_condition",
            "unit_type",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch is not appended again, but it must still be computed for Spark to commit its state.
        with materialized(batch_df) as new_matches:
            lake.report(MATCHES).append(new_matches, batch_name(batch_id))

    return start_stream(matches, lake, MATCHES, write_batch, trigger_interval)


def get_latest_versions_table(lake: Lake, dataset: Dataset) -> Table:
    """Return the table maintained by ``track_latest_versions``."""
    return lake.report(f"latest_{dataset.table}", dataset.record_id)


def track_latest_versions(
    updates: DataFrame,
    dataset: Dataset,
    lake: Lake,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the full latest version of each record, with its ``update_count``, into a stored table.

    The latest version is resolved in streaming state, so a batch neither reads the table nor rewrites other records.
    """
    latest_df = updates.groupBy(dataset.record_id).agg(
        max_by(struct("*"), struct(*VERSION_COLUMNS)).alias("newest"),
        count("*").alias("update_count"),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        get_latest_versions_table(lake, dataset).merge(
            batch_df.select("newest.*", "update_count")
        )

    return start_stream(
        latest_df,
        lake,
        f"latest_{dataset.table}",
        write_batch,
        trigger_interval,
        output_mode="update",
    )


def stream_crash_vehicle_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Run a stream-stream join of the raw crashes and vehicles, and return the stored matches."""
    lake = Lake.at(spark, output)

    def read_stream(dataset: Dataset) -> DataFrame:
        schema = string_schema([CRASH_ID, "crash_date", *_MATCH_DETAILS[dataset]])
        return stream_input(
            lake,
            MATCHES,
            data_dir,
            dataset.table,
            schema,
            batches,
            ignores_repeats=True,
        )

    hot_keys = estimate_hot_keys(read_raw(spark, data_dir, VEHICLE), CRASH_ID)
    match_crashes_and_vehicles(
        read_stream(CRASH), read_stream(VEHICLE), lake, hot_keys
    ).awaitTermination()
    return lake.report(MATCHES).read()


def stream_latest_people(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    fold: bool = True,
) -> DataFrame:
    """Stream the person updates, and return each updated person's latest foreign keys and injury classification.

    If ``fold`` is set, the table is compacted to plain Parquet at the end.
    """
    lake = Lake.at(spark, output)
    schema = extend_input_schema(
        spark, data_dir, PEOPLE.updates_table, PEOPLE.update_schema
    )
    updates = stream_input(
        lake, "latest_people", data_dir, PEOPLE.updates_table, schema, batches
    )
    track_latest_versions(updates, PEOPLE, lake).awaitTermination()
    table = get_latest_versions_table(lake, PEOPLE)
    latest_df = table.fold() if fold else table.read()
    return latest_df.select(
        "person_id",
        "update_id",
        "updated_at",
        CRASH_ID,
        "vehicle_id",
        "injury_classification",
        "update_count",
    )
