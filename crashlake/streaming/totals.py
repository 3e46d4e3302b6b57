"""Streaming aggregations: hourly crash and injury totals, and the dashboard's chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from crashlake.dashboard.charts import ALL_CHARTS
from crashlake.dashboard.refresh import (
    CELL_KEY,
    aggregate_chart_cells,
    get_required_columns,
    with_zero_cells,
)
from crashlake.dashboard.wide_source import count_vehicle_crash_pairs, count_people
from crashlake.datasets import CRASH, CRASH_ID, PEOPLE, VEHICLE
from crashlake.functions.columns import string_schema
from crashlake.functions.parsing import as_integer, parse_timestamp
from crashlake.functions.times import start_of_hour
from crashlake.lake import Lake
from crashlake.plans.rules import STANDARD_RULES, Rules
from crashlake.sources.tables import Table
from crashlake.streaming.copies import deduplicate_stream
from crashlake.streaming.ingest import (
    read_current_clean_table,
    lookup_pairs,
    write_bucketed_pairs,
)
from crashlake.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    update_running_totals,
    start_stream,
    stream_input,
)

HOUR_KEY = ("hour_start", "lighting_condition")


def hourly_injuries(lake: Lake) -> Table:
    """Return the table maintained by ``track_hourly_injuries``."""
    return lake.report("hourly_injuries")


def track_hourly_injuries(
    crashes: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count distinct crashes and their injuries by event-time hour and lighting, however late they arrive.

    Streaming state holds the distinct injury counts reported for each crash in a group, each with its batch
    timestamp. This lets a batch compute its own delta and add only that to the stored totals.
    Earlier reports are never reread, and keying the state by crash id avoids skew from high-volume hours.
    """
    reports = crashes.select(
        start_of_hour(parse_timestamp("crash_date")).alias("hour_start"),
        "lighting_condition",
        CRASH_ID,
        as_integer("injuries_total").alias("injuries"),
    )
    deduplicated_df = deduplicate_stream(
        reports.dropna(subset="hour_start"), reports.columns
    )
    injury_history = collect_list(struct("batch_time", "injuries")).alias("stated")
    per_crash_df = (
        deduplicated_df.withColumn("batch_time", current_timestamp())
        .groupBy(*HOUR_KEY, CRASH_ID)
        .agg(injury_history)
    )

    def get_max_injuries(history: Column) -> Column:
        return coalesce(array_max(history["injuries"]), lit(0))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_reports = F.filter(
            "stated",
            lambda report: report["batch_time"] < array_max("stated.batch_time"),
        )
        deltas = batch_df.select(
            *HOUR_KEY,
            (size(previous_reports) == 0).cast("bigint").alias("crash_count"),
            (
                get_max_injuries(col("stated")) - get_max_injuries(previous_reports)
            ).alias("injuries_total"),
        )
        hourly_injuries(lake).replace(
            update_running_totals(lake, "hourly_injuries", batch_id, deltas, HOUR_KEY)
        )

    return start_stream(
        per_crash_df,
        lake,
        "hourly_injuries",
        write_batch,
        trigger_interval,
        output_mode="update",
    )


def track_dashboard(
    people: DataFrame,
    pair_counts: DataFrame,
    lake: Lake,
    rules: Rules = STANDARD_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the ``dashboard`` report after each batch of people, using stored ``count_vehicle_crash_pairs`` output."""
    chart_columns = get_required_columns(ALL_CHARTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_df = rules[PEOPLE].clean(batch_df)
        cells = aggregate_chart_cells(
            count_people(clean_df, lookup_pairs(clean_df, pair_counts), chart_columns)
        )
        lake.report("dashboard").replace(
            with_zero_cells(
                update_running_totals(lake, "dashboard", batch_id, cells, CELL_KEY)
            )
        )

    return start_stream(people, lake, "dashboard", write_batch, trigger_interval)


def stream_hourly_injuries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count crashes and injuries per hour and lighting from a stream of the raw crashes, and return the table."""
    lake = Lake.at(spark, output)
    schema = string_schema(
        [CRASH_ID, "crash_date", "lighting_condition", "injuries_total"]
    )
    crashes = stream_input(
        lake,
        "hourly_injuries",
        data_dir,
        CRASH.table,
        schema,
        batches,
        ignores_repeats=True,
    )
    track_hourly_injuries(crashes, lake).awaitTermination()
    return hourly_injuries(lake).read()


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update all thirteen charts from a stream of the raw people, and return the final chart data."""
    lake = Lake.at(spark, output)
    crashes, vehicles = (
        read_current_clean_table(lake, data_dir, dataset)
        for dataset in (CRASH, VEHICLE)
    )
    chart_columns = get_required_columns(ALL_CHARTS)
    pair_counts = write_bucketed_pairs(
        count_vehicle_crash_pairs(crashes, vehicles, chart_columns), lake, "chart_pairs"
    )
    schema = string_schema(
        name
        for name in PEOPLE.columns
        if name in (*chart_columns, *STANDARD_RULES[PEOPLE].columns)
    )
    people = stream_input(lake, "dashboard", data_dir, PEOPLE.table, schema, batches)
    track_dashboard(people, pair_counts, lake).awaitTermination()
    return lake.report("dashboard").read()
