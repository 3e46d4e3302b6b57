"""Additional aggregations of the wide table that give context to the dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lit,
)

from crashlake.dashboard.charts import (
    FILTER_COLUMNS,
    INJURIES,
    INJURY_CHARTS,
    PERSON_COUNT,
)
from crashlake.dashboard.wide_source import (
    JoinedWideSource,
    WideSource,
    build_wide_source_from_raw,
)
from crashlake.datasets import CRASH_ID, FATAL, INJURED, NOT_INJURED
from crashlake.functions.columns import named_struct
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.aggregates import sum_if


def build_hourly_cube(wide_source: JoinedWideSource) -> DataFrame:
    """Aggregate people, injuries and distinct crashes by hour and filter values, with subtotals for each filter."""
    device, lighting = FILTER_COLUMNS
    matched_df = wide_source.by_crash(
        ["crash_hour", device, lighting, INJURIES]
    ).filter(col(PERSON_COUNT) > 0)
    grouping_sets = [
        ["crash_hour", *columns]
        for columns in ([device, lighting], [device], [lighting], [])
    ]
    cube = matched_df.groupingSets(grouping_sets, "crash_hour", device, lighting).agg(
        grouping(device).cast("boolean").alias("all_devices"),
        grouping(lighting).cast("boolean").alias("all_lightings"),
        F.sum(PERSON_COUNT).alias(PERSON_COUNT),
        F.sum(col(INJURIES) * col(PERSON_COUNT)).alias(INJURIES),
        count_distinct(CRASH_ID).alias("crash_count"),
    )
    return cube.select(
        "crash_hour",
        "all_devices",
        device,
        "all_lightings",
        lighting,
        PERSON_COUNT,
        INJURIES,
        "crash_count",
    )


def compare_injury_totals(wide_source: JoinedWideSource) -> DataFrame:
    """Return each injury chart category's displayed total alongside the total deduplicated by clean crash."""
    dimensions = [chart.keys[0] for chart in INJURY_CHARTS]
    category_structs = (
        named_struct(dimension=lit(name), category=col(name).cast("string"))
        for name in dimensions
    )
    return (
        wide_source.by_crash([*dimensions, INJURIES])
        .fillna(0, PERSON_COUNT)
        .select(CRASH_ID, INJURIES, PERSON_COUNT, inline(array(*category_structs)))
        .filter(is_present("category"))
        .groupBy("dimension", "category", CRASH_ID)
        .agg(
            F.max(INJURIES).alias("once"),
            F.sum(col(INJURIES) * col(PERSON_COUNT)).alias("charted"),
        )
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("crash_count"),
            F.sum("once").alias("true_injuries"),
            F.sum("charted").alias("dashboard_injuries"),
        )
    )


def compute_injury_rates(wide_source: WideSource) -> DataFrame:
    """Compute injury rates by speed limit, crash type and airbag state, for matched people with a known outcome."""
    group_columns = ["posted_speed_limit", "crash_type", "airbag_deployed"]
    outcome = col("injury_classification")

    # Every clean crash has a speed limit, so this filter drops only unmatched people.
    counts = wide_source.counts([*group_columns, "injury_classification"]).filter(
        is_present("posted_speed_limit")
    )
    totals = (
        counts.filter(outcome.isin(NOT_INJURED, *INJURED))
        .groupBy(group_columns)
        .agg(
            F.sum(PERSON_COUNT).alias(PERSON_COUNT),
            sum_if(outcome != NOT_INJURED, PERSON_COUNT).alias("injured_count"),
            sum_if(outcome == FATAL, PERSON_COUNT).alias("fatal_count"),
        )
    )
    return totals.withColumn("injury_rate", col("injured_count") / col(PERSON_COUNT))


def filter_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Precompute and store hourly totals for every single-value filter selection, so filtering is just a lookup."""
    return (
        Lake.at(spark, output)
        .report("filter_cube")
        .replace(build_hourly_cube(build_wide_source_from_raw(spark, data_dir)))
    )


def injury_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the charts' injury totals, which count a crash once per person, with the deduplicated totals."""
    return compare_injury_totals(build_wide_source_from_raw(spark, data_dir))


def injury_rate_by_speed_and_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of people injured, by speed limit, crash type and airbag state."""
    return compute_injury_rates(build_wide_source_from_raw(spark, data_dir))
