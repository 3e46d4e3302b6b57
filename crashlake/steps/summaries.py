"""Aggregations and sorts used by the charts, each applied to one clean table at crash or vehicle grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.dashboard.charts import FILTER_COLUMNS, INJURIES
from crashlake.datasets import CRASH, VEHICLE
from crashlake.operators import aggregates
from crashlake.plans.clean import read_and_clean
from crashlake.session import materialize

_LIGHTING = "lighting_condition"
_ROW_COUNT = "row_count"


def agg_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by use."""
    return aggregates.count_by(
        read_and_clean(spark, data_dir, VEHICLE), ["vehicle_use"], _ROW_COUNT
    )


def agg_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum injuries by weather condition."""
    return _sum_injuries_by(spark, data_dir, "weather_condition")


def agg_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes for each observed combination of lighting condition and month."""
    return aggregates.count_by(
        read_and_clean(spark, data_dir, CRASH), [_LIGHTING, "crash_month"], _ROW_COUNT
    )


def agg_pivot_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot crash counts to one row per lighting condition and one column per observed month."""
    return aggregates.pivot_matrix(
        materialize(agg_pair_counts(spark, data_dir)),
        _LIGHTING,
        "crash_month",
        _ROW_COUNT,
    )


def agg_matrix_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max crash count across lighting condition and month pairs, treating missing pairs as 0."""
    cells_df = aggregates.fill_matrix(
        agg_pair_counts(spark, data_dir), _LIGHTING, "crash_month", _ROW_COUNT
    )
    return (
        aggregates.with_min_max(cells_df, _ROW_COUNT)
        .select("cell_min", "cell_max")
        .distinct()
    )


def agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct device and lighting conditions of crashes, including null."""
    return aggregates.distinct_values(
        read_and_clean(spark, data_dir, CRASH),
        FILTER_COLUMNS,
        "dimension",
        "option_value",
    )


def agg_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum injuries by lighting condition and add each condition's share of the total."""
    return aggregates.with_share(_sum_injuries_by(spark, data_dir, _LIGHTING), INJURIES)


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle uses by vehicle count in descending order."""
    return aggregates.rank_by_count(
        agg_value_counts(spark, data_dir), "vehicle_use", _ROW_COUNT
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum injuries by hour of day, sorted by hour."""
    return aggregates.in_key_order(
        _sum_injuries_by(spark, data_dir, "crash_hour"), "crash_hour"
    )


def _sum_injuries_by(spark: SparkSession, data_dir: str, group_key: str) -> DataFrame:
    return aggregates.sum_by(
        read_and_clean(spark, data_dir, CRASH), [group_key], col(INJURIES), INJURIES
    )
