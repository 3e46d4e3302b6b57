"""Analyses of crash conditions and contributory causes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    lit,
    rank,
    sort_array,
    when,
)

from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.functions.parsing import as_integer
from crashlake.functions.predicates import is_present
from crashlake.session import materialize, create_small_dataframe

WEATHER_COLUMN = "weather_condition"
CAUSE_COLUMNS = ("prim_contributory_cause", "sec_contributory_cause")
PLACEHOLDER_CAUSES = ("NONE", "NOT DETERMINED")

CONDITION_COLUMNS = (
    "weather_condition",
    "lighting_condition",
    "roadway_surface_cond",
    "road_defect",
    "device_condition",
    "trafficway_type",
    "first_crash_type",
    "prim_contributory_cause",
)
PLACEHOLDER_CONDITIONS = ("", "UNKNOWN", "OTHER")


def rank_causes_by_weather(crashes: DataFrame, max_rank: int) -> DataFrame:
    """Return the top causes per weather condition, with their ``share`` and its ``lift`` over the overall share."""
    causes = array_compact(
        array(
            *(
                when(~col(name).isin(*PLACEHOLDER_CAUSES), col(name))
                for name in CAUSE_COLUMNS
            )
        )
    )
    # As in a cube, null means "any weather" or "any cause", so one distinct count covers all four grouping sets.
    wildcard = lit(None).cast("string")
    counts = materialize(
        crashes.filter(is_present(WEATHER_COLUMN))
        .withColumn("cause", explode(array_append(causes, wildcard)))
        .withColumn(WEATHER_COLUMN, explode(array(WEATHER_COLUMN, wildcard)))
        .groupBy(WEATHER_COLUMN, "cause")
        .agg(count_distinct(CRASH_ID).alias("crash_count"))
    )
    has_weather = is_present(WEATHER_COLUMN)
    has_cause = is_present("cause")
    count = col("crash_count")
    weather_totals = counts.filter(~has_cause).select(
        WEATHER_COLUMN, count.alias("in_weather")
    )
    cause_totals = counts.filter(~has_weather).select(
        "cause", count.alias("with_cause")
    )
    grand_total = counts.filter(~has_weather & ~has_cause).select(count).scalar()

    share = count / col("in_weather")
    lift = share / (col("with_cause") / grand_total)
    return (
        counts.filter(has_weather & has_cause)
        .withColumn(
            "cause_rank",
            rank().over(Window.partitionBy(WEATHER_COLUMN).orderBy(count.desc())),
        )
        .filter(col("cause_rank") <= max_rank)
        .join(weather_totals, WEATHER_COLUMN)
        .join(cause_totals, "cause")
        .select(
            WEATHER_COLUMN,
            "cause",
            count,
            share.alias("share"),
            lift.alias("lift"),
            "cause_rank",
        )
    )


def find_frequent_itemsets(
    crashes: DataFrame, columns: Sequence[str], min_percent: float
) -> DataFrame:
    """Find the ``column=value`` itemsets present in at least ``min_percent`` percent of crashes (minimum two).

    An infrequent item cannot belong to a frequent itemset. Pruning those items first bounds each crash's basket
    size, even for a skewed id whose rows contain every possible value.
    """
    total = crashes.select(CRASH_ID).distinct().count()
    min_count = max(2, math.ceil(total * min_percent / 100))
    items = (
        when(~col(name).isin(*PLACEHOLDER_CONDITIONS), concat(lit(f"{name}="), name))
        for name in columns
    )
    crash_items = crashes.select(CRASH_ID, explode(array(*items)).alias("item")).filter(
        is_present("item")
    )
    frequent_counts = (
        crash_items.groupBy("item")
        .agg(count_distinct(CRASH_ID).alias("crashes"))
        .filter(col("crashes") >= min_count)
    )
    frequent_items = [row.item for row in frequent_counts.collect()]
    if not frequent_items:
        return create_small_dataframe(
            crashes.sparkSession,
            [],
            "conditions array<string>, crash_count bigint, support double",
        )

    baskets = (
        crash_items.filter(col("item").isin(frequent_items))
        .groupBy(CRASH_ID)
        .agg(collect_set("item").alias("items"))
    )
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold either way.
    itemsets = FPGrowth(minSupport=(min_count - 0.5) / total).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("conditions"),
        col("freq").alias("crash_count"),
        (col("freq") / total).alias("support"),
    )


def top_causes_by_weather(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Rank the top contributory causes per weather condition and compute their lift."""
    return rank_causes_by_weather(read_raw(spark, data_dir, CRASH), ranks)


def frequent_condition_sets(
    spark: SparkSession, data_dir: str, min_percent: float = 2.0
) -> DataFrame:
    """Find frequent combinations of road, weather and crash conditions among injury crashes."""
    injury_crashes = read_raw(spark, data_dir, CRASH).filter(
        as_integer("injuries_total") > 0
    )
    return find_frequent_itemsets(injury_crashes, CONDITION_COLUMNS, min_percent)
