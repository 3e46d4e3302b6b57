"""Crash involvement and injury outcomes by road user and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from crashlake.dashboard.charts import PLACEHOLDER_VEHICLE_TYPES
from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    PEOPLE,
    SERIOUSLY_INJURED,
    VEHICLE,
    VULNERABLE_ROLES,
    read_raw,
)
from crashlake.functions.parsing import as_integer
from crashlake.operators.skew import salted_join


def aggregate_vulnerable_user_injuries(
    crashes: DataFrame, people: DataFrame
) -> DataFrame:
    """Count distinct pedestrians and cyclists, their crashes and serious injuries, by person type and lighting."""
    vulnerable_users = people.filter(col("person_type").isin(*VULNERABLE_ROLES)).select(
        CRASH_ID,
        "person_id",
        "person_type",
        col("injury_classification").isin(*SERIOUSLY_INJURED).alias("serious"),
    )
    joined = salted_join(
        vulnerable_users,
        crashes.select(CRASH_ID, "lighting_condition").distinct(),
        CRASH_ID,
    )
    counts = joined.groupBy("person_type", "lighting_condition").agg(
        count_distinct(CRASH_ID).alias("crash_count"),
        count_distinct("person_id").alias("person_count"),
        count_distinct(when(col("serious"), col("person_id"))).alias("serious_count"),
    )
    return counts.withColumn(
        "serious_share", col("serious_count") / col("person_count")
    )


def count_vehicle_type_pairs(crashes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each pair of vehicle types, count the crashes involving two distinct units of those types.

    To avoid a self-join on units, each crash is reduced to its set of vehicle types. Crashes are aggregated
    by that set, and only then is each set exploded into type pairs.
    """
    unit_id = VEHICLE.record_id
    types_per_crash = (
        vehicles.filter(~col("vehicle_type").isin(*PLACEHOLDER_VEHICLE_TYPES))
        .groupBy(CRASH_ID, "vehicle_type")
        .agg(when(F.min(unit_id) == F.max(unit_id), F.min(unit_id)).alias("only_unit"))
        .groupBy(CRASH_ID)
        .agg(
            sort_array(collect_list(struct("vehicle_type", "only_unit"))).alias("types")
        )
    )
    # Duplicate rows may give one unit two types, which must not count as a pair. For single-unit types, replacing
    # the unit id with its array position keeps that detectable without making the grouping key unique per crash.
    single_unit_ids = col("types.only_unit")
    type_set = arrays_zip(
        col("types.vehicle_type").alias("type"),
        transform(
            single_unit_ids, lambda unit: array_position(single_unit_ids, unit)
        ).alias("only_unit"),
    )
    outcomes = crashes.groupBy(CRASH_ID).agg(
        bool_or(as_integer("injuries_total") > 0).alias("injured")
    )
    type_set_counts = (
        types_per_crash.join(outcomes, CRASH_ID)
        .groupBy(type_set.alias("mix"))
        .agg(count("*").alias("crashes"), count_if("injured").alias("injured"))
    )
    exploded = type_set_counts.select("*", posexplode("mix").alias("place", "a"))
    pairs = exploded.withColumn(
        "b", explode(F.slice("mix", col("place") + 1, array_size("mix")))
    )
    counts = (
        pairs.filter(coalesce(col("a.only_unit") != col("b.only_unit"), lit(True)))
        .groupBy(col("a.type").alias("type_a"), col("b.type").alias("type_b"))
        .agg(
            F.sum("crashes").alias("crash_count"),
            F.sum("injured").alias("injury_crashes"),
        )
    )
    return counts.withColumn("injury_share", col("injury_crashes") / col("crash_count"))


def vulnerable_road_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pedestrian and cyclist injuries by lighting. The wide table has no crash data for these people."""
    return aggregate_vulnerable_user_injuries(
        read_raw(spark, data_dir, CRASH), read_raw(spark, data_dir, PEOPLE)
    )


def vehicle_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crash count and share of injury crashes for each pair of vehicle types."""
    return count_vehicle_type_pairs(
        read_raw(spark, data_dir, CRASH), read_raw(spark, data_dir, VEHICLE)
    )
