"""Single-pass approximate aggregations with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from crashlake.datasets import CRASH_ID, PEOPLE, VEHICLE, read_raw
from crashlake.functions.parsing import as_number, parse_year_month

UNKNOWN = "UNKNOWN"
ALL_MONTHS = "all"
MAX_AGE = 110
PERCENTILES = [10, 25, 50, 75, 90]

# 2 ** 13 registers give a standard error of about 1.1%.
_SKETCH_SIZE_LOG2 = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_crashes_per_make(vehicles: DataFrame) -> DataFrame:
    """Count rows and estimate distinct crashes per make and month, merging monthly HLL sketches for make totals."""
    merged_sketches = (
        vehicles.select(
            "make", parse_year_month("crash_date").alias("year_month"), CRASH_ID
        )
        .fillna(UNKNOWN, "make")
        .dropna()
        .groupBy("make", "year_month")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(CRASH_ID, _SKETCH_SIZE_LOG2).alias("sketch"),
        )
        .withColumn("year_month", explode(array("year_month", lit(ALL_MONTHS))))
        .groupBy("make", "year_month")
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
    )
    # An unmerged sketch's estimate depends on input order. The self-union makes it depend on content only.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged_sketches.select(
        "make", "year_month", "row_count", estimate.alias("crash_estimate")
    )


def estimate_age_quantiles(people: DataFrame) -> DataFrame:
    """Estimate percentiles of valid ages per person type and injury classification."""
    group_keys = ["person_type", "injury_classification"]
    ages = people.select(*group_keys, as_number("age").alias("age")).filter(
        col("age").between(0, MAX_AGE)
    )
    quantiles = percentile_approx(
        "age", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    summaries = ages.groupBy(group_keys).agg(
        count("*").alias("person_count"),
        map_from_arrays(lit(PERCENTILES), quantiles).alias("ages"),
    )
    estimates = summaries.select(
        "*", explode("ages").alias("percentile", "age_estimate")
    )
    return estimates.select(*group_keys, "percentile", "person_count", "age_estimate")


def find_frequent_models(vehicles: DataFrame, min_percent: float) -> DataFrame:
    """Return models that account for at least ``min_percent`` percent of vehicles with a known make and model.

    Model cardinality is low relative to the row count, so each task's partial counts are smaller than a
    frequent-items sketch would be, and they merge in parallel. The counts are therefore exact.
    """
    known_vehicles = vehicles.filter(
        (col("make") != UNKNOWN) & (col("model") != UNKNOWN)
    )
    counts = known_vehicles.groupBy("make", "model").agg(
        count("*").alias("count_estimate")
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("count_estimate")).scalar()
    )
    return counts_with_total.filter(
        col("count_estimate") * 100 >= col("total_rows") * min_percent
    )


def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crashes per vehicle make, by month and overall."""
    return estimate_crashes_per_make(read_raw(spark, data_dir, VEHICLE))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age distribution by person type and injury classification."""
    return estimate_age_quantiles(read_raw(spark, data_dir, PEOPLE))


def approx_frequent_models(
    spark: SparkSession, data_dir: str, min_percent: float = 0.5
) -> DataFrame:
    """Find the vehicle models that are most often involved in crashes."""
    return find_frequent_models(read_raw(spark, data_dir, VEHICLE), min_percent)
