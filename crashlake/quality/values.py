"""Audits of individual raw tables: missing values, conversion failures, duplicate keys and inconsistent dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    dayofweek,
    hour,
    inline,
    lit,
    month,
    nullif,
    try_divide,
)

from crashlake.datasets import (
    CRASH,
    CRASH_ID,
    VEHICLE,
    Dataset,
    union_by_dataset,
    read_all_raw,
    read_raw,
)
from crashlake.functions.columns import fingerprint, named_struct
from crashlake.functions.parsing import MISSING_NUMBER, as_integer, parse_timestamp
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.cleaning import CleaningRules
from crashlake.operators.columns import union_all
from crashlake.operators.profile import profile_columns
from crashlake.plans.rules import STANDARD_RULES, Rules

SPARSE_THRESHOLD_PERCENT = 80


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls, empty strings and distinct values per column, flagging columns over 80% null as ``sparse``."""
    null_count = col("row_count") - col("filled_count")
    return profile_columns(df).select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        "empty_count",
        "distinct_count",
        try_divide(null_count, "row_count").alias("null_share"),
        (null_count * 100 > col("row_count") * SPARSE_THRESHOLD_PERCENT).alias(
            "sparse"
        ),
    )


def list_conversion_failures(
    rejected_df: DataFrame, id_column: str, rules: CleaningRules
) -> DataFrame:
    """Return one row for each raw value in the rejected rows that fails type conversion."""
    checks = (
        named_struct(column_name=lit(name), raw_value=name, converts=is_convertible)
        for name, is_convertible in rules.convertible().items()
    )
    checks_df = rejected_df.select(
        col(id_column).alias("record_id"), inline(array(*checks))
    )
    return checks_df.filter(~col("converts")).drop("converts")


def find_duplicate_keys(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return the duplicate values of each named key, with their total and distinct row counts.

    Rows are compared by fingerprint, so only 32 bytes per row are shuffled instead of all columns.
    """
    named_keys = array(
        *(named_struct(key_name=lit(name), key_value=key) for name, key in keys.items())
    )
    return (
        df.withColumn("_variant", fingerprint(df.columns))
        .select(inline(named_keys), "_variant")
        .filter(is_present("key_value"))
        .groupBy("key_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("_variant").alias("variant_count"),
        )
        .filter(col("row_count") > 1)
    )


def find_calendar_mismatches(crashes: DataFrame) -> DataFrame:
    """Return each reported hour, weekday (1 is Sunday) or month that does not match the crash date."""
    expected_values = {
        "crash_hour": hour("time"),
        "crash_day_of_week": dayofweek("time"),
        "crash_month": month("time"),
    }
    checks = (
        named_struct(column_name=lit(name), stated_value=name, implied_value=value)
        for name, value in expected_values.items()
    )
    timestamped_df = crashes.withColumn("time", parse_timestamp("crash_date")).filter(
        is_present("time")
    )
    checks_df = timestamped_df.select(CRASH_ID, inline(array(*checks)))
    return checks_df.filter(
        ~as_integer("stated_value").eqNullSafe(col("implied_value"))
    ).distinct()


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every raw column, as the basis for choosing which columns cleaning drops."""
    return union_by_dataset(
        spark,
        lambda dataset: profile_missing_values(read_raw(spark, data_dir, dataset)),
    )


def rejected_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Quarantine rows that fail type conversion, and list each invalid value for correction at the source."""
    lake = Lake.at(spark, output)

    def quarantine(dataset: Dataset) -> DataFrame:
        rejected_df = rules[dataset].rejected(read_raw(spark, data_dir, dataset))
        return list_conversion_failures(
            lake.quarantine(dataset.name).replace(rejected_df),
            dataset.record_id,
            rules[dataset],
        )

    return union_by_dataset(spark, quarantine)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out. A ``variant_count`` of 1 means exact duplicates only."""
    audits = []
    for dataset, df in read_all_raw(spark, data_dir).items():
        keys = {dataset.record_id: col(dataset.record_id)}
        if dataset == VEHICLE:
            keys["vehicle_id"] = nullif("vehicle_id", lit(MISSING_NUMBER))
        audits.append(
            find_duplicate_keys(
                df, {f"{dataset.table}.{name}": key for name, key in keys.items()}
            )
        )
    return union_all(audits)


def calendar_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the hour, weekday and month used by the charts against the crash date, which cleaning drops."""
    return find_calendar_mismatches(read_raw(spark, data_dir, CRASH))
