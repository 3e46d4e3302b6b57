"""Skew-resistant joins for data where a single key, or null, accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
)

from crashlake.functions.columns import column

# Row count above which a key is split across salt buckets.
ROWS_PER_SALT_BUCKET_SETTING = "spark.crashlake.skew.rowsPerSlice"
DEFAULT_ROWS_PER_SALT_BUCKET = 20_000

MAX_HOT_KEYS = 100
MAX_SALT_BUCKETS = 4096
SAMPLED_ROWS_PER_SALT_BUCKET = 50
SALT_COLUMN = "_slice"

SaltCounts = Mapping[Hashable, int]

_OTHER_KEY_COLUMN = "_partner_key"
_OTHER_SALT_COLUMN = "_partner_slice"
_SECONDARY_SALT_COLUMN = "_share"
_OTHER_SECONDARY_SALT_COLUMN = "_partner_share"


def estimate_hot_keys(df: DataFrame, key: str) -> dict[Hashable, int]:
    """Return the hot values of ``key``, including null, mapped to the number of salt buckets each needs.

    Counts are estimated from a sample of the key column. They affect only partitioning, never join results:
    a missed hot key is processed unsalted, or split by adaptive query execution (AQE).
    """
    rows_per_bucket = int(
        df.sparkSession.conf.get(
            ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET)
        )
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    sample_df = df.select(column(key).alias("value")).sample(fraction, seed=1)
    bucket_counts_df = sample_df.groupBy("value").agg(
        (F.count("*") / (fraction * rows_per_bucket)).alias("slices")
    )
    hot_key_rows = (
        bucket_counts_df.filter(col("slices") > 1)
        .orderBy(desc("slices"))
        .take(MAX_HOT_KEYS)
    )
    return {
        row.value: min(math.ceil(row.slices), MAX_SALT_BUCKETS) for row in hot_key_rows
    }


def salt_count(key: str, slices: SaltCounts) -> Column:
    """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
    key_col = column(key)
    bucket_count = when(key_col.isNull(), slices.get(None, 1))
    entries = [entry for entry in slices.items() if entry[0] is not None]
    if entries:
        bucket_count = bucket_count.otherwise(
            try_element_at(create_map(*map(lit, chain(*entries))), key_col)
        )
    return coalesce(bucket_count, lit(1))


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi"] = "inner",
    other_key: str | None = None,
    slices: SaltCounts | None = None,
    other_slices: SaltCounts | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``large_df`` to distribute them across tasks.

    Rows with a hot key are assigned to salt buckets, and only the matching rows of ``other_df`` are replicated to
    each bucket. Null keys never match but are salted too. The salt is a hash of the row's first column and input
    partition ID, which distributes even exact duplicates and, unlike a random salt, is stable across task retries.

    The result has the columns of ``large_df``, then ``other_df``. Both join keys are retained only if ``other_key``
    is given. ``slices`` is an optional precomputed result of ``estimate_hot_keys`` for ``large_df``.

    ``other_slices`` holds salt counts for keys that may be hot in ``other_df``, which AQE cannot split in a left join.
    For those keys, ``other_df`` is salted and ``large_df`` is replicated. Keys hot on both sides use both salts.
    """
    right_df = (
        other_df.withColumn(_OTHER_KEY_COLUMN, column(other_key))
        if other_key
        else other_df.withColumnRenamed(key, _OTHER_KEY_COLUMN)
    )
    join_condition = column(key) == col(_OTHER_KEY_COLUMN)
    right_salt_counts = (
        {}
        if how == "left_semi"
        else _filter_present_hot_keys(right_df, _OTHER_KEY_COLUMN, other_slices or {})
    )
    if slices := estimate_hot_keys(large_df, key) if slices is None else slices:
        large_df = large_df.withColumn(SALT_COLUMN, _assign_salt(large_df, key, slices))
        right_df = right_df.filter(col(_OTHER_KEY_COLUMN).isNotNull())
        right_df = right_df.withColumn(
            _OTHER_SALT_COLUMN, _explode_salts(_OTHER_KEY_COLUMN, slices)
        )
        join_condition &= col(SALT_COLUMN) == col(_OTHER_SALT_COLUMN)
    if right_salt_counts:
        right_df = right_df.withColumn(
            _OTHER_SECONDARY_SALT_COLUMN,
            _assign_salt(right_df, _OTHER_KEY_COLUMN, right_salt_counts),
        )
        large_df = large_df.withColumn(
            _SECONDARY_SALT_COLUMN, _explode_salts(key, right_salt_counts)
        )
        join_condition &= col(_SECONDARY_SALT_COLUMN) == col(
            _OTHER_SECONDARY_SALT_COLUMN
        )
    # Hint a sort-merge join: Spark's size estimate ignores salt replication and is far too low for IDs from a wide table.
    joined_df = large_df.join(
        right_df if how == "left_semi" else right_df.hint("merge"), join_condition, how
    )
    if right_salt_counts:
        # A replicated row always matches in at least one salt bucket, so drop its unmatched replicas.
        joined_df = joined_df.filter(
            col(_OTHER_KEY_COLUMN).isNotNull()
            | (salt_count(key, right_salt_counts) == 1)
        )
    return joined_df.drop(
        SALT_COLUMN,
        _SECONDARY_SALT_COLUMN,
        _OTHER_KEY_COLUMN,
        _OTHER_SALT_COLUMN,
        _OTHER_SECONDARY_SALT_COLUMN,
    )


def aggregate_for_join(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` so that AQE can still handle skew in a downstream join.

    AQE splits a skewed join only if both sides come directly from a shuffle, but the join would reuse the
    partitioning of an aggregate on the join key. Grouping by an extra, redundant column prevents that,
    at the cost of reshuffling the already aggregated side.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_redundant"))
        .agg(*aggregates)
        .drop("_redundant")
    )


def distinct_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys, partitioned like the result of ``aggregate_for_join``."""
    return aggregate_for_join(df, list(keys), F.count("*")).select(*keys)


def skew_safe_semi_join(
    df: DataFrame, other_df: DataFrame, key: str, other_key: str | None = None
) -> DataFrame:
    """Return rows whose key exists in ``other_df`` (as ``other_key``, if given). Either side may be skewed."""
    keys_df = distinct_for_join(other_df, other_key or key).toDF("_wanted")
    return df.join(keys_df, column(key) == col("_wanted"), "left_semi")


def _assign_salt(df: DataFrame, key: str, slices: SaltCounts) -> Column:
    return pmod(F.hash(df[0], spark_partition_id()), salt_count(key, slices))


def _explode_salts(key: str, slices: SaltCounts) -> Column:
    return explode(sequence(lit(0), salt_count(key, slices) - 1))


def _filter_present_hot_keys(df: DataFrame, key: str, slices: SaltCounts) -> SaltCounts:
    """Return salt counts for the non-null hot keys present in ``df``, skipping the scan if there are no candidates."""
    slices = {value: count for value, count in slices.items() if value is not None}
    if not slices:
        return {}
    salt_counts_df = df.select(column(key), salt_count(key, slices).alias(SALT_COLUMN))
    return dict(salt_counts_df.filter(col(SALT_COLUMN) > 1).distinct().collect())
