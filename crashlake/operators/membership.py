"""Filter rows by key membership without shuffling the whole table.

A bounded-size Bloom filter prefilters rows within their partitions. It has no false negatives, but its false
positive rate grows with the number of keys, so an exact join must follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from crashlake.functions.columns import column
from crashlake.operators.skew import distinct_for_join

# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of the number of keys.
MAX_CELLS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key definitely is not.

    Matching is null-safe. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*map(column, key))
    word_index = pmod(shiftright(key_hash, 18), lit(MAX_CELLS))
    mask = (
        _bit_mask(key_hash, 0)
        .bitwiseOR(_bit_mask(key_hash, 6))
        .bitwiseOR(_bit_mask(key_hash, 12))
    )
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_cell")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def null_safe_semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return rows with a null-safe key match in ``lookup_df``, which is scanned twice and is best materialized."""
    keys = lookup_df.select(column(key).cast(df.schema[key].dataType).alias(key))
    candidates, _ = split_by_bloom_filter(df, keys, [key])
    distinct_keys = distinct_for_join(keys, key).toDF("_wanted").hint("merge")
    return candidates.join(
        distinct_keys, column(key).eqNullSafe(col("_wanted")), "left_semi"
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
