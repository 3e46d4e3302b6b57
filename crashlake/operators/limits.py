"""Top-N selection and fixed-size random sampling without moving the whole table to a single task."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from crashlake.functions.columns import fingerprint
from crashlake.session import materialize

_SAMPLED_KEYS = 10_000
_COPIES_PER_BLOCK = 100_000


def first_rows(
    df: DataFrame, order_by: list[str], limit: int, total_rows: int | None = None
) -> DataFrame:
    """Return the first ``limit`` rows by ascending ``order_by``, nulls first. Cutoff ties are broken arbitrarily.

    ``orderBy().limit()`` would send ``limit`` full rows from every partition to a single task. Instead, this
    finds the cutoff using only the sort keys and then filters the rows. Pass ``total_rows`` if the row count is
    already known.
    """
    total_rows = df.count() if total_rows is None else total_rows
    if not 0 < limit < total_rows:
        return df if limit > 0 else df.limit(limit)
    sort_key = struct(*order_by)
    cutoff_key, tie_limit = _select_kth_key(
        df.select(sort_key.alias("key")), limit, total_rows
    )
    return df.filter(sort_key < cutoff_key).unionByName(
        df.filter(sort_key == cutoff_key).limit(tie_limit)
    )


def _select_kth_key(keys: DataFrame, k: int, total_rows: int) -> tuple[Column, int]:
    """Return the ``k``-th smallest key and its position among equal keys, both 1-based.

    Uses Floyd-Rivest selection. Two sampled pivots are likely to bracket the target closely. Exact counts
    determine which key range contains it, and the search continues within that range only.
    """
    key = col("key")
    key_type = keys.schema["key"].dataType
    while True:
        fraction = min(1.0, _SAMPLED_KEYS / total_rows)
        expected_rank = math.ceil(k * fraction)
        margin = math.ceil(3 * math.sqrt(expected_rank)) if fraction < 1 else 0
        candidates = (
            keys.sample(fraction, seed=total_rows)
            .orderBy(key)
            .take(expected_rank + margin)[-2 * margin - 1 :]
        )
        low, high = (
            struct(*map(lit, row.key)).cast(key_type)
            for row in (candidates[0], candidates[-1])
        )

        range_filters = [
            key < low,
            key == low,
            (key > low) & (key < high),
            (key > low) & (key == high),
            key > high,
        ]
        range_counts = keys.agg(*map(count_if, range_filters)).first()
        range_index = bisect_left(list(accumulate(range_counts)), k)
        k -= sum(range_counts[:range_index])
        if range_index in (1, 3):
            return low if range_index == 1 else high, k
        keys = materialize(keys.filter(range_filters[range_index]))
        total_rows = range_counts[range_index]


def uniform_sample(
    df: DataFrame, weight_column: str, sample_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Sample ``sample_size`` rows, or all if fewer, without replacement. Also return the population size.

    ``weight_column`` holds the number of identical rows that each input row represents. Each copy gets a sort key
    hashed from the seed, its values and its copy number, so the sample is independent of input order and
    partitioning. Only copies with a sort key low enough to plausibly be selected are sorted.
    """
    columns = [name for name in df.columns if name != weight_column]
    weighted_df = materialize(
        df.groupBy(*columns).agg(F.sum(weight_column).alias(weight_column))
    )
    population_size = weighted_df.agg(F.sum(weight_column)).first()[0] or 0

    num_copies = col(weight_column)
    block_start = col("_block")
    blocks = weighted_df.withColumn(
        "_block", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_BLOCK)))
    )
    is_hot_key = num_copies > _COPIES_PER_BLOCK
    rebalanced_df = blocks.filter(~is_hot_key).unionByName(
        blocks.filter(is_hot_key).repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns, block_start
        )
    )
    exploded_df = rebalanced_df.select(
        *columns,
        fingerprint(columns).alias("_values"),
        explode(
            sequence(
                block_start, least(block_start + _COPIES_PER_BLOCK - 1, num_copies)
            )
        ).alias("_copy"),
    )
    hashed_df = exploded_df.withColumn(
        "_lot", xxhash64(lit(seed), "_values", "_copy") / 2.0**64 + 0.5
    )
    # Ten standard deviations above the expected largest sort key in the sample.
    cutoff = (sample_size + 10 * math.sqrt(sample_size) + 50) / max(population_size, 1)
    return (
        hashed_df.filter(col("_lot") <= cutoff)
        .orderBy("_lot")
        .limit(sample_size)
        .select(*columns),
        population_size,
    )
