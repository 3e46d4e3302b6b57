"""Lag, lead and row numbers per key, for skewed tables where one key may have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from crashlake.operators.skew import (
    MAX_SALT_BUCKETS,
    SAMPLED_ROWS_PER_SALT_BUCKET,
    SALT_COLUMN,
    estimate_hot_keys,
)
from crashlake.session import materialize


class Sequences:
    """Window functions partitioned by a non-null ``key`` and sorted by ``order_by``, which must be unique per key.

    A regular key uses one window partition. A hot key is range-partitioned into salt buckets at sampled
    boundaries, and one summary row per bucket carries values between buckets. The methods accept the
    DataFrame that the boundaries were sampled from, or any subset of it.
    """

    def __init__(self, df: DataFrame, key: str, order_by: Sequence[str]) -> None:
        self._key = key
        self._order = struct(*order_by)
        self._within_slice = Window.partitionBy(key, SALT_COLUMN).orderBy(*order_by)
        self._across_slices = Window.partitionBy(key).orderBy(SALT_COLUMN)
        self._cuts = self._choose_cuts(df)

    def with_previous(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the previous row's ``value``, which must be non-null. The first row of each key gets null."""
        return self._with_neighbour(
            df, value, output_column, lag, max_by(value, self._order)
        )

    def with_next(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the next row's ``value``, which must be non-null. The last row of each key gets null."""
        return self._with_neighbour(
            df, value, output_column, lead, min_by(value, self._order)
        )

    def with_position(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        preceding_buckets = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        salted_df = self._sliced(df, count("*"), F.sum, preceding_buckets)
        row_number = F.row_number().over(self._within_slice) + coalesce(
            "_carried", lit(0)
        )
        return salted_df.select(
            *df.columns, row_number.cast("bigint").alias(output_column)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        value: Column,
        output_column: str,
        offset_fn: Callable[[Column], Column],
        boundary_agg: Column,
    ) -> DataFrame:
        salted_df = self._sliced(df, boundary_agg, offset_fn, self._across_slices)
        adjacent_value = coalesce(offset_fn(value).over(self._within_slice), "_carried")
        return salted_df.select(*df.columns, adjacent_value.alias(output_column))

    def _sliced(
        self,
        df: DataFrame,
        bucket_agg: Column,
        window_fn: Callable[[Column], Column],
        window: WindowSpec,
    ) -> DataFrame:
        """Add each row's salt bucket and ``_carried``, the result of ``window_fn`` over its key's bucket aggregates."""
        if self._cuts is None:
            return df.withColumns({SALT_COLUMN: lit(0), "_carried": lit(None)})
        bucket_index = array_size(
            F.filter("_cuts", lambda boundary: boundary <= self._order)
        )
        salted_df = (
            df.join(broadcast(self._cuts), self._key, "left")
            .withColumn(SALT_COLUMN, bucket_index)
            .drop("_cuts")
        )
        summaries = (
            salted_df.filter(col(SALT_COLUMN).isNotNull())
            .groupBy(self._key, SALT_COLUMN)
            .agg(bucket_agg.alias("_summary"))
        )
        carryover_df = summaries.select(
            self._key,
            SALT_COLUMN,
            window_fn(col("_summary")).over(window).alias("_carried"),
        )
        return salted_df.join(broadcast(carryover_df), [self._key, SALT_COLUMN], "left")

    def _choose_cuts(self, df: DataFrame) -> DataFrame | None:
        """Sample hot-key range boundaries, capped at about ``MAX_SALT_BUCKETS`` in total to bound both broadcasts."""
        buckets_per_key = estimate_hot_keys(df, self._key)
        if not buckets_per_key:
            return None
        hot_key_df = df.filter(col(self._key).isin(list(buckets_per_key))).select(
            self._key, self._order.alias("_cut")
        )
        sample_size = SAMPLED_ROWS_PER_SALT_BUCKET * min(
            sum(buckets_per_key.values()), MAX_SALT_BUCKETS
        )
        sample_df = hot_key_df.sample(
            min(1.0, sample_size / hot_key_df.count()), seed=1
        )
        ranked_df = sample_df.withColumn(
            "_place", F.row_number().over(Window.partitionBy(self._key).orderBy("_cut"))
        )
        boundaries = ranked_df.filter(col("_place") % SAMPLED_ROWS_PER_SALT_BUCKET == 0)
        return materialize(
            boundaries.groupBy(self._key).agg(collect_list("_cut").alias("_cuts"))
        )
