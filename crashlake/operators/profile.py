"""Exact per-column statistics for a table of string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, when

from crashlake.functions.columns import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``filled_count``, ``empty_count`` and ``distinct_count`` for each ``column_name``.

    All columns share one scan and one shuffle of their distinct non-null values. The row count comes from
    a second scan that reads no columns.
    """
    values = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("place", "value")
    )
    value_counts = (
        values.filter(col("value").isNotNull()).groupBy("place", "value").count()
    )
    column_stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("filled_count"),
        F.sum(when(col("value") == "", col("count"))).alias("empty_count"),
        count("*").alias("distinct_count"),
    )
    columns_df = df.agg(count("*").alias("row_count")).select(
        posexplode(lit(df.columns)).alias("place", "column_name"), "row_count"
    )
    return columns_df.join(column_stats, "place", "left").drop("place").fillna(0)
