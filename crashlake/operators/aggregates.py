"""Chart-ready frequency tables, totals and matrices, with no null groups, no missing cells and a defined order.

The large input is always reduced by a partial aggregate first. Shares, ranks and ranges are then computed over
the aggregated rows, one per bar or cell of a chart.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    rank,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from crashlake.functions.predicates import all_of, is_present

MAX_MATRIX_COLUMNS = 10_000


def sum_if(condition: Column, measure: str) -> Column:
    """Sum ``measure`` over the rows that match ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(measure))), lit(0))


def sum_by(
    df: DataFrame, keys: Sequence[str], measure: Column, output_column: str
) -> DataFrame:
    """Sum ``measure`` per combination of non-null keys. A group with only null measures sums to 0."""
    grouped = df.filter(all_of(map(is_present, keys))).groupBy(*keys)
    return grouped.agg(coalesce(F.sum(measure), lit(0)).alias(output_column))


def count_by(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
    """Count rows per combination of non-null keys."""
    return sum_by(df, keys, lit(1), output_column)


def distinct_values(
    df: DataFrame, columns: Sequence[str], name_column: str, value_column: str
) -> DataFrame:
    """Return the distinct values of each given column, including null, in a single scan."""
    return df.unpivot([], list(columns), name_column, value_column).distinct()


def with_share(totals: DataFrame, measure: str) -> DataFrame:
    """Add each row's ``share`` of the grand total, or null if the grand total is 0."""
    return totals.withColumn(
        "share", try_divide(measure, F.sum(measure).over(Window.partitionBy()))
    )


def in_key_order(totals: DataFrame, *keys: str) -> DataFrame:
    """Sort totals by ascending key and add a 1-based ``sort_order``."""
    return totals.withColumn(
        "sort_order", row_number().over(Window.orderBy(*keys))
    ).orderBy(*keys)


def rank_by_count(counts: DataFrame, key: str, count_column: str) -> DataFrame:
    """Sort by descending count, then by key. Tied counts get the same ``count_rank``."""
    ranked_df = counts.withColumn(
        "count_rank", rank().over(Window.orderBy(desc(count_column)))
    )
    return ranked_df.orderBy("count_rank", key)


def fill_matrix(
    cells: DataFrame, row_key: str, column_key: str, measure: str
) -> DataFrame:
    """Densify a matrix by adding a 0 for every missing combination of the observed row and column keys."""
    row_maps = cells.groupBy(row_key).agg(
        map_from_entries(collect_list(struct(column_key, measure))).alias("_cells")
    )
    column_values = array_distinct(
        flatten(collect_list(map_keys("_cells")).over(Window.partitionBy()))
    )
    exploded_df = row_maps.withColumn("_axis", column_values).select(
        row_key, "_cells", explode("_axis").alias(column_key)
    )
    value = coalesce(try_element_at("_cells", column_key), lit(0))
    return exploded_df.select(row_key, column_key, value.alias(measure))


def with_min_max(cells: DataFrame, measure: str) -> DataFrame:
    """Add the global minimum and maximum of ``measure`` to every row as ``cell_min`` and ``cell_max``."""
    window = Window.partitionBy()
    return cells.withColumns(
        {
            "cell_min": F.min(measure).over(window),
            "cell_max": F.max(measure).over(window),
        }
    )


def pivot_matrix(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    measure: str,
    pivot_values: Sequence[str | int] | None = None,
) -> DataFrame:
    """Pivot to one ``<column_key>_<value>`` column per value, with both axes ascending and missing cells as 0.

    Passing ``pivot_values`` sets the column order and skips the job that collects the distinct values.
    """
    if pivot_values is None:
        values_df = cells.select(column_key).distinct().orderBy(column_key)
        pivot_values = [row[0] for row in values_df.take(MAX_MATRIX_COLUMNS + 1)]
    if len(pivot_values) > MAX_MATRIX_COLUMNS:
        raise ValueError(
            f"{column_key} has over {MAX_MATRIX_COLUMNS} values, too many for a column each"
        )
    pivoted_df = (
        cells.groupBy(row_key).pivot(column_key, list(pivot_values)).sum(measure)
    )
    renamed_df = pivoted_df.toDF(
        row_key, *(f"_{index}" for index in range(len(pivot_values)))
    )
    return (
        renamed_df.fillna(0)
        .toDF(row_key, *_pivot_column_names(column_key, pivot_values))
        .orderBy(row_key)
    )


def _pivot_column_names(
    column_key: str, pivot_values: Sequence[str | int]
) -> list[str]:
    """Build column names, adding an index where values differ only in case, as Spark names are case-insensitive."""
    name_counts = Counter(str(value).lower() for value in pivot_values)
    return [
        (
            f"{column_key}_{value}"
            if name_counts[str(value).lower()] == 1
            else f"{column_key}{index}_{value}"
        )
        for index, value in enumerate(pivot_values, start=1)
    ]
