"""Detect collisions that were reported under multiple crash ids.

Two reports match if they have the same street and direction and are close in both house number and time.
To avoid pairwise comparison, each street is bucketed into grid cells small enough that all reports in a cell
match each other. Only adjacent cells then need comparing, which requires just the earliest and latest
timestamp at each of a cell's few house numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    greatest,
    inline,
    lit,
    try_add,
)

from crashlake.analysis.places import FORWARD_STEPS
from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.functions.columns import named_struct
from crashlake.functions.numbers import floor_div
from crashlake.functions.parsing import as_integer, normalise_name, parse_timestamp
from crashlake.functions.times import MICROS_PER_MINUTE, epoch_micros
from crashlake.operators.components import connected_components
from crashlake.session import materialize

_CELL_KEY = ["street", "direction", "block", "slot"]


def group_duplicate_reports(
    crashes: DataFrame, max_numbers_apart: int, max_minutes_apart: int
) -> DataFrame:
    """Return each crash id that matches another, with the minimum id and size of its connected component."""
    max_micros_apart = max_minutes_apart * MICROS_PER_MINUTE
    parsed = crashes.select(
        CRASH_ID,
        normalise_name("street_name").alias("street"),
        normalise_name("street_direction").alias("direction"),
        as_integer("street_no").alias("number"),
        epoch_micros(parse_timestamp("crash_date")).alias("time"),
    )
    grid_columns = {
        "block": floor_div("number", max_numbers_apart + 1),
        "slot": floor_div("time", max_micros_apart + 1),
    }
    reports = materialize(parsed).dropna().withColumns(grid_columns)
    cells = materialize(_aggregate_cells(reports))

    multi_id_cells = cells.filter(col("least_id") != col("greatest_id")).select(
        *_CELL_KEY, "least_id"
    )
    intra_cell_edges = reports.join(multi_id_cells, _CELL_KEY).select(
        CRASH_ID, "least_id"
    )
    edges = intra_cell_edges.union(
        _find_adjacent_cell_edges(cells, max_numbers_apart, max_micros_apart)
    )
    return connected_components(edges.toDF("a", "b")).toDF(
        CRASH_ID, "group_id", "group_size"
    )


def _aggregate_cells(reports: DataFrame) -> DataFrame:
    addresses = reports.groupBy(*_CELL_KEY, "number").agg(
        named_struct(number="number", first=F.min("time"), last=F.max("time")).alias(
            "address"
        ),
        F.min(CRASH_ID).alias("least_id"),
        F.max(CRASH_ID).alias("greatest_id"),
    )
    return addresses.groupBy(_CELL_KEY).agg(
        collect_list("address").alias("addresses"),
        F.min("least_id").alias("least_id"),
        F.max("greatest_id").alias("greatest_id"),
    )


def _find_adjacent_cell_edges(
    cells: DataFrame, max_numbers_apart: int, max_micros_apart: int
) -> DataFrame:
    """Return edges between the minimum ids of adjacent cells that contain a matching pair of reports."""

    def is_close(left: Column, right: Column) -> Column:
        time_gap = greatest(
            right["first"] - left["last"], left["first"] - right["last"]
        )
        return (F.abs(left["number"] - right["number"]) <= max_numbers_apart) & (
            time_gap <= max_micros_apart
        )

    offsets = array(
        *(named_struct(slots=lit(y), blocks=lit(x)) for y, x in FORWARD_STEPS)
    )
    shifted_cells = cells.select("*", inline(offsets)).select(
        "street",
        "direction",
        try_add("block", "blocks").alias("block"),
        (col("slot") + col("slots")).alias("slot"),
        col("addresses").alias("visiting"),
        col("least_id").alias("visitor_id"),
    )
    has_match = exists(
        "visiting",
        lambda left: exists("addresses", lambda right: is_close(left, right)),
    )
    return (
        shifted_cells.join(cells, _CELL_KEY)
        .filter(has_match)
        .select("visitor_id", "least_id")
    )


def double_report_groups(
    spark: SparkSession,
    data_dir: str,
    max_numbers_apart: int = 20,
    max_minutes_apart: int = 10,
) -> DataFrame:
    """Group crash ids that are likely duplicate reports of the same collision."""
    return group_duplicate_reports(
        read_raw(spark, data_dir, CRASH), max_numbers_apart, max_minutes_apart
    )
