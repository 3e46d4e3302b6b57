"""Compute all charts in a single pass over the wide table, as one long-format table.

Each output row is one bar, slice or cell: ``report`` is the chart name and ``total`` is the value. The axis
columns are ``category`` (string), ``weekday_text`` and ``axis_number``, each null where it does not apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    explode,
    expr,
    grouping,
    inline,
    lit,
    struct,
    transform,
    when,
)

from crashlake.dashboard.charts import (
    ALL_CHARTS,
    COUNT_CHARTS,
    FILTER_COLUMNS,
    HEAT_MAPS,
    INJURIES,
    INJURY_CHARTS,
    PERSON_COUNT,
    Chart,
)
from crashlake.dashboard.wide_source import (
    MaterializedWideSource,
    WideSource,
    resolve_wide_source,
)
from crashlake.datasets import read_all_raw, read_input
from crashlake.lake import Lake
from crashlake.operators.aggregates import fill_matrix
from crashlake.plans.merge import build_wide_rows_from_raw
from crashlake.session import materialize, run_concurrently

AXIS_COLUMN_TYPES = {
    "category": "string",
    "weekday_text": "string",
    "axis_number": "double",
}
CELL_KEY = ("report", *AXIS_COLUMN_TYPES)

# Axis columns for the chart keys that do not map to "category".
_AXIS_COLUMN_BY_KEY = {
    "crash_day_of_week": "weekday_text",
    "crash_hour": "axis_number",
    "crash_month": "axis_number",
    "vehicle_year": "axis_number",
}

# Low-cardinality column groups. Exactly one grouping set contains all the keys of any given chart.
_GROUPING_SETS = (
    (*FILTER_COLUMNS, "crash_day_of_week", "crash_month", INJURIES),
    ("crash_hour", "weather_condition", "street_direction", INJURIES),
    ("most_severe_injury", "road_defect", "sex", "vehicle_defect", INJURIES),
    ("vehicle_year", "first_contact_point", "vehicle_type"),
)


def get_required_columns(charts: Sequence[Chart]) -> list[str]:
    """Return the distinct wide table columns that the given charts read."""
    return list(dict.fromkeys(name for chart in charts for name in chart.columns))


def aggregate_chart_cells(
    counts: DataFrame, charts: Sequence[Chart] = ALL_CHARTS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts into non-empty chart cells, grouped by the ``by`` columns. Totals are additive across inputs."""
    return _sum_cells(counts.select(*by, inline(array(*map(_cell, charts)))), *by)


def with_zero_cells(cells: DataFrame) -> DataFrame:
    """Zero-fill the missing heat map cells in the materialized output of ``aggregate_chart_cells``."""
    result = cells.filter(~col("report").isin([chart.name for chart in HEAT_MAPS]))
    for chart in HEAT_MAPS:
        filled = fill_matrix(
            cells.filter(col("report") == chart.name),
            *_get_axis_mapping(chart),
            "total",
        )
        result = result.unionByName(
            filled.withColumn("report", lit(chart.name)), allowMissingColumns=True
        )
    return result


def count_by_grouping_sets(counts: DataFrame) -> DataFrame:
    """Count people by each grouping set. Columns outside a row's grouping set are null.

    Charts exclude rows with null keys, so each chart matches only the rows of its own grouping set.
    ``has_filters`` flags the grouping set that contains the two filter columns.
    """
    columns = dict.fromkeys(
        name for grouping_set in _GROUPING_SETS for name in grouping_set
    )
    return counts.groupingSets(_GROUPING_SETS, *columns).agg(
        F.sum(PERSON_COUNT).alias(PERSON_COUNT),
        (grouping(FILTER_COLUMNS[0]) == 0).alias("has_filters"),
    )


def compute_dashboard_cells(wide_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cells of all charts and the options of both filters. Eagerly scans the wide table once."""
    grouped_counts = count_by_grouping_sets(
        MaterializedWideSource(wide_df).counts(
            [*get_required_columns(ALL_CHARTS), *FILTER_COLUMNS]
        )
    )
    option_cells = [
        _build_cell_struct(name, {"category": name}, when(col("has_filters"), 0))
        for name in FILTER_COLUMNS
    ]
    cells = materialize(
        _sum_cells(
            grouped_counts.select(inline(array(*map(_cell, ALL_CHARTS), *option_cells)))
        )
    )
    is_option = col("report").isin(*FILTER_COLUMNS)
    filter_options = cells.filter(is_option).select(
        col("report").alias("dimension"), col("category").alias("option_value")
    )
    return with_zero_cells(cells.filter(~is_option)), filter_options


def refresh_dashboard(wide_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the ``dashboard`` and ``filter_options`` reports and return the stored ``dashboard`` report."""
    chart_cells, filter_options = compute_dashboard_cells(wide_df)
    dashboard_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.report("dashboard").replace(chart_cells),
        lambda: lake.report("filter_options").replace(filter_options),
    )
    return dashboard_df


def compute_charts_by_selection(source: WideSource, selections: DataFrame) -> DataFrame:
    """Compute the filterable charts for any number of saved selections in a single pass.

    The wide rows are pre-aggregated into cells per pair of filter values. Each cell is then exploded to its own
    filter values plus a wildcard, and each selection to its selected values, so that an equi-join matches them.
    """
    charts = (*INJURY_CHARTS, *COUNT_CHARTS)
    cells = aggregate_chart_cells(
        source.counts([*get_required_columns(charts), *FILTER_COLUMNS]),
        charts,
        by=FILTER_COLUMNS,
    )
    wildcard_key = _filter_join_key(lit(None).cast("string"), is_any=True)
    for name in FILTER_COLUMNS:
        selected_values = col(f"{name}s")
        join_keys = when(
            array_size(selected_values) > 0,
            transform(array_distinct(selected_values), lambda x: _filter_join_key(x)),
        )
        selections = selections.withColumn(
            name, explode(join_keys.otherwise(array(wildcard_key)))
        )
        cells = cells.withColumn(
            name, explode(array(_filter_join_key(col(name)), wildcard_key))
        )
    joined = cells.join(selections, list(FILTER_COLUMNS))
    return joined.groupBy("selection_id", "report", "category", "axis_number").agg(
        F.sum("total").alias("total")
    )


def _filter_join_key(value: Column, is_any: bool = False) -> Column:
    """Build a null-safe join key for a filter value. Nulls compare equal inside a struct."""
    return struct(lit(is_any).alias("is_any"), value.alias("value"))


def _get_axis_mapping(chart: Chart) -> dict[str, str]:
    return {_AXIS_COLUMN_BY_KEY.get(key, "category"): key for key in chart.keys}


def _cell(chart: Chart) -> Column:
    return _build_cell_struct(
        chart.name, _get_axis_mapping(chart), when(chart.shows(), chart.amount())
    )


def _build_cell_struct(
    report: str, axis_mapping: dict[str, str], total: Column
) -> Column:
    axis_columns = (
        expr(f"CAST({axis_mapping.get(axis, 'NULL')} AS {type_name}) AS {axis}")
        for axis, type_name in AXIS_COLUMN_TYPES.items()
    )
    return struct(
        lit(report).alias("report"), *axis_columns, total.cast("bigint").alias("total")
    )


def _sum_cells(cells: DataFrame, *by: str) -> DataFrame:
    return (
        cells.filter(col("total").isNotNull())
        .groupBy(*by, *CELL_KEY)
        .agg(F.sum("total").alias("total"))
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the data for all thirteen charts and both filter lists from the lake's wide table.

    If the wide table does not exist, it is first built from the raw tables.
    """
    lake = Lake.at(spark, output)
    return refresh_dashboard(
        lake.wide.create_if_absent(
            lambda: build_wide_rows_from_raw(read_all_raw(spark, data_dir))
        ),
        lake,
    )


def dashboard_by_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the eleven filterable charts for every saved selection of device and lighting conditions."""
    return compute_charts_by_selection(
        resolve_wide_source(spark, data_dir, output),
        read_input(spark, data_dir, "filter_selections"),
    )
