"""Serve dashboard queries using only the lake's stored wide table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crashlake.corrections.wide_table import refresh_wide_table
from crashlake.dashboard.charts import (
    ALL_CHARTS,
    NO_FILTERS,
    HEAT_MAPS,
    FilterSelection,
)
from crashlake.dashboard.refresh import (
    CELL_KEY,
    aggregate_chart_cells,
    get_required_columns,
    with_zero_cells,
)
from crashlake.dashboard.reports import get_filter_values
from crashlake.dashboard.wide_source import MaterializedWideSource
from crashlake.lake import Lake
from crashlake.session import materialize

CHARTS_BY_NAME = {chart.name: chart for chart in ALL_CHARTS}
AFTER_DARK = FilterSelection(
    ("NO CONTROLS", "FUNCTIONING PROPERLY"), ("DARKNESS", "DARKNESS, STREET LIT")
)


def query_charts(
    lake: Lake,
    reports: Iterable[str] = CHARTS_BY_NAME,
    selection: FilterSelection = NO_FILTERS,
) -> DataFrame:
    """Return the cells of the named charts for a filter selection, scanning the current wide table once.

    Heat maps ignore the selection. If no heat map is requested, the filter is pushed down to the scan.
    """
    chart_names = dict.fromkeys(reports)
    if not chart_names or chart_names.keys() - CHARTS_BY_NAME.keys():
        raise ValueError(f"Ask for one or more of: {', '.join(CHARTS_BY_NAME)}")
    charts = [CHARTS_BY_NAME[name] for name in chart_names]
    counts = MaterializedWideSource(lake.wide.read()).counts(
        [*get_required_columns(charts), *selection.choices]
    )
    if not any(chart.is_heat_map for chart in charts):
        return aggregate_chart_cells(counts.filter(selection.keeps()), charts)

    cells = aggregate_chart_cells(
        counts.withColumn("selected", selection.keeps()), charts, by=["selected"]
    )
    filtered_cells = cells.filter(
        col("selected") | col("report").isin([chart.name for chart in HEAT_MAPS])
    )
    return with_zero_cells(
        materialize(
            filtered_cells.groupBy(*CELL_KEY).agg(F.sum("total").alias("total"))
        )
    )


def query_filter_options(lake: Lake) -> DataFrame:
    """Return the options for both filters from the current wide table."""
    return get_filter_values(MaterializedWideSource(lake.wide.read()))


def charts_from_stored_wide(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reports: str | None = None,
    selection: FilterSelection = AFTER_DARK,
) -> DataFrame:
    """Query filtered chart data from the stored wide table, so that results reflect applied corrections.

    ``reports`` is a comma-separated list of chart names and defaults to all charts. A missing wide table is first
    built from the raw tables and their updates. If it exists, no other table is read and no stored table is modified.
    """
    lake = Lake.at(spark, output)
    if not lake.wide.exists():
        refresh_wide_table(spark, data_dir, lake.root, fold=False)
    return query_charts(
        lake, reports.split(",") if reports else CHARTS_BY_NAME, selection
    )
