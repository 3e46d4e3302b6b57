"""Single-chart reports, with the sort order and derived columns needed for rendering.

If the lake has a wide table, each job scans it once. Otherwise the job cleans and joins the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crashlake.dashboard import charts
from crashlake.dashboard.charts import (
    NO_FILTERS,
    FILTER_COLUMNS,
    Chart,
    FilterSelection,
)
from crashlake.dashboard.wide_source import WideSource, resolve_wide_source
from crashlake.datasets import FATAL
from crashlake.lake import Lake
from crashlake.operators import aggregates
from crashlake.session import materialize


def compute_chart_data(
    source: WideSource, chart: Chart, selection: FilterSelection = NO_FILTERS
) -> DataFrame:
    """Compute the data for a single chart.

    The pie chart includes each slice's ``share``. Other injury charts are sorted by key, and count charts by
    descending count. Heat maps are zero-filled, include their min and max, and ignore the selection.
    """
    if chart.is_heat_map:
        cells = _aggregate_chart_totals(
            source.counts(chart.columns, skip_nulls=True), chart
        )
        filled = aggregates.fill_matrix(cells, *chart.keys, chart.measure)
        return aggregates.with_min_max(filled, chart.measure).orderBy(*chart.keys)
    counts = source.counts([*chart.columns, *selection.choices], skip_nulls=True)
    totals = _aggregate_chart_totals(counts.filter(selection.keeps()), chart)
    if chart == charts.BY_LIGHTING:
        return aggregates.with_share(totals, chart.measure).orderBy(*chart.keys)
    if chart.measure == charts.INJURIES:
        return aggregates.in_key_order(totals, *chart.keys)
    return aggregates.rank_by_count(totals, *chart.keys, chart.measure)


def get_filter_values(source: WideSource) -> DataFrame:
    """Return each distinct ``option_value`` per filter ``dimension``, including null, which unmatched people have."""
    return aggregates.distinct_values(
        source.counts(FILTER_COLUMNS), FILTER_COLUMNS, "dimension", "option_value"
    )


def write_heat_map(source: WideSource, chart: Chart, lake: Lake) -> DataFrame:
    """Write a pivoted heat map to the report named after the chart, and return its cells in long format."""
    cells = materialize(compute_chart_data(source, chart))
    lake.report(chart.name).replace(
        aggregates.pivot_matrix(cells, *chart.keys, chart.measure)
    )
    return cells


def _aggregate_chart_totals(counts: DataFrame, chart: Chart) -> DataFrame:
    return aggregates.sum_by(
        counts.filter(chart.shows()), chart.keys, chart.amount(), chart.measure
    )


def injuries_by_lighting(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Sum injuries by lighting condition, with each condition's share of the total."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_LIGHTING, selection
    )


def injuries_by_weather(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Sum injuries by weather condition."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_WEATHER, selection
    )


def injuries_by_direction(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Sum injuries by street direction."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_DIRECTION, selection
    )


def injuries_by_hour(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Injuries per hour of the day, to see when they peak."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_HOUR, selection
    )


def injuries_by_severity(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Sum injuries by the crash's most severe injury."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_SEVERITY, selection
    )


def injuries_by_road_defect(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Sum injuries by road defect."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_ROAD_DEFECT, selection
    )


def lighting_by_weekday(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count people by lighting condition and weekday, and write a report pivoted by weekday."""
    return write_heat_map(
        resolve_wide_source(spark, data_dir, output),
        charts.WEEKDAY_HEAT_MAP,
        Lake.at(spark, output),
    )


def lighting_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count people by lighting condition and month, and write a report pivoted by month."""
    return write_heat_map(
        resolve_wide_source(spark, data_dir, output),
        charts.MONTH_HEAT_MAP,
        Lake.at(spark, output),
    )


def count_by_vehicle_year(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count people by vehicle model year, most frequent first."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_VEHICLE_YEAR, selection
    )


def count_by_vehicle_defect(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count people by vehicle defect (actual defects only), most frequent first."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output),
        charts.BY_VEHICLE_DEFECT,
        selection,
    )


def count_by_contact_point(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count people by their vehicle's first contact point, most frequent first."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_CONTACT_POINT, selection
    )


def count_by_vehicle_type(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count people by vehicle type (known types only), most frequent first."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_VEHICLE_TYPE, selection
    )


def count_by_sex(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count people by sex, including those without a vehicle, most frequent first."""
    return compute_chart_data(
        resolve_wide_source(spark, data_dir, output), charts.BY_SEX, selection
    )


def fatal_contact_points(
    spark: SparkSession,
    data_dir: str,
    selection: FilterSelection = NO_FILTERS,
    output: str | None = None,
) -> DataFrame:
    """Count fatalities by their vehicle's first contact point, most frequent first."""
    chart = charts.BY_CONTACT_POINT
    counts = resolve_wide_source(spark, data_dir, output).counts(
        [*chart.columns, "injury_classification", *selection.choices]
    )
    fatalities = counts.filter(
        (col("injury_classification") == FATAL) & selection.keeps()
    )
    return aggregates.rank_by_count(
        _aggregate_chart_totals(fatalities, chart), *chart.keys, chart.measure
    )


def filter_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the available options for the dashboard's two filters."""
    return get_filter_values(resolve_wide_source(spark, data_dir, output))
