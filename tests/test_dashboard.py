"""Tests for charts and filters against hand-computed results, using materialized and joined wide sources."""

from __future__ import annotations

import pytest

from crashlake.corrections.wide_table import refresh_wide_table
from crashlake.dashboard import charts, preview, refresh, reports, requests, rule_change
from crashlake.dashboard.charts import REPORT_COLUMNS, FilterSelection
from crashlake.dashboard.wide_source import MaterializedWideSource
from crashlake.datasets import CRASH
from crashlake.plans.clean import read_and_clean_all, read_and_clean
from crashlake.plans.duckdb_sql import wide_table_sql
from crashlake.plans.merge import build_wide_table, wide_rows
from crashlake.session import materialize
from tests.support.compare import collect_sorted, run_sql
from tests.support.plans import (
    get_physical_plan,
    get_scanned_columns,
    scans_while_writing,
)
from tests.support.tables import update, write_tables
from tests.support.worked_example import CRASHES, TABLES


@pytest.fixture(scope="module")
def stored(spark, example):
    return MaterializedWideSource(
        materialize(wide_rows(read_and_clean_all(spark, example)))
    )


def collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def test_injuries_are_summed_per_person_unless_source_is_crashes(spark, example):
    assert collect_in_order(reports.injuries_by_hour(spark, example)) == [
        (8, 6, 1),
        (23, 0, 2),
    ]
    per_crash_df = reports.compute_chart_data(
        MaterializedWideSource(read_and_clean(spark, example, CRASH)), charts.BY_HOUR
    )
    assert collect_in_order(per_crash_df) == [(5, 1, 1), (8, 2, 2), (23, 0, 3)]


def test_counts_exclude_placeholders_and_sort_descending(stored):
    assert collect_in_order(
        reports.compute_chart_data(stored, charts.BY_VEHICLE_TYPE)
    ) == [("PASSENGER", 2, 1)]
    by_sex_df = reports.compute_chart_data(stored, charts.BY_SEX)
    assert collect_in_order(by_sex_df) == [
        ("M", 3, 1),
        ("F", 2, 2),
        ("UNKNOWN", 1, 3),
        ("X", 1, 3),
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (FilterSelection([], ["DARKNESS"]), [("F", 1, 1)]),
        (
            FilterSelection([None], ["DAYLIGHT", "DARKNESS"]),
            [("F", 1, 1), ("M", 1, 1), ("UNKNOWN", 1, 1)],
        ),
        (FilterSelection(lightings=[None]), [("M", 2, 1), ("X", 1, 2)]),
        (FilterSelection(["FAULTY"], ["DAYLIGHT"]), []),
    ],
)
def test_filter_results_match_for_materialized_and_joined_sources(
    spark, example, stored, selection, expected
):
    assert collect_in_order(reports.count_by_sex(spark, example, selection)) == expected
    assert (
        collect_in_order(reports.compute_chart_data(stored, charts.BY_SEX, selection))
        == expected
    )


def test_heat_map_fills_missing_cells_reports_range_and_writes_matrix(lake, stored):
    cells = [
        ("DARKNESS", "2", 0),
        ("DARKNESS", "7", 1),
        ("DAYLIGHT", "2", 3),
        ("DAYLIGHT", "7", 0),
    ]
    expected = [(*cell, 0, 3) for cell in cells]
    assert (
        collect_sorted(reports.write_heat_map(stored, charts.WEEKDAY_HEAT_MAP, lake))
        == expected
    )
    assert (
        collect_in_order(
            reports.compute_chart_data(
                stored, charts.WEEKDAY_HEAT_MAP, FilterSelection(["NOWHERE"])
            )
        )
        == expected
    )

    matrix_df = lake.report("lighting_by_weekday").read()
    assert matrix_df.columns == [
        "lighting_condition",
        "crash_day_of_week_2",
        "crash_day_of_week_7",
    ]
    assert collect_in_order(matrix_df) == [("DARKNESS", 0, 1), ("DAYLIGHT", 3, 0)]


def test_refresh_overwrites_charts_and_filter_options(lake, stored):
    refresh.refresh_dashboard(stored.rows, lake)
    df = refresh.refresh_dashboard(
        stored.rows.filter("person_id IN ('p4', 'p7')"), lake
    )
    assert collect_sorted(
        df.filter("report = 'count_by_sex'").select("category", "total")
    ) == [("F", 1), ("X", 1)]
    assert collect_sorted(lake.report("filter_options").read()) == [
        ("device_condition", None),
        ("device_condition", "FAULTY"),
        ("lighting_condition", None),
        ("lighting_condition", "DARKNESS"),
    ]


def test_chart_prunes_columns_and_aggregates_people_before_join(spark, example):
    chart_df = reports.injuries_by_weather(spark, example)
    people_cols, vehicle_cols, crash_cols = sorted(
        get_scanned_columns(chart_df), key=len
    )
    assert people_cols == {"vehicle_id", "age"}
    assert (len(vehicle_cols), len(crash_cols)) == (7, 9)
    plan = get_physical_plan(chart_df)
    assert "partial_count" in plan
    assert not any(
        operator in plan for operator in ("Python", "CartesianProduct", "NestedLoop")
    )


def test_refresh_scans_wide_table_once(lake, example):
    build_wide_table(lake.spark, example, lake.root)
    with scans_while_writing(lake.wide.path) as scans:
        refresh.dashboard_refresh(lake.spark, "unread", lake.root)
    assert len(scans) == 1


def test_lake_charts_use_single_pruned_scan_and_reflect_corrections(lake, tmp_path):
    correction = update(1, CRASHES[1] | {"injuries_total": "4"})
    refresh_wide_table(
        lake.spark,
        write_tables(tmp_path / "tables", **TABLES, crash_updates=[correction]),
        lake.root,
    )
    darkness_filter = FilterSelection(lightings=["DARKNESS"])
    chart_df = reports.injuries_by_hour(
        lake.spark, "unread", darkness_filter, lake.root
    )
    assert get_scanned_columns(chart_df) == [
        {"crash_hour", "injuries_total", "lighting_condition"}
    ]
    assert "EqualTo(lighting_condition,DARKNESS)" in get_physical_plan(chart_df)
    assert "Join" not in get_physical_plan(chart_df)
    assert collect_sorted(chart_df) == [(23, 4, 1)]

    chart_names = "injuries_by_hour,lighting_by_month"
    result_df = requests.charts_from_stored_wide(
        lake.spark, "unread", lake.root, chart_names, darkness_filter
    )
    assert collect_sorted(result_df) == [
        ("injuries_by_hour", None, None, 23.0, 4),
        ("lighting_by_month", "DARKNESS", None, 1.0, 1),
        ("lighting_by_month", "DAYLIGHT", None, 1.0, 3),
    ]
    assert requests.query_filter_options(lake).count() == 5


def test_rule_change_affects_totals_only_on_first_run(lake, example):
    impact_df = rule_change.rule_change_impact(lake.spark, example, lake.root)
    changed_df = impact_df.filter(
        "report IN ('count_by_sex', 'injuries_by_direction') AND difference != 0"
    )
    assert collect_sorted(
        changed_df.select("category", "total_before", "total_after")
    ) == [
        ("N", 6, 7),
        ("NOT RECORDED", 0, 1),
        ("UNKNOWN", 1, 0),
        ("Unknown", 0, 5),
    ]
    assert (
        rule_change.rule_change_impact(lake.spark, example, lake.root)
        .filter("difference != 0")
        .isEmpty()
    )


@pytest.mark.parametrize("size", [4000, 50_000])
def test_preview_estimates_match_exact_counts_within_tolerance(lake, awkward, size):
    _, exact_counts = run_sql(
        f"SELECT lighting_condition, count(*) FROM ({wide_table_sql()}) GROUP BY 1",
        awkward,
    )
    total = sum(count for _, count in exact_counts)
    result = preview.dashboard_preview_sample(
        lake.spark, awkward, lake.root, size
    ).collect()

    assert sum(row.sample_count for row in result) == min(size, total)
    assert {row.total_rows for row in result} == {total}
    estimates = {row.lighting_condition: row.person_estimate for row in result}
    tolerance = 0.015 * total if size < total else 0
    assert all(
        abs(estimates.get(lighting, 0) - count) <= tolerance
        for lighting, count in exact_counts
    )
    assert lake.report("preview").read().columns == REPORT_COLUMNS


def test_preview_samples_stored_wide_table(lake, empty):
    wide_df = lake.spark.range(30).selectExpr(
        *(f"'stored' AS {name}" for name in REPORT_COLUMNS)
    )
    lake.wide.replace(wide_df)
    assert collect_sorted(
        preview.dashboard_preview_sample(lake.spark, empty, lake.root, 10)
    ) == [("stored", 10, 30.0, 30)]
