"""Test each step on a small dataset against manually computed results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from crashlake.datasets import PEOPLE
from crashlake.jobs import discover_package_jobs
from crashlake.sources.relational import get_catalog_store
from crashlake.steps import rows, storage
from tests.support.compare import collect_sorted
from tests.support.tables import (
    crash,
    make_dataframe,
    person,
    make_response,
    update,
    vehicle,
    write_tables,
)

DARK = {"lighting_condition": "DARKNESS", "weather_condition": "RAIN"}
TABLES = {
    "crashes": [
        crash("a", **DARK, injuries_total="3", crash_hour="07"),
        crash(
            "b",
            lighting_condition="DUSK",
            device_condition="FAULTY",
            injuries_total="1",
            crash_month="13",
        ),
        crash(
            "c",
            **DARK,
            street_direction=None,
            crash_hour="5 PM",
            crash_date="2024-01-01T00:00:00",
        ),
    ],
    "vehicles": [
        vehicle("1", "a", "10", make="ALFA", vehicle_use="TAXI", vehicle_type="OTHER"),
        vehicle("2-A", "a", "x", unit_type=None, vehicle_year="n/a"),
        vehicle("3", "b", None, unit_type="BICYCLE", vehicle_year="2025.0"),
    ],
    "people": [
        person("p", "a", "10.0", age="NaN", injury_classification="FATAL"),
        person("q", "b", None, age="abc"),
    ],
    "crash_updates": [update(1, crash("a"))],
    "person_updates": [update(5, person("p", "a", "10"))],
    "feed_pages": [
        make_response(
            1, "crash", 4, [crash("old", crash_date="2022-01-01T00:00:00"), crash("a")]
        ),
        make_response(
            2, "vehicle", 0, [{"make": ""}, {"make": "ALFA", "battery_i": "Y"}]
        ),
        make_response(3, "people", 0, [{"person_id": "p", "age": "007"}]),
    ],
}

# Maps each step name to (space-separated select expressions, expected rows). "*" selects all columns.
EXPECTED = {
    "source_paged_json": ("page_no record_no crash_record_id", [(4, 1, "a")]),
    "scan_json_array": ("person_id age sex", [("p", "007", None)]),
    "scan_sparse_records": (
        "count(*) max(row_count) sum(filled_count) sum(empty_count)",
        [(70, 2, 3, 1)],
    ),
    "sink_parquet": ("crash_hour", [("07",), ("1",), ("5 PM",)]),
    "scan_parquet": ("person_id age", [("p", "NaN"), ("q", "abc")]),
    "sink_raw_append": ("crash_record_id", [("a",), ("a",), ("b",), ("c",)]),
    "scan_raw": ("person_id update_id", [("p", None), ("p", 5), ("q", None)]),
    "sink_table_replace": ("crash_record_id crash_hour", [("a", 7), ("b", 1)]),
    "scan_sql_query": ("*", [(1, 1), (7, 3)]),
    "table_copy": ("crash_unit_id make", [(1, "ALFA")]),
    "table_create_if_absent": ("crash_unit_id model", [(1, "UNKNOWN")]),
    "table_drop": ("*", [("ALFA", 1)]),
    "project_columns": ("sex crash_hour vehicle_year", [("UNKNOWN", 7, 2015.0)]),
    "exclude_columns": ("person_id size(array(*))", [("p", 17), ("q", 17)]),
    "drop_columns_strict": ("count(*) max(size(array(*)))", [(3, 20)]),
    "rename_columns": (
        "crash_record_id_v vehicle_id_cv",
        [("a", "10"), ("a", "x"), ("b", None)],
    ),
    "filter_time_range": ("crash_record_id", [("a",), ("b",)]),
    "filter_upper_bound": ("*", [("1", "2015")]),
    "filter_not_equal": ("*", [("1", "DRIVER"), ("2-A", None)]),
    "filter_not_null": ("crash_unit_id", [("1",), ("3",)]),
    "filter_not_in": ("*", [("2-A", None), ("3", None)]),
    "filter_optional_in": ("crash_record_id", [("a",), ("c",)]),
    "filter_equals": ("person_id", [("p",)]),
    "fill_text": ("make fire_i", [("ALFA", "N"), ("UNKNOWN", "N"), ("UNKNOWN", "N")]),
    "fill_number": ("*", [("a", "3"), ("b", "1"), ("c", "0")]),
    "parse_number_lenient": (
        "*",
        [("1", "2015", 2015.0), ("2-A", "n/a", None), ("3", "2025.0", 2025.0)],
    ),
    "cast_double": (
        "*",
        [("p", 10.0, None, None), ("q", None, None, "age is no number: abc")],
    ),
    "cast_long": (
        "crash_record_id crash_hour conversion_error",
        [
            ("a", 7, None),
            ("b", 1, None),
            (
                "c",
                None,
                "injuries_total is no integer: null; crash_hour is no integer: 5 PM",
            ),
        ],
    ),
    "conform_schema": (
        "crash_unit_id vehicle_year make conversion_error",
        [
            (
                None,
                None,
                None,
                "crash_unit_id is no integer: 2-A; vehicle_id is no number: x",
            ),
            (1, 2015.0, "ALFA", None),
            (3, 2025.0, None, None),
        ],
    ),
    "limit_rows": ("person_id", [("p",), ("q",)]),
    "agg_value_counts": ("*", [("TAXI", 1)]),
    "agg_grouped_sum": ("*", [("RAIN", 3)]),
    "agg_pair_counts": ("*", [("DARKNESS", 1, 1), ("DUSK", 13, 1)]),
    "agg_pivot_zero_fill": (
        "lighting_condition crash_month_1 crash_month_13",
        [("DARKNESS", 1, 0), ("DUSK", 0, 1)],
    ),
    "agg_matrix_range": ("*", [(0, 1)]),
    "agg_distinct": ("option_value", [(None,), ("DARKNESS",), ("DUSK",), ("FAULTY",)]),
    "agg_share_of_total": ("*", [("DARKNESS", 3, 0.75), ("DUSK", 1, 0.25)]),
    "sort_by_count": ("*", [("TAXI", 1, 1)]),
    "sort_by_key": ("*", [(1, 1, 1), (7, 3, 2)]),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("steps"), **TABLES)


@pytest.mark.parametrize("name", discover_package_jobs("steps"))
def test_step_returns_expected_rows(spark, tables, name):
    columns, expected = EXPECTED[name]
    assert (
        collect_sorted(
            discover_package_jobs("steps")[name](spark, tables).selectExpr(
                *columns.split()
            )
        )
        == expected
    )


def test_fail_fast_cast_raises_on_invalid_value(spark, tables):
    with pytest.raises(PySparkException, match="age is no number: abc"):
        rows.cast_double(spark, tables, fail_fast=True).collect()


def test_raw_zone_retains_rows_from_separate_loads(lake, tables, tmp_path):
    storage.sink_raw_append(lake.spark, tables, lake.root)
    raw_df = storage.sink_raw_append(
        lake.spark, write_tables(tmp_path / "later", crashes=[crash("d")]), lake.root
    )
    assert collect_sorted(raw_df.select("crash_record_id")) == [
        ("a",),
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_scan_raw_does_not_modify_raw_zone(lake, tables):
    lake.raw(PEOPLE).append(
        make_dataframe(lake.spark, PEOPLE, [person("landed", None, None)]), "first"
    )
    paths_before = sorted(Path(lake.root).rglob("*"))
    assert collect_sorted(
        storage.scan_raw(lake.spark, tables, lake.root).select("person_id")
    ) == [("landed",)]
    assert sorted(Path(lake.root).rglob("*")) == paths_before


def test_create_if_absent_preserves_data_of_unregistered_table(lake, tables, tmp_path):
    storage.table_create_if_absent(lake.spark, tables, lake.root)
    lake.spark.sql(
        f"DROP TABLE {get_catalog_store(lake.spark, lake.folder('warehouse')).sql_name('vehicle')}"
    )
    new_tables = write_tables(tmp_path / "later", vehicles=[vehicle("99", "a", "10")])
    assert collect_sorted(
        storage.table_create_if_absent(lake.spark, new_tables, lake.root).select(
            "crash_unit_id"
        )
    ) == [(1,)]


def test_dropping_staging_table_deletes_its_files(lake, tables):
    storage.table_drop(lake.spark, tables, lake.root)
    assert [path.name for path in Path(lake.folder("warehouse")).iterdir()] == [
        "vehicles_by_make"
    ]
