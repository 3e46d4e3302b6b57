"""Tests that jobs limit the broadcasts, shuffles and writes that would grow with table size."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    nullif,
    spark_partition_id,
)

from crashlake.analysis.road_users import vulnerable_road_users
from crashlake.corrections.quarantine import reprocess_quarantine
from crashlake.dashboard import charts, reports
from crashlake.dashboard.wide_source import build_wide_source_from_raw
from crashlake.operators import membership
from crashlake.plans.clean import read_and_clean_all
from crashlake.plans.merge import ensure_lake_tables
from crashlake.plans.restart_drill import (
    INJECTED_FAILURE_MESSAGE,
    wide_rows_then_failure,
)
from crashlake.quality.staleness import audit_wide_table
from crashlake.sources.tables import Table
from tests.support.compare import collect_sorted
from tests.support.plans import get_physical_plan, plans_written, rows_written
from tests.support.tables import crash, fix, person, vehicle, write_tables

CHARTS = [
    charts.BY_VEHICLE_TYPE,
    charts.BY_LIGHTING,
    charts.BY_ROAD_DEFECT,
    charts.BY_WEATHER,
    charts.MONTH_HEAT_MAP,
    charts.BY_DIRECTION,
    charts.BY_HOUR,
    charts.BY_SEVERITY,
]

INJURY_JOBS = [
    (reports.injuries_by_road_defect, "road_defect", "NO DEFECTS", "WORN SURFACE"),
    (reports.injuries_by_weather, "weather_condition", "CLEAR", "RAIN"),
    (reports.injuries_by_direction, "street_direction", "E", "W"),
    (reports.injuries_by_hour, "crash_hour", 8, 23),
    (reports.injuries_by_severity, "most_severe_injury", "MINOR", "NO INJURY"),
]


@pytest.mark.parametrize("chart", CHARTS, ids=lambda chart: chart.name)
def test_chart_plan_has_no_broadcast(spark, example, chart):
    assert "Broadcast" not in get_physical_plan(
        reports.compute_chart_data(build_wide_source_from_raw(spark, example), chart)
    )


@pytest.mark.parametrize(("job", "key", "first", "second"), INJURY_JOBS)
def test_filtered_injury_chart_runs_without_broadcast(
    spark, tmp_path, job, key, first, second
):
    def make_crash(crash_id, category, injuries, device="FAULTY", lighting="DARKNESS"):
        overrides = {
            key: str(category),
            "device_condition": device,
            "lighting_condition": lighting,
        }
        return crash(crash_id, injuries_total=injuries, **overrides)

    included = [
        make_crash("c1", first, "2"),
        make_crash("c1", first, "2"),
        make_crash("c2", second, None),
    ]
    excluded = [
        make_crash("c3", first, "5", device="NO CONTROLS"),
        make_crash("c4", first, "7", lighting="DAWN"),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=included + excluded,
        vehicles=[vehicle(unit_id, f"c{unit_id}", unit_id) for unit_id in "1234"],
        people=[
            person(f"p{i}", None, unit_id)
            for i, unit_id in enumerate([*"111234", None])
        ],
    )
    chart_df = job(
        spark,
        data_dir,
        charts.FilterSelection(devices=["FAULTY"], lightings=["DARKNESS"]),
    )
    assert chart_df.collect() == [(first, 12, 1), (second, 0, 2)]
    assert "isFinalPlan=true" in get_physical_plan(chart_df)
    assert "Broadcast" not in get_physical_plan(chart_df)


def test_month_heat_map_is_written_without_broadcast(lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[
            crash("c1", lighting_condition="DAWN"),
            crash("c2", lighting_condition="DUSK", crash_month="12"),
        ],
        vehicles=[vehicle(unit_id, f"c{unit_id}", unit_id) for unit_id in "12"],
        people=[
            person(f"p{i}", None, unit_id) for i, unit_id in enumerate([*"112", None])
        ],
    )
    with plans_written() as plans:
        cells = collect_sorted(
            reports.lighting_by_month(lake.spark, data_dir, lake.root)
        )
    assert cells == [
        ("DAWN", 1, 2, 0, 2),
        ("DAWN", 12, 0, 0, 2),
        ("DUSK", 1, 0, 0, 2),
        ("DUSK", 12, 1, 0, 2),
    ]
    assert collect_sorted(lake.report("lighting_by_month").read()) == [
        ("DAWN", 2, 0),
        ("DUSK", 0, 1),
    ]
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_vulnerable_road_users_joins_crashes_without_broadcast(spark, example):
    assert "Broadcast" not in get_physical_plan(vulnerable_road_users(spark, example))


@pytest.mark.parametrize("cells", [1, membership.MAX_CELLS])
def test_null_safe_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(membership, "MAX_CELLS", cells)
    df = spark.range(600).select(nullif(col("id") % 300, lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 3 = 0")
    assert collect_sorted(
        membership.null_safe_semi_join(df, keys_df, "key")
    ) == collect_sorted(keys_df)


def test_audit_compares_full_rows_only_for_changed_people(lake, tmp_path):
    people = [
        person(f"p{i}", "c", "10" if i % 2 else None, home_city="X") for i in range(40)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[crash("c")],
        vehicles=[vehicle("1", "c", "10")],
        people=people,
    )
    changes = {
        "home_city": expr("IF(person_id = 'p1', NULL, home_city)"),
        "home_state": expr("IF(person_id = 'p1', 'X', home_state)"),
        "dropped_since": expr("IF(person_id = 'p2', 'X', NULL)"),
    }
    ensure_lake_tables(lake.spark, data_dir, lake.root).wide.rewrite(
        lambda df: df.withColumns(changes)
    )
    with rows_written() as writes:
        assert collect_sorted(audit_wide_table(lake)) == [
            ("p1", 1, 1, 1, 1),
            ("p2", 1, 1, 1, 1),
        ]
    assert max(row_count for _, row_count in writes) == 4


def test_rows_unaffected_by_merge_are_read_without_shuffle(large_scale, tmp_path):
    table = Table(large_scale, str(tmp_path / "table"), ("id",))
    table.replace(large_scale.range(100, numPartitions=1))
    table.merge(large_scale.range(10))
    per_task_df = (
        table.read()
        .withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(collect_list("id"))
    )
    assert list(range(10, 100)) in [ids for _, ids in per_task_df.collect()]


def test_compaction_writes_only_smallest_file_twice(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), ("id",))
    table.replace(spark.range(100, numPartitions=4))
    table.merge(spark.range(95, 105))
    with rows_written() as writes:
        table.fold()
    assert collect_sorted(spark.read.parquet(table.path)) == collect_sorted(
        spark.range(105)
    )
    assert sum(row_count for _, row_count in writes) <= 105 + 25


def test_replace_with_part_writes_only_smallest_file_twice(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.replace(spark.range(-5, 0))
    flagged_df = spark.range(100, numPartitions=4).withColumn("kept", col("id") < 90)
    with rows_written() as writes:
        table.replace_with_part(flagged_df, "kept", lambda _: None)
    assert collect_sorted(spark.read.parquet(table.path)) == collect_sorted(
        spark.range(90)
    )
    assert sum(row_count for _, row_count in writes) <= 100 + 25


def test_reprocess_quarantine_writes_unaffected_wide_rows_only_once(lake, tmp_path):
    people = [
        *(person(f"p{i}", None, None) for i in range(200)),
        person("fixed", None, None, age="abc"),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        people=people,
        value_fixes=[fix(1, "people", "age", None, "abc", "30")],
    )
    ensure_lake_tables(lake.spark, data_dir, lake.root)
    with rows_written() as writes:
        assert reprocess_quarantine(lake.spark, data_dir, lake.root).count() == 201
    assert (
        sum(row_count for path, row_count in writes if path.startswith(lake.wide.path))
        < 210
    )


def test_restart_drill_fails_in_first_task(spark, example):
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        wide_rows_then_failure(read_and_clean_all(spark, example)).first()
