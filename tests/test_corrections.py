"""Tests that corrections are order-independent, idempotent, and safe to rerun after a failure."""

from __future__ import annotations

from pathlib import Path

import pytest

from crashlake.corrections import (
    duckdb_sql,
    monthly_zone,
    quarantine,
    upsert,
    weather_totals,
    wide_table,
)
from crashlake.datasets import CRASH, DATASETS, VEHICLE, read_all_raw, read_updates
from crashlake.plans.clean import read_and_clean_all
from crashlake.plans.merge import load_wide_table, merge_stored_tables
from crashlake.plans.rules import cleaning_rules
from crashlake.quality.staleness import STALE_ROWS, stale_wide_audit
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.stops import SimulatedProcessFailure, stop_after_write
from tests.support.tables import (
    crash,
    fix,
    make_dataframe,
    person,
    update,
    vehicle,
    write_tables,
)


def test_upsert_ignores_older_versions_and_is_idempotent(lake):
    table = lake.report("crashes", CRASH.record_id)
    initial_load = [crash("a", damage="x"), crash("a"), crash("b"), crash("b")]
    table.replace(
        upsert.with_null_version(make_dataframe(lake.spark, CRASH, initial_load))
    )
    newer_df = make_dataframe(
        lake.spark,
        "crash_updates",
        [update(2, crash("a"), made_on_day=5), update(9, crash("c"))],
    )
    older_df = make_dataframe(
        lake.spark,
        "crash_updates",
        [update(3, crash("a", damage="old")), update(1, crash("a"), 5)],
    )
    for batch_df in (newer_df, older_df, newer_df):
        upsert.upsert(table, batch_df)
    stored_df = table.read().select("crash_record_id", "damage", "update_id")
    assert collect_sorted(stored_df) == [
        ("a", None, 2),
        ("b", None, None),
        ("b", None, None),
        ("c", None, 9),
    ]


@pytest.fixture
def corrected(tmp_path):
    return write_tables(
        tmp_path / "tables",
        crashes=[crash("c1"), crash("c2"), crash("spoilt")],
        vehicles=[
            vehicle("7", "c1", "10"),
            vehicle("07", "c1", "11"),
            vehicle("8", "late", "12"),
            vehicle("9", "spoilt", "13"),
            vehicle("6", "c1", "14"),
        ],
        people=[
            *(
                person(f"in {vehicle_id}", None, vehicle_id)
                for vehicle_id in ("10", "11", "12", "13", "14", "15")
            ),
            person("twice", None, "10"),
            person("twice", None, "11"),
            person("rejected", None, "11"),
        ],
        crash_updates=[
            update(1, crash("late")),
            update(2, crash("spoilt")),
            update(3, crash("spoilt", street_no="x")),
        ],
        vehicle_updates=[
            update(1, vehicle("7", "c2", "10")),
            update(2, vehicle("6", "c1", "15")),
        ],
        person_updates=[
            update(1, person("rejected", None, "11", age="abc")),
            update(2, person("new", None, "11")),
        ],
    )


AFTER_CORRECTIONS = [
    ("in 10", "c2"),
    ("in 11", "c1"),
    ("in 12", "late"),
    ("in 13", None),
    ("in 14", None),
    ("in 15", "c1"),
    ("new", "c1"),
    ("twice", "c1"),
    ("twice", "c2"),
]

GENERAL_FIXES = [("abc", "30"), ("abc", "31"), ("xyz", "40"), ("7", "8")]


def test_upserted_crashes_are_readable_as_plain_parquet(lake, corrected):
    upsert.upsert_crashes(lake.spark, corrected, lake.root)
    df = lake.spark.read.parquet(lake.report("current_crashes").path).select(
        "crash_record_id", "update_id"
    )
    assert collect_sorted(df) == [
        ("c1", None),
        ("c2", None),
        ("late", 1),
        ("spoilt", 3),
    ]


def test_rejected_updates_are_readable_as_plain_parquet(lake, corrected):
    wide_table.refresh_wide_table(lake.spark, corrected, lake.root)
    df = lake.spark.read.parquet(lake.rejected_updates(CRASH).path)
    assert collect_sorted(df.select("crash_record_id", "quarantine_reason")) == [
        ("spoilt", "street_no is no integer")
    ]


def refresh_and_collect(lake, data_dir):
    wide_df = wide_table.refresh_wide_table(lake.spark, data_dir, lake.root)
    return collect_sorted(wide_df.select("person_id", "crash_record_id_cv"))


def test_refresh_recovers_from_failure_and_is_idempotent(lake, corrected):
    load_wide_table(read_all_raw(lake.spark, corrected), lake)
    with stop_after_write(lake.clean(VEHICLE).path), pytest.raises(
        SimulatedProcessFailure
    ):
        refresh_and_collect(lake, corrected)
    assert refresh_and_collect(lake, corrected) == AFTER_CORRECTIONS
    assert refresh_and_collect(lake, corrected) == AFTER_CORRECTIONS
    quarantine_tables = [
        lake.quarantine(dataset.updates_table, dataset.record_id)
        for dataset in DATASETS
    ]
    assert [table.read().count() for table in quarantine_tables] == [1, 0, 1]


def test_corrections_are_reapplied_after_reload(lake, corrected):
    refresh_and_collect(lake, corrected)
    load_wide_table(read_all_raw(lake.spark, corrected), lake)
    assert refresh_and_collect(lake, corrected) == AFTER_CORRECTIONS


def test_audit_reports_stale_wide_table_rows(lake, corrected):
    assert collect_sorted(stale_wide_audit(lake.spark, corrected, lake.root)) == [
        *((f"in {vehicle_id}", 1, 1, 1, 1) for vehicle_id in (10, 12, 13, 14, 15)),
        ("new", 0, 1, 0, 1),
        ("rejected", 1, 0, 1, 0),
        ("twice", 2, 2, 1, 1),
    ]
    stale_df = lake.report(STALE_ROWS).read().filter("person_id = 'in 10'")
    assert collect_sorted(stale_df.select("crash_record_id_cv", "staleness")) == [
        ("c1", "obsolete"),
        ("c2", "missing"),
    ]
    merge_stored_tables(lake)
    assert stale_wide_audit(lake.spark, "unread", lake.root).isEmpty()


@pytest.mark.parametrize("stopped_at", ["clean/people", "quarantine/people", "wide"])
def test_reprocess_quarantine_releases_fixed_rows_exactly_once_after_failure(
    lake, tmp_path, stopped_at
):
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[crash("c", street_no=None)],
        vehicles=[vehicle("1-A", "c", "10")],
        people=[
            person("waiting", "c", "10", age="7"),
            *[person("general", "c", None, age="abc")] * 2,
            *(
                person(person_id, "c", None, age="abc")
                for person_id in ("own fix", "cleared", "no chain")
            ),
        ],
        value_fixes=[
            fix(1, "vehicle", "crash_unit_id", "1-A", "1-A", "1"),
            fix(2, "people", "age", "own fix", "abc", "20"),
            fix(3, "people", "age", "cleared", "abc", None),
            fix(4, "people", "age", "no chain", "abc", "xyz"),
            *(
                fix(fix_id, "people", "age", None, *values)
                for fix_id, values in enumerate(GENERAL_FIXES, 5)
            ),
        ],
    )
    load_wide_table(read_all_raw(lake.spark, data_dir), lake)

    def reprocess():
        df = quarantine.reprocess_quarantine(
            lake.spark, data_dir, lake.root, cleaning_rules({CRASH: {"street_no": 0}})
        )
        return collect_sorted(df.select("person_id", "age", "crash_unit_id"))

    with stop_after_write(lake.folder(stopped_at)), pytest.raises(
        SimulatedProcessFailure
    ):
        reprocess()
    expected = [
        ("cleared", None, None),
        *[("general", 31.0, None)] * 2,
        ("own fix", 20.0, None),
        ("waiting", 7.0, 1),
    ]
    assert reprocess() == expected
    quarantined_df = (
        lake.quarantine("people").read().select("person_id", "age", "quarantine_reason")
    )
    assert collect_sorted(quarantined_df) == [("no chain", "abc", "age is no number")]


def test_weather_totals_are_correct_after_overlapping_batches_and_failure(
    lake, awkward
):
    weather = weather_totals.WeatherTotals(lake)
    weather.start(read_and_clean_all(lake.spark, awkward))
    assert weather.totals.read().filter("difference != 0").count() == 0

    updates_df = read_updates(lake.spark, awkward, CRASH)
    weather.correct(updates_df.filter("update_id > 100"))
    with stop_after_write(lake.state("weather_movements").path), pytest.raises(
        SimulatedProcessFailure
    ):
        weather.correct(updates_df.filter("update_id > 50"))
    assert_matches_sql(
        weather.correct(updates_df), duckdb_sql.REFRESH_REPORT_TOTALS, awkward
    )
    assert_matches_sql(
        weather.correct(updates_df), duckdb_sql.REFRESH_REPORT_TOTALS, awkward
    )


def test_year_reload_drops_empty_month_partitions_and_preserves_other_files(
    lake, tmp_path
):
    def make_crash(crash_id, month):
        return crash(crash_id, crash_date=f"{month}-01T00:00:00")

    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[
            make_crash("moves", "2022-03"),
            make_crash("stays", "2023-01"),
            crash("undated", crash_date="2022-x"),
        ],
        crash_updates=[
            update(1, make_crash("moves", "2022-04")),
            update(2, make_crash("stays", "2023-02")),
        ],
    )

    def reload():
        return collect_sorted(
            monthly_zone.reload_year_partitions(
                lake.spark, data_dir, lake.root, year=2022
            )
        )

    def get_other_partition_mtimes():
        files = Path(lake.folder("raw_by_month")).rglob("*.parquet")
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if "year=2022" not in file.parts
        }

    expected = [
        ("2022-04", 1, 1, 1, 0),
        ("2023-01", 1, 1, 0, 0),
        ("unknown", 1, 1, 0, 0),
    ]
    assert reload() == expected
    mtimes_before = get_other_partition_mtimes()
    assert reload() == expected
    assert get_other_partition_mtimes() == mtimes_before
    assert len(mtimes_before) == 2
