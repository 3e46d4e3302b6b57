"""Tests for the batch load: stage outputs, reruns and recovery after an interruption."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from crashlake.datasets import CRASH, DATASETS, PEOPLE, VEHICLE, read_all_raw
from crashlake.operators.columns import SchemaError
from crashlake.plans import clean, documents, etl, extract, land, merge, publish
from crashlake.plans.restart_drill import (
    INJECTED_FAILURE_MESSAGE,
    wide_rows_then_failure,
)
from crashlake.plans.rules import STANDARD_RULES, cleaning_rules
from tests.support.compare import collect_sorted
from tests.support.plans import (
    get_physical_plan,
    get_scanned_columns,
    scans_while_writing,
)
from tests.support.stops import stop_during_write
from tests.support.tables import (
    crash,
    make_dataframe,
    person,
    make_response,
    vehicle,
    write_tables,
)
from tests.support.worked_example import (
    EXPECTED_PERSON_CRASH_PAIRS,
    CRASHES,
    PEOPLE_RECORDS,
    TABLES,
    VEHICLES,
)


def collect_person_crash_pairs(wide_df):
    return collect_sorted(wide_df.select("person_id", "crash_record_id_cv"))


def list_lake_folders(lake):
    return {path.name for path in Path(lake.root).iterdir()}


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def test_cleaning_summary_accounts_for_every_raw_row(lake, example):
    assert collect_sorted(clean.clean_all_datasets(lake.spark, example, lake.root)) == [
        ("crash", "kept", 3),
        ("crash", "no_direction", 1),
        ("people", "kept", 7),
        ("vehicle", "bad_year", 2),
        ("vehicle", "kept", 5),
        ("vehicle", "no_plate_state", 1),
        ("vehicle", "no_unit_type", 1),
        ("vehicle", "not_a_vehicle", 1),
    ]
    assert [(df.count(), len(df.columns)) for df in lake.read_clean().values()] == [
        (3, 24),
        (5, 20),
        (7, 17),
    ]


def test_cleaning_rules_can_be_overridden(spark):
    rules = cleaning_rules(
        {VEHICLE: {"make": "?"}},
        latest_model_year=2025,
        excluded_unit_types=["PEDESTRIAN"],
    )
    clean_df = rules[VEHICLE].clean(make_dataframe(spark, VEHICLE, VEHICLES))
    assert collect_sorted(clean_df.select("crash_unit_id", "make")) == [
        (unit_id, "?") for unit_id in (1, 3, 4, 5, 7, 10)
    ]


def test_invalid_rows_are_quarantined_with_all_columns_and_reasons(lake):
    crashes = [
        crash("fine"),
        crash("bad", street_no=None, crash_hour="5 PM", latitude="33.0"),
        crash("filtered first", street_no=None, street_direction=None),
    ]
    assert (
        clean.write_clean_table(
            make_dataframe(lake.spark, CRASH, crashes), CRASH, lake
        ).count()
        == 1
    )
    (rejected,) = lake.quarantine("crash").read().collect()
    assert (rejected.crash_record_id, rejected.crash_hour, rejected.latitude) == (
        "bad",
        "5 PM",
        "33.0",
    )
    assert (
        rejected.quarantine_reason
        == "street_no is no integer; crash_hour is no integer"
    )


@pytest.mark.parametrize(
    ("dataset", "dropped"), [(CRASH, "latitude"), (VEHICLE, "towed_to")]
)
def test_dropping_missing_column_raises_schema_error(spark, dataset, dropped):
    with pytest.raises(SchemaError, match=dropped):
        STANDARD_RULES[dataset].clean(make_dataframe(spark, dataset, []).drop(dropped))


def test_people_cleaning_allows_missing_drop_columns_and_keeps_unknown_columns(lake):
    people_df = make_dataframe(lake.spark, PEOPLE, PEOPLE_RECORDS).drop("zipcode")
    clean_df = clean.write_clean_table(
        people_df.withColumns({"new.key": lit("07"), "_id": lit("x")}), PEOPLE, lake
    )
    assert clean_df.first()["new.key"] == "07"
    assert "_id" not in clean_df.columns


def test_cleaning_avoids_shuffle_and_prunes_columns(spark, example):
    vehicles_df = clean.read_and_clean(spark, example, VEHICLE)
    assert "Exchange" not in get_physical_plan(vehicles_df)
    assert "IsNotNull(lic_plate_state)" in get_physical_plan(vehicles_df)
    assert get_scanned_columns(vehicles_df) == [set(vehicles_df.columns)]


def test_period_filter_is_pushed_down_to_scan(spark, example):
    crashes_df = read_all_raw(spark, example)[CRASH].filter(
        extract.STANDARD_PERIOD.contains("crash_date")
    )
    assert "GreaterThanOrEqual(crash_date,2023-01-01T00:00:00)" in get_physical_plan(
        crashes_df
    )


def test_quality_gate_does_not_overwrite_table_of_failing_dataset(
    lake, example, tmp_path
):
    clean.strict_load_gate(lake.spark, example, lake.root)
    next_batch_dir = write_tables(
        tmp_path / "later",
        crashes=[crash("new")],
        people=[person("p", "new", "1", age="abc")],
    )
    results_df = clean.strict_load_gate(lake.spark, next_batch_dir, lake.root)
    blocked_df = results_df.filter("NOT published").drop("published")
    assert collect_sorted(blocked_df) == [
        ("people", "age", 1, 1),
        ("people", "vehicle_id", 1, 0),
    ]
    assert [df.count() for df in lake.read_clean().values()] == [1, 0, 7]


def test_missing_column_in_any_dataset_prevents_all_clean_writes(lake, example):
    raw_dfs = read_all_raw(lake.spark, example)
    raw_dfs[PEOPLE] = raw_dfs[PEOPLE].drop("injury_classification")
    with pytest.raises(SchemaError, match="injury_classification"):
        clean.write_clean_tables(raw_dfs, lake)
    assert not Path(lake.root).exists()


def test_people_join_to_crashes_only_through_clean_vehicles(lake, example):
    assert (
        collect_person_crash_pairs(
            merge.build_wide_table(lake.spark, example, lake.root)
        )
        == EXPECTED_PERSON_CRASH_PAIRS
    )
    assert len(lake.wide.read().columns) == 17 + 24 + 20
    assert list_lake_folders(lake) == {"clean", "quarantine", "wide"}


def test_column_name_collision_fails_before_any_join(spark, example):
    clean_dfs = clean.read_and_clean_all(spark, example)
    clean_dfs[PEOPLE] = clean_dfs[PEOPLE].withColumn("Make", lit("x"))
    with pytest.raises(SchemaError, match="collide: make"):
        merge.wide_rows(clean_dfs)


def test_full_load_overwrites_existing_data_and_propagates_new_columns(lake, tmp_path):
    pages = [
        make_response(
            1, "crash", 0, [record | {"not_requested": "x"} for record in CRASHES]
        ),
        make_response(
            2, "vehicle", 0, [record | {"battery_i": "Y"} for record in VEHICLES]
        ),
        make_response(
            3,
            "people",
            0,
            [
                *PEOPLE_RECORDS,
                person("other year", "c1", "10", crash_date="2024-01-01T00:00:00"),
            ],
        ),
    ]
    previous_batch_dir = write_tables(
        tmp_path / "earlier",
        feed_pages=[make_response(1, "people", 5, [person("gone", "c1", "10")])],
    )
    etl.etl_end_to_end(lake.spark, previous_batch_dir, lake.root)
    wide_df = etl.etl_end_to_end(
        lake.spark, write_tables(tmp_path / "now", feed_pages=pages), lake.root
    )

    assert collect_person_crash_pairs(wide_df) == EXPECTED_PERSON_CRASH_PAIRS
    assert lake.wide.read().filter("battery_i = 'Y'").count() == 4
    assert lake.raw(CRASH).read().schema == CRASH.schema


def test_landing_appends_new_downloads_and_quarantines_malformed_files(lake, tmp_path):
    # The truncated response body is synthetic test data.
    first_pages = [
        make_response(1, "crash", 0, [crash("a")], minute=1),
        make_response(2, "crash", 1, '[{"crash_record_id": "b"}, {'),
    ]
    second_pages = [
        make_response(3, "crash", 0, [crash("a", intake_channel="app")], minute=9)
    ]
    for name, pages in (("first", first_pages), ("second", second_pages)):
        land.land_raw_zone(
            lake.spark,
            write_tables(tmp_path / name, feed_pages=pages),
            lake.root,
            batches=1,
        )

    assert collect_sorted(
        lake.raw(CRASH).read().select("crash_record_id", "intake_channel")
    ) == [("a", None), ("a", "app")]
    assert lake.staging(CRASH).read().count() == 1
    assert lake.quarantine("crash_files").read().count() == 1
    assert clean.read_and_clean(lake.spark, lake.folder("raw"), CRASH).count() == 2


def test_distinct_downloads_in_same_minute_are_each_landed_once(lake, tmp_path):
    for crash_id in ("a", "b", "a"):
        pages = [make_response(1, "crash", 0, [crash(crash_id)])]
        land.land_raw_zone(
            lake.spark,
            write_tables(tmp_path / crash_id, feed_pages=pages),
            lake.root,
            batches=1,
        )
    assert collect_sorted(lake.raw(CRASH).read().select("crash_record_id")) == [
        ("a",),
        ("b",),
    ]


def test_compaction_is_idempotent_and_accumulates_duplicate_counts(lake):
    crashes_df = make_dataframe(
        lake.spark, CRASH, [crash("a"), crash("a"), crash("a", damage=""), crash("b")]
    )
    lake.raw(CRASH).append(crashes_df, "first")
    first_result = collect_sorted(land.compact_raw(lake, CRASH))
    assert [row[-1] for row in first_result] == [2, 1, 1]
    assert collect_sorted(land.compact_raw(lake, CRASH)) == first_result
    lake.raw(CRASH).append(crashes_df, "second")
    assert [row[-1] for row in collect_sorted(land.compact_raw(lake, CRASH))] == [
        4,
        2,
        2,
    ]


def test_interrupted_load_resumes_without_duplicating_rows_or_rerunning_stages(
    lake, example
):
    raw_dfs = read_all_raw(lake.spark, example)
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        etl.append_load(
            raw_dfs, lake, "night", keep_wide_table=True, merged=wide_rows_then_failure
        )
    assert Path(lake.wide.path).exists()
    assert not lake.wide.exists()
    clean_files = sorted(Path(lake.folder("clean")).rglob("*.parquet"))

    etl.append_load(raw_dfs, lake, "night", keep_wide_table=True)
    assert collect_person_crash_pairs(lake.wide.read()) == EXPECTED_PERSON_CRASH_PAIRS
    assert [lake.raw(dataset).read().count() for dataset in DATASETS] == [
        len(rows) for rows in TABLES.values()
    ]
    assert sorted(Path(lake.folder("clean")).rglob("*.parquet")) == clean_files
    assert list_lake_folders(lake) == {"raw", "clean", "quarantine", "wide", "runs"}


def test_task_failure_during_wide_table_write_preserves_previous_table(
    lake, example, tmp_path
):
    etl.etl_append(lake.spark, example, lake.root)
    incremental_dfs = read_all_raw(
        lake.spark, write_tables(tmp_path / "more", people=[person("p8", "c1", "10")])
    )
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        etl.append_load(incremental_dfs, lake, "night", merged=wide_rows_then_failure)
    assert (
        collect_person_crash_pairs(lake.spark.read.parquet(lake.wide.path))
        == EXPECTED_PERSON_CRASH_PAIRS
    )
    etl.append_load(incremental_dfs, lake, "night")
    assert collect_person_crash_pairs(lake.wide.read()) == [
        *EXPECTED_PERSON_CRASH_PAIRS,
        ("p8", "c1"),
    ]


def test_merge_and_publish_reuse_existing_clean_tables(lake, example):
    clean.clean_all_datasets(
        lake.spark, example, lake.root, cleaning_rules(latest_model_year=2025)
    )
    clean_files = list_parquet_files(lake.folder("clean"))
    assert ("p6", "c4") in collect_person_crash_pairs(
        merge.build_wide_table(lake.spark, "unread", lake.root)
    )
    published_df = publish.publish_clean_tables(lake.spark, "unread", lake.root)
    assert collect_sorted(published_df.groupBy("dataset").count()) == [
        ("crash", 3),
        ("people", 7),
        ("vehicle", 6),
    ]
    assert list_parquet_files(lake.folder("clean")) == clean_files


def test_column_name_collision_fails_merge_before_any_write(lake, example):
    clean.write_clean_table(
        make_dataframe(lake.spark, PEOPLE, PEOPLE_RECORDS).withColumn("make", lit("x")),
        PEOPLE,
        lake,
    )
    files_before = list_parquet_files(lake.root)
    with pytest.raises(SchemaError, match="collide: make"):
        merge.build_wide_table(lake.spark, example, lake.root)
    assert list_parquet_files(lake.root) == files_before


def test_cleaning_scans_each_raw_table_once(lake, example):
    with scans_while_writing(example) as scans:
        summary_df = clean.clean_all_datasets(lake.spark, example, lake.root)
    assert (len(scans), summary_df.inputFiles()) == (3, [])


def test_interrupted_compaction_resumes_without_data_loss(lake, example):
    lake.raw(CRASH).append(
        make_dataframe(lake.spark, CRASH, [crash("a"), crash("a"), crash("b")]), "first"
    )
    with stop_during_write(lake.raw(CRASH).path), pytest.raises(
        PySparkException, match="Stopped"
    ):
        land.compact_raw_zone(lake.spark, example, lake.root)
    compacted_df = land.compact_raw_zone(lake.spark, example, lake.root).filter(
        "dataset = 'crash'"
    )
    assert collect_sorted(compacted_df.select("record_id", "copies")) == [
        ("a", 2),
        ("b", 1),
    ]


def test_capped_extract_keeps_lowest_ids_and_flags_truncation(lake, example):
    extract_df = extract.capped_year_extract(lake.spark, example, lake.root, cap=4)
    assert collect_sorted(extract_df.filter("dataset = 'vehicle'")) == [
        ("vehicle", unit_id, True) for unit_id in ("1", "10", "2", "3")
    ]
    assert (
        collect_sorted(extract_df.filter("dataset = 'crash'").select("truncated"))
        == [(False,)] * 4
    )
    assert (
        lake.spark.read.parquet(lake.folder("extracts", "people")).schema
        == PEOPLE.schema
    )


def test_documents_are_written_as_json(lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        crashes=[crash("Žižka"), crash("Žižka"), crash("alone")],
        vehicles=[
            vehicle("2", "Žižka", None),
            vehicle("1", "Žižka", "7"),
            vehicle("1", "Žižka", "7.0"),
        ],
        people=[
            person("p", "Žižka", "7"),
            person("p", "Žižka", "7"),
            person("q", "Žižka", None),
        ],
    )
    documents.crash_documents(lake.spark, data_dir, lake.root)
    files = Path(lake.folder("exports", "crash_documents")).glob("part-*")
    exported_docs = [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(exported_docs, key=lambda document: document["crash_record_id"]) == [
        {"crash_record_id": "alone", "person_count": 0, "units": []},
        {
            "crash_record_id": "Žižka",
            "person_count": 2,
            "units": [
                {
                    "crash_unit_id": "1",
                    "unit_type": "DRIVER",
                    "vehicle_id": 7.0,
                    "occupants": 1,
                },
                {
                    "crash_unit_id": "2",
                    "unit_type": "DRIVER",
                    "vehicle_id": None,
                    "occupants": 0,
                },
            ],
        },
    ]
