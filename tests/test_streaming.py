"""Tests for streaming jobs. A failure between a micro-batch's write and commit must not lose or duplicate rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, lit

from crashlake.datasets import CRASH, PEOPLE, VEHICLE
from crashlake.jobs import discover_package_jobs
from crashlake.lake import Lake
from crashlake.session import map_concurrently
from crashlake.sources.tables import Table
from crashlake.streaming import duckdb_sql, ingest, records, totals
from crashlake.streaming.runner import NonAppendOnlyInputError
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.plans import get_physical_plan
from tests.support.stops import stop_after_write
from tests.support.tables import (
    crash,
    make_dataframe,
    person,
    make_response,
    update,
    vehicle,
    write_tables,
)

TABLE_BY_STREAM = {
    "stream_land_pages": "raw/people.parquet",
    "stream_clean_vehicles": "clean/vehicle",
    "stream_wide_table": "wide",
    "stream_crash_vehicle_match": "reports/crash_vehicle_matches",
    "stream_latest_people": "reports/latest_people",
    "stream_hourly_injuries": "reports/hourly_injuries",
    "stream_dashboard": "reports/dashboard",
    "stream_corrections": "wide/_changes",
}


@pytest.mark.parametrize("name", discover_package_jobs("streaming"))
def test_stream_resumes_from_checkpoint_after_second_batch_fails(lake, awkward, name):
    job = discover_package_jobs("streaming")[name]
    table_path = lake.folder(TABLE_BY_STREAM[name])
    with stop_after_write(table_path, occurrence=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(lake.spark, awkward, lake.root)
    (commits_dir,) = Path(lake.folder("checkpoints")).glob("*/commits")
    assert [path.name for path in commits_dir.glob("[0-9]*")] == ["0"]

    assert_matches_sql(
        job(lake.spark, awkward, lake.root), getattr(duckdb_sql, name.upper()), awkward
    )
    assert len(list(commits_dir.glob("[0-9]*"))) == 3


def test_vehicles_are_deduplicated_after_cleaning_and_rejects_are_quarantined_intact(
    lake, tmp_path
):
    invalid_vehicle = vehicle("2-A", "c", "8", towed_to="the yard")
    duplicates = [
        vehicle("1", "c", "7", make="UNKNOWN"),
        vehicle("01", "c", "7.0", towed_to="elsewhere"),
    ]
    tables = write_tables(
        tmp_path / "tables",
        vehicles=[*duplicates * 20, invalid_vehicle, vehicle("1", "c", "7", make="")],
    )
    clean_df = ingest.stream_clean_vehicles(lake.spark, tables, lake.root)

    assert collect_sorted(clean_df.select("crash_unit_id", "vehicle_id", "make")) == [
        (1, 7.0, ""),
        (1, 7.0, "UNKNOWN"),
    ]
    quarantined_df = (
        lake.quarantine("vehicle")
        .read()
        .select("crash_unit_id", "towed_to", "quarantine_reason")
    )
    assert collect_sorted(quarantined_df) == [
        ("2-A", "the yard", "crash_unit_id is no integer")
    ]


def test_late_arriving_files_update_hourly_aggregates(lake, tmp_path):
    def append_crashes(*crashes):
        make_dataframe(lake.spark, CRASH, crashes).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "crashes.parquet"))

    def run_stream():
        return collect_sorted(
            totals.stream_hourly_injuries(
                lake.spark, str(tmp_path), lake.root, batches=2
            )
        )

    january = datetime(2023, 1, 1, 8)
    june = datetime(2023, 6, 1, 12)
    original_crash = crash("a", crash_date="2023-01-01T08:10:00", injuries_total="1")
    append_crashes(original_crash)
    append_crashes(crash("b"))
    assert run_stream() == [(january, None, 1, 1), (june, None, 1, 0)]

    append_crashes(
        original_crash | {"injuries_total": "3"},
        crash("c", crash_date="2023-01-01T08:59:59"),
    )
    assert run_stream() == [(january, None, 2, 3), (june, None, 1, 0)]
    assert not Path(lake.folder("inbox")).exists()
    assert (
        lake.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def make_input_batch(batch_id):
    """Build a batch with one new record per table. The person update sets the age."""
    crash_record = crash(f"c{batch_id}", injuries_total=str(batch_id))
    vehicle_record = vehicle(str(batch_id), f"c{batch_id}", str(batch_id))
    person_record = person(f"p{batch_id}", f"c{batch_id}", str(batch_id), sex="F")
    return {
        "crashes": [crash_record],
        "vehicles": [vehicle_record],
        "people": [person_record],
        "crash_updates": [update(batch_id, crash_record)],
        "vehicle_updates": [update(batch_id, vehicle_record)],
        "person_updates": [update(batch_id, person_record | {"age": "9"})],
        "feed_pages": [
            make_response(
                batch_id,
                "vehicle",
                batch_id,
                [vehicle_record | {f"new_{batch_id}": "x"}],
            )
        ],
    }


EXPECTED_AFTER_TWO_BATCHES = {
    "stream_land_pages": ("response_id, record_id", [(1, "1"), (2, "2")]),
    "stream_clean_vehicles": ("crash_unit_id", [(1,), (2,)]),
    "stream_wide_table": (
        "person_id, crash_record_id_cv",
        [("p1", "c1"), ("p2", "c2")],
    ),
    "stream_crash_vehicle_match": (
        "crash_record_id, crash_unit_id",
        [("c1", "1"), ("c2", "2")],
    ),
    "stream_latest_people": ("person_id, update_count", [("p1", 1), ("p2", 1)]),
    "stream_hourly_injuries": ("crash_count, injuries_total", [(2, 3)]),
    "stream_dashboard": (
        "sum(total) FILTER (WHERE category = 'F'), max(total)",
        [(2, 3)],
    ),
    "stream_corrections": (
        "person_id, age, crash_record_id_cv",
        [("p1", 9.0, "c1"), ("p2", 9.0, "c2")],
    ),
}


@pytest.mark.parametrize("start", ["plain table", "appended table", "single file"])
def test_all_streams_process_new_source_rows(spark, tmp_path, start):
    def write_batch(batch_id):
        def write_table(name):
            table = Table(spark, f"{tmp_path}/{name}.parquet")
            df = make_dataframe(spark, name, make_input_batch(batch_id)[name])
            return (
                table.replace(df)
                if (start, batch_id) == ("plain table", 1)
                else table.append(df, str(batch_id))
            )

        if start == "single file":
            batches = [make_input_batch(i) for i in range(1, batch_id + 1)]
            write_tables(
                tmp_path,
                **{
                    name: [batch[name][0] for batch in batches]
                    for name in make_input_batch(batch_id)
                },
            )
        else:
            map_concurrently(spark, write_table, make_input_batch(batch_id))

    def run_stream(name):
        result = discover_package_jobs("streaming")[name](
            spark, str(tmp_path), str(tmp_path / name), batches=1
        )
        return collect_sorted(
            result.selectExpr(*EXPECTED_AFTER_TWO_BATCHES[name][0].split(", "))
        )

    for batch_id in (1, 2):
        write_batch(batch_id)
        results = map_concurrently(
            spark, run_stream, discover_package_jobs("streaming")
        )
    assert results == {
        name: rows for name, (_, rows) in EXPECTED_AFTER_TWO_BATCHES.items()
    }


def test_new_columns_in_ingested_pages_propagate_to_clean_table(lake, tmp_path):
    for batch_id in (1, 2):
        pages = make_dataframe(
            lake.spark, "feed_pages", make_input_batch(batch_id)["feed_pages"]
        )
        Table(lake.spark, f"{tmp_path}/feed_pages.parquet").append(pages, str(batch_id))
        ingest.stream_land_pages(lake.spark, str(tmp_path), lake.root, batches=1)
        clean_df = ingest.stream_clean_vehicles(
            lake.spark, lake.folder("raw"), lake.root, batches=1
        )
        lake.raw(VEHICLE).rewrite()
    assert collect_sorted(clean_df.select("crash_unit_id", "new_1", "new_2")) == [
        (1, "x", None),
        (2, None, "x"),
    ]


def test_wide_table_stream_keeps_unknown_people_columns_and_rejects_rewritten_input(
    lake, tmp_path
):
    source = Lake.at(lake.spark, str(tmp_path / "source"))
    for dataset in (CRASH, VEHICLE, PEOPLE):
        df = make_dataframe(lake.spark, dataset, make_input_batch(1)[dataset.table])
        source.raw(dataset).replace(
            df.withColumn("shoe size", lit("9")) if dataset == PEOPLE else df
        )
    ingest.stream_wide_table(lake.spark, source.folder("raw"), lake.root)
    assert collect_sorted(lake.wide.read().select("person_id", "shoe size")) == [
        ("p1", "9")
    ]

    source.raw(PEOPLE).rewrite()
    with pytest.raises(NonAppendOnlyInputError, match="rewritten"):
        ingest.stream_wide_table(lake.spark, source.folder("raw"), lake.root)


def test_large_batch_join_does_not_shuffle_bucketed_pairs(large_scale, tmp_path):
    ids = large_scale.range(100).selectExpr("double(id) AS vehicle_id")
    pairs = ingest.write_bucketed_pairs(
        ids.toDF("vehicle_id_cv"), Lake.at(large_scale, str(tmp_path)), "pairs"
    )
    matched_df = ingest.lookup_pairs(ids.filter("vehicle_id < 3"), pairs)
    assert "Bucketed: true" in get_physical_plan(matched_df)
    assert collect_sorted(matched_df) == [(0.0,), (1.0,), (2.0,)]


@pytest.mark.parametrize(
    ("people", "buckets"), [(1, 1), (ingest.MAX_LOOKUP_IDS + 1, 8)]
)
def test_lookup_prunes_buckets_by_vehicle_id(large_scale, tmp_path, people, buckets):
    ids = large_scale.range(2000).selectExpr("double(id) AS vehicle_id")
    pairs = ingest.write_bucketed_pairs(
        ids.toDF("vehicle_id_cv"), Lake.at(large_scale, str(tmp_path)), "pairs"
    )
    matched_df = ingest.lookup_pairs(ids.filter(f"vehicle_id < {people}"), pairs)
    assert f"SelectedBucketsCount: {buckets} out of 8" in get_physical_plan(matched_df)
    assert collect_sorted(matched_df) == [(float(i),) for i in range(people)]


def test_latest_people_table_is_readable_as_plain_parquet(lake, tmp_path):
    versions = [
        update(1, person("p", None, "1")),
        update(2, person("p", None, "2"), made_on_day=1),
    ]
    for version_count in (1, 2):
        tables = write_tables(
            tmp_path / "tables", person_updates=versions[:version_count]
        )
        records.stream_latest_people(lake.spark, tables, lake.root, batches=1)
    parquet_df = lake.spark.read.parquet(
        records.get_latest_versions_table(lake, PEOPLE).path
    )
    assert collect_sorted(
        parquet_df.select("person_id", "vehicle_id", "update_count")
    ) == [("p", "2", 2)]


def test_crash_id_that_becomes_skewed_is_distributed_across_tasks(lake, tmp_path):
    tables = write_tables(tmp_path / "tables", crashes=[crash("c")])
    records.stream_crash_vehicle_match(lake.spark, tables, lake.root, batches=1)
    write_tables(
        tmp_path / "tables",
        crashes=[crash("c")],
        vehicles=[vehicle(str(n), "c", None) for n in range(400)],
    )
    matches = records.stream_crash_vehicle_match(
        lake.spark, tables, lake.root, batches=1
    )
    rows_per_task = [
        count
        for _, count in collect_sorted(
            matches.select(input_file_name().alias("file")).groupBy("file").count()
        )
    ]
    assert sum(rows_per_task) == 400
    assert max(rows_per_task) < 200
