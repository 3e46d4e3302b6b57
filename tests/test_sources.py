"""Tests for the portal, JSON file and relational sources. Hosts, credentials and malformed bodies are synthetic."""

from __future__ import annotations

import json
import logging
import uuid
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from crashlake.datasets import CRASH
from crashlake.functions.times import Period
from crashlake.plans import duckdb_sql
from crashlake.plans.extract import download_folder, extract
from crashlake.plans.land import land_files
from crashlake.plans.publish import (
    copy_raw_to_table,
    publish_clean_tables,
    publish_report_table,
)
from crashlake.session import create_small_dataframe
from crashlake.sources import live_portal
from crashlake.sources.json_files import (
    MAX_KEYS_PER_BODY,
    DownloadFolder,
    InvalidFileError,
    read_records,
    scan_json_arrays,
)
from crashlake.sources.live_portal import HttpGet, LivePortal, PageFetcher
from crashlake.sources.portal import RecordedPortal, Request, download, missing_pages
from crashlake.sources.relational import (
    JdbcStore,
    JdbcPartitioning,
    get_catalog_store,
    get_configured_store,
)
from tests.support.compare import assert_matches_sql, collect_sorted
from tests.support.fake_portal import FakePortal
from tests.support.tables import crash, make_dataframe, make_response


def make_recorded_portal(spark, *responses):
    return RecordedPortal(make_dataframe(spark, "feed_pages", responses))


def collect_crash_ids(records):
    return [
        row[2]
        for row in collect_sorted(
            records.select("page_no", "record_no", "record.crash_record_id")
        )
    ]


def test_download_uses_latest_valid_response_per_page(spark):
    portal = make_recorded_portal(
        spark,
        make_response(1, "crash", 0, [crash("old")], minute=1),
        make_response(3, "crash", 0, [crash("newest")], minute=2),
        make_response(2, "crash", 0, [crash("tied")], minute=2),
        make_response(4, "crash", 0, '[{"crash_record_id": "cut', minute=3),
        make_response(5, "crash", 0, [crash("refused")], status=500, minute=4),
        make_response(6, "crash", 1, None, status=None),
        make_response(7, "people", 0, [{"person_id": "not asked for"}]),
    )
    result = download(portal, [Request("crash")])
    assert collect_crash_ids(result.records) == ["newest"]
    assert collect_sorted(missing_pages(result.pages)) == [("crash", 1, 1, 1, 0)]


def test_request_applies_projection_period_filter_and_limit(spark):
    out_of_range_crash = crash("early", crash_date="2022-12-31T23:59:59")
    portal = make_recorded_portal(
        spark,
        make_response(1, "crash", 10, [crash("c"), crash("d")]),
        make_response(2, "crash", 9, [out_of_range_crash, crash("a"), crash("b")]),
    )
    records = download(
        portal, [Request("crash", ("crash_record_id",), Period.year(2023), limit=3)]
    ).records
    assert collect_crash_ids(records) == ["a", "b", "c"]
    assert all(row.record.keys() == {"crash_record_id"} for row in records.collect())


def test_extract_does_not_reuse_files_from_previous_run(lake):
    pages = make_response(1, "crash", 0, [crash("Žižka")]), make_response(
        2, "crash", 99, [crash("b")]
    )
    extract(make_recorded_portal(lake.spark, *pages), lake)
    files = Path(lake.folder("downloads")).glob("dataset=crash/*/part-*")
    records = [
        record for file in files for record in json.loads(file.read_text("utf-8"))
    ]
    assert sorted(record["crash_record_id"] for record in records) == ["b", "Žižka"]

    extract(
        make_recorded_portal(
            lake.spark, make_response(3, "crash", 0, None, status=503)
        ),
        lake,
    )
    assert [files.count() for files in download_folder(lake).shelves("crash")] == [0]
    assert collect_sorted(
        lake.report("missing_pages").read().select("dataset", "page_no")
    ) == [("crash", 0)]


def test_large_page_is_split_into_files_of_bounded_size(spark, tmp_path):
    page = make_response(1, "people", 0, [{"person_id": str(i)} for i in range(20_000)])
    folder = DownloadFolder(spark, str(tmp_path), bytes_per_file=100_000)
    folder.write_records(
        download(make_recorded_portal(spark, page), [Request("people")])
    )
    bodies = [file.read_text() for file in tmp_path.glob("dataset=people/*/part-*")]
    assert sum(len(json.loads(body)) for body in bodies) == 20_000
    assert max(map(len, bodies)) < 100_100


def test_files_are_written_per_partition_and_ingested_in_batches(lake):
    pages = make_dataframe(
        lake.spark,
        "feed_pages",
        [make_response(n, "crash", n, [crash(f"c{n}")]) for n in range(12)],
    )
    folder = DownloadFolder(lake.spark, lake.folder("downloads"), tasks_per_shelf=2)
    folder.write_responses(pages.repartitionByRange(6, "page_no"))
    assert [files.count() for files in folder.shelves("crash")] == [2, 2, 2]
    land_files(folder, lake, "night")
    assert lake.raw(CRASH).read().count() == 12


def test_live_portal_paginates_with_retries(spark):
    records = [crash(f"c{i:02d}") for i in range(23)]
    fetcher = PageFetcher(
        FakePortal(records, flaky_offset=5, dead_offset=10),
        attempts=3,
        first_pause_seconds=0,
    )
    portal = LivePortal(
        spark,
        {"crash": "https://portal.invalid/crashes.json"},
        fetcher,
        page_size=5,
        connections=2,
    )
    result = download(portal, [Request("crash", CRASH.columns, Period.year(2023))])
    assert collect_crash_ids(result.records) == [
        record["crash_record_id"] for record in records[:10] + records[15:]
    ]
    attempts = collect_sorted(
        result.pages.select("page_no", "attempts", "good_responses")
    )
    assert attempts == [(0, 1, 1), (1, 2, 1), (2, 3, 0), (3, 1, 1), (4, 1, 1)]


def test_download_fails_when_portal_is_unavailable(spark):
    fetcher = PageFetcher(lambda url: (503, None), first_pause_seconds=0)
    with pytest.raises(ConnectionError, match="503"):
        download(
            LivePortal(spark, {"crash": "https://portal.invalid/"}, fetcher),
            [Request("crash")],
        )


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (HTTPError("url", 429, "slow down", None, None), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_are_returned_as_responses(monkeypatch, error, answer):
    def failing_urlopen(request, timeout):
        assert request.get_header("X-app-token") == "made-up-token"
        raise error

    monkeypatch.setattr(live_portal, "urlopen", failing_urlopen)
    http_get = HttpGet({"X-App-Token": "made-up-token"})
    assert http_get("https://portal.invalid/") == answer
    assert "made-up-token" not in repr(PageFetcher(http_get))


def test_json_scan_merges_differing_keys_into_string_schema(spark, tmp_path):
    (tmp_path / "one_line.json").write_text(
        '[{"id": "007"}, {"id": "", "extra.key": "é"}]', "utf-8"
    )
    (tmp_path / "many_lines.json").write_text(
        json.dumps([{"id": None, "late": "x\ny"}], indent=2)
    )
    (tmp_path / "no_records.json").write_text("[]")
    records = scan_json_arrays(
        spark, str(tmp_path), known_columns=["id", "absent"]
    ).records_or_fail()
    assert records.dtypes == [
        (name, "string") for name in ("id", "absent", "extra.key", "late")
    ]
    assert collect_sorted(records) == [
        (None, None, None, "x\ny"),
        ("", None, "é", None),
        ("007", None, None, None),
    ]


def test_json_scan_excludes_all_records_of_malformed_file(spark, tmp_path):
    (tmp_path / "whole.json").write_text('[{"id": "1"}]')
    (tmp_path / "cut_off.json").write_text('[{"id": "2", "other": "x"}, {"id": "3')
    scan = scan_json_arrays(spark, str(tmp_path))
    assert collect_sorted(scan.records) == [("1",)]
    assert [Path(row.file).name for row in scan.invalid.collect()] == ["cut_off.json"]
    with pytest.raises(InvalidFileError, match="cut_off"):
        scan.records_or_fail()


def test_json_scan_rejects_file_exceeding_key_limit(spark, tmp_path):
    (tmp_path / "fine.json").write_text('[{"id": "1"}]')
    (tmp_path / "absurd.json").write_text(
        json.dumps([dict.fromkeys(["id", *range(6 * MAX_KEYS_PER_BODY)], "2")])
    )
    scan = scan_json_arrays(spark, str(tmp_path))
    assert collect_sorted(scan.records) == [("1",)]
    assert [Path(row.file).name for row in scan.invalid.collect()] == ["absurd.json"]


def test_load_fails_on_file_corrupted_after_download(spark):
    files = create_small_dataframe(
        spark,
        [("cut_off.json", '[{"crash_record_id": "a"}, {')],
        "file string, body string",
    )
    with pytest.raises(PySparkException, match="cut_off"):
        read_records(files, CRASH.schema).collect()


def test_catalog_store_create_if_absent_copy_and_drop(spark, tmp_path):
    catalog = get_catalog_store(spark, str(tmp_path))
    catalog.create_if_absent("first", spark.range(2))
    catalog.create_if_absent("first", spark.range(5))
    catalog.copy("first", "second")
    catalog.replace("first", create_small_dataframe(spark, [("other",)], "name string"))
    assert (
        collect_sorted(catalog.read("first")),
        collect_sorted(catalog.read("second")),
    ) == ([("other",)], [(0,), (1,)])
    with pytest.raises(FileExistsError):
        catalog.copy("first", "second")

    catalog.drop("second")
    catalog.drop("second")
    assert not catalog.exists("second")
    with pytest.raises(ValueError, match="table name"):
        catalog.drop("first; DROP TABLE other")


@pytest.fixture
def with_database(spark):
    """Return a session using Spark's bundled Derby as its JDBC store. Derby runs in-process and opens no port."""
    session = spark.newSession()
    session.conf.set(
        "spark.crashlake.jdbc.url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    session.conf.set("spark.crashlake.jdbc.user", "app")
    session.conf.set("spark.crashlake.jdbc.password", "made-up-password")
    return session


def test_raw_crashes_match_sql_after_repeated_jdbc_copy(with_database, awkward, caplog):
    with caplog.at_level(logging.DEBUG, logger="crashlake"):
        copy_raw_to_table(with_database, awkward)
        copied_df = copy_raw_to_table(with_database, awkward)
    assert_matches_sql(copied_df, duckdb_sql.COPY_RAW_TO_TABLE, awkward)
    assert copied_df.rdd.getNumPartitions() == 16

    store = get_configured_store(with_database, "unused")
    assert isinstance(store, JdbcStore)
    assert "made-up-password" not in caplog.text + repr(store)


def test_report_columns_round_trip_through_jdbc(with_database, awkward):
    assert_matches_sql(
        publish_report_table(with_database, awkward),
        duckdb_sql.PUBLISH_REPORT_TABLE,
        awkward,
    )


def test_jdbc_store_create_if_absent_copy_and_drop(with_database):
    store = get_configured_store(with_database, "unused")
    store.create_if_absent("one", with_database.range(2))
    store.create_if_absent("one", with_database.range(5))
    with store.staging("two", with_database.range(9)):
        assert store.read("two").count() == 9
    store.drop("two")
    store.copy("one", "two")
    assert collect_sorted(store.read("two")) == [(0,), (1,)]


def test_clean_tables_round_trip_through_jdbc(with_database, awkward):
    assert_matches_sql(
        publish_clean_tables(with_database, awkward),
        duckdb_sql.PUBLISH_CLEAN_TABLES,
        awkward,
    )


@pytest.mark.parametrize(
    "split",
    [
        JdbcPartitioning("number", [0, 5]),
        JdbcPartitioning("text", ["b", "o'c"]),
        JdbcPartitioning("number", [3]),
    ],
)
def test_partitioned_jdbc_read_returns_each_row_once(with_database, split):
    values = [(-9, ""), (0, "b"), (5, "o'c"), (99, "zz"), (None, None)]
    df = create_small_dataframe(with_database, values, "number long, text string")
    store = get_configured_store(with_database, "unused")
    store.replace("sample_rows", df)
    assert collect_sorted(store.read("sample_rows", split)) == collect_sorted(df)
