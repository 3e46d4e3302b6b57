"""Tests for the command-line interface."""

from __future__ import annotations

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from crashlake import cli
from crashlake.datasets import PEOPLE
from crashlake.functions.times import Period
from crashlake.jobs import discover_all_jobs
from crashlake.sources.portal import RecordedPortal
from crashlake.sources.relational import get_catalog_store
from tests.support.compare import collect_sorted
from tests.support.tables import make_dataframe, make_response
from tests.support.worked_example import CRASHES, PEOPLE_RECORDS, VEHICLES


def run(spark, *argv):
    args = cli.build_parser().parse_args(argv)
    args.run(spark, args)


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "Injuries per hour of the day" in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert (
        set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE))
        == discover_all_jobs().keys()
    )


def test_period_parses_years_and_ranges():
    assert cli.period("2022") == Period.year(2022)
    assert cli.period("2023-01-01..2023-02-01T12:00:00") == Period(
        datetime(2023, 1, 1), datetime(2023, 2, 1, 12)
    )


def test_job_accepts_parameters_as_cli_options(spark, example, tmp_path):
    run(
        spark,
        "count_by_sex",
        example,
        "--selection",
        '{"lightings": [null]}',
        "--save",
        str(tmp_path / "result"),
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("M", 2, 1),
        ("X", 1, 2),
    ]


def test_load_then_publish(lake, tmp_path, monkeypatch):
    datasets = {"crash": CRASHES, "vehicle": VEHICLES, "people": PEOPLE_RECORDS}
    pages = [
        make_response(i, name, 0, records)
        for i, (name, records) in enumerate(datasets.items())
    ]
    monkeypatch.setattr(
        cli,
        "LivePortal",
        lambda *_: RecordedPortal(make_dataframe(lake.spark, "feed_pages", pages)),
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"fills": {"people": {"sex": "?"}}, "latest_model_year": 2025})
    )

    url_options = [f"--{name}-url=https://portal.invalid/{name}" for name in datasets]
    run(
        lake.spark,
        "load",
        "--output",
        lake.root,
        "--rules",
        str(rules_path),
        *url_options,
    )
    assert (
        lake.report("dashboard")
        .read()
        .filter("report = 'count_by_sex' AND category = '?'")
        .count()
        == 1
    )

    run(lake.spark, "publish", lake.root)
    wide_df = get_catalog_store(lake.spark, lake.folder("warehouse")).read("wide")
    assert collect_sorted(
        wide_df.filter("person_id = 'p6'").select("crash_record_id_cv")
    ) == [("c4",)]


def test_fold_compacts_table_to_plain_parquet(lake):
    table = lake.clean(PEOPLE)
    table.merge(make_dataframe(lake.spark, PEOPLE, PEOPLE_RECORDS))
    run(lake.spark, "fold", table.path, "--key", PEOPLE.record_id)
    assert lake.spark.read.parquet(table.path).count() == len(PEOPLE_RECORDS)
