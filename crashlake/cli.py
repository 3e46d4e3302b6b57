"""CLI with one subcommand per job, exposing its parameters as options, plus ``load``, ``publish`` and ``fold``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from crashlake.dashboard.charts import FilterSelection
from crashlake.dashboard.refresh import refresh_dashboard
from crashlake.datasets import DATASETS
from crashlake.functions.times import Period
from crashlake.jobs import Job, discover_all_jobs, get_job_options
from crashlake.lake import Lake
from crashlake.plans.etl import full_load
from crashlake.plans.extract import STANDARD_PERIOD
from crashlake.plans.publish import default_store, publish_lake
from crashlake.plans.rules import STANDARD_RULES, Rules, cleaning_rules
from crashlake.session import build_session
from crashlake.sources.live_portal import HttpGet, LivePortal, PageFetcher
from crashlake.sources.tables import Table


def period(text: str) -> Period:
    """A year such as 2023, or two times such as 2023-01-01T00:00:00..2023-06-30T23:59:59."""
    start, is_range, end = text.partition("..")
    return (
        Period(datetime.fromisoformat(start), datetime.fromisoformat(end))
        if is_range
        else Period.year(int(text))
    )


def moment(text: str) -> datetime:
    """An ISO date or timestamp such as 2023-07-01."""
    return datetime.fromisoformat(text)


def selection(text: str) -> FilterSelection:
    """JSON such as {"devices": ["NO CONTROLS", null], "lightings": ["DUSK"]}."""
    return FilterSelection(**json.loads(text))


def rules_file(path: str) -> Rules:
    """A JSON file with any of "fills" (by dataset, then column), "latest_model_year", "excluded_unit_types"."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    datasets_by_name = {dataset.name: dataset for dataset in DATASETS}
    fills = settings.pop("fills", {})
    if not fills.keys() <= datasets_by_name.keys():
        raise argparse.ArgumentTypeError(
            f"fills are given by dataset: {', '.join(datasets_by_name)}"
        )
    return cleaning_rules(
        {datasets_by_name[name]: values for name, values in fills.items()}, **settings
    )


_PLAIN_TYPES = {int: int, int | None: int, float: float, str: str, str | None: str}
_PARSED_TYPES = {
    Period: period,
    datetime: moment,
    FilterSelection: selection,
    Rules: rules_file,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run``, a handler taking the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="crashlake", description="Load and analyse traffic-crash records on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the Spark defaults name it",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(name: str, handler: object) -> argparse.ArgumentParser:
        description = inspect.getdoc(handler).replace("``", "").replace("%", "%%")
        return subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )

    load = add_command("load", _load)
    load.add_argument("--output", required=True, help="the lake to write to")
    for dataset in DATASETS:
        load.add_argument(
            f"--{dataset.name}-url",
            required=True,
            help=f"the portal's endpoint for {dataset.table}",
        )
    load.add_argument(
        "--period", type=period, default=STANDARD_PERIOD, help=period.__doc__
    )
    load.add_argument(
        "--rules", type=rules_file, default=STANDARD_RULES, help=rules_file.__doc__
    )
    load.add_argument(
        "--token-variable",
        help="the environment variable that holds the portal's app token",
    )
    load.set_defaults(run=_load)

    publish = add_command("publish", _publish)
    publish.add_argument("lake", help="the lake whose tables to publish")
    publish.set_defaults(run=_publish)

    compact = add_command("fold", _compact)
    compact.add_argument("table", help="the table's folder")
    compact.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="the columns by which it was merged into, if it was",
    )
    compact.set_defaults(run=_compact)

    for name, job in discover_all_jobs().items():
        add_job_arguments(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parsed = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashlake").setLevel(logging.INFO)
    parsed.run(build_session(parsed.master), parsed)


def add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Configure a parser to run a job, exposing the job's parameters as options."""
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet, to a new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=40,
        help="otherwise, print this many rows",
    )
    for option in get_job_options(job):
        flag = f"--{option.name.replace('_', '-')}"
        if option.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=option.default
            )
            continue
        if option.annotation in _PARSED_TYPES:
            parse = _PARSED_TYPES[option.annotation]
            help_text = parse.__doc__
        else:
            parse = _PLAIN_TYPES[option.annotation]
            help_text = (
                "the lake to work in"
                if option.name == "output"
                else f"default: {option.default}"
            )
        parser.add_argument(flag, type=parse, default=option.default, help=help_text)
    parser.set_defaults(run=partial(_run_job, job))


def _run_job(job: Job, spark: SparkSession, parsed: argparse.Namespace) -> None:
    result = job(
        spark,
        parsed.data_dir,
        **{
            option.name: getattr(parsed, option.name) for option in get_job_options(job)
        },
    )
    if parsed.save:
        result.write.parquet(parsed.save)
    else:
        result.show(parsed.show, truncate=120)


def _load(spark: SparkSession, parsed: argparse.Namespace) -> None:
    """Ingest a period's records from a live portal, build the wide table and refresh the dashboard data."""
    headers = (
        {"X-App-Token": os.environ[parsed.token_variable]}
        if parsed.token_variable
        else {}
    )
    endpoints = {
        dataset.name: getattr(parsed, f"{dataset.name}_url") for dataset in DATASETS
    }
    portal = LivePortal(spark, endpoints, PageFetcher(HttpGet(headers)))
    lake = Lake.at(spark, parsed.output)
    refresh_dashboard(full_load(portal, parsed.period, lake, parsed.rules), lake)


def _publish(spark: SparkSession, parsed: argparse.Namespace) -> None:
    """Copy a lake's three clean tables and its wide table into the relational store."""
    publish_lake(Lake.at(spark, parsed.lake), default_store(spark, parsed.lake))


def _compact(spark: SparkSession, parsed: argparse.Namespace) -> None:
    """Compact a table's merges into plain Parquet files. Its streaming query must catch up and stop first."""
    Table(spark, parsed.table.rstrip("/"), tuple(parsed.key)).fold()
