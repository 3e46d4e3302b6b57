"""Tests that compare each job with its reference SQL on sample, edge-case and empty tables.

On the edge-case tables, idempotent jobs that write to a lake run twice in the same lake.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from crashlake.jobs import JOB_PACKAGES, discover_all_jobs, discover_package_jobs
from crashlake.lake import Lake
from tests.support.compare import assert_matches_sql

JOBS = discover_all_jobs()

# These jobs have no exact expected result, and are tested against error bounds and baselines elsewhere.
JOBS_WITHOUT_SQL = {
    "approx_age_quantiles",
    "approx_distinct_crashes",
    "dashboard_preview_sample",
    *discover_package_jobs("models"),
}

STATEMENTS = {
    name: getattr(
        importlib.import_module(f"crashlake.{package}.duckdb_sql"), name.upper()
    )
    for package in JOB_PACKAGES
    for name in discover_package_jobs(package)
    if name not in JOBS_WITHOUT_SQL
}

CASES = [
    *((name, "awkward") for name in JOBS),
    *((name, "empty") for name in JOBS if name not in discover_package_jobs("steps")),
    *(
        (name, "small_sample")
        for name in ("etl_end_to_end", "build_wide_table", "dashboard_refresh")
    ),
]

# Rerunning these jobs in the same lake appends data or starts from modified tables, so they are tested separately.
NOT_IDEMPOTENT = {"etl_append", "sink_raw_append", "rule_change_impact"}
IDEMPOTENT_JOBS = {
    name
    for name in STATEMENTS.keys() - NOT_IDEMPOTENT
    if "output" in signature(JOBS[name]).parameters
}


def check_job(spark: SparkSession, name: str, data_dir: str, rerun: bool) -> None:
    runs = (
        [{"output": Lake.at(spark).root}] * 2
        if rerun and name in IDEMPOTENT_JOBS
        else [{}]
    )
    for options in runs:
        result_df = JOBS[name](spark, data_dir, **options)
        if name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        else:
            result_df.collect()


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession, large_scale: SparkSession
) -> Iterator[dict]:
    """Run the selected cases concurrently, since a single job on tables this small leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check_job,
            large_scale if case["tables"] == "awkward" else spark,
            case["name"],
            request.getfixturevalue(case["tables"]),
            rerun=case["tables"] == "awkward",
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(
    checks: dict[tuple[str, str], Future], name: str, tables: str
) -> None:
    checks[name, tables].result()
