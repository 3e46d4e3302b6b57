"""Tests for searches on boundary values and heavily duplicated rows, and for the error bounds of estimates."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from crashlake.analysis import double_reports, duckdb_sql, estimates
from crashlake.datasets import CRASH, VEHICLE, read_raw
from crashlake.functions.duckdb_sql import number, time
from tests.support.compare import assert_matches_sql, collect_sorted, run_sql
from tests.support.tables import crash, write_tables


def at(seconds):
    return (datetime(2023, 6, 1) + timedelta(seconds=seconds)).isoformat()


def replicate_crash(spark, record, count):
    """Return a DataFrame with `count` copies of a crash, each with a unique ID."""
    values = {name: lit(record.get(name)).cast("string") for name in CRASH.columns}
    return (
        spark.range(count)
        .withColumns(values | {"crash_record_id": col("id").cast("string")})
        .drop("id")
    )


def test_double_report_groups_match_pairwise_comparison(spark, tmp_path):
    rng = random.Random(1)
    crashes = [
        crash(
            f"c{rng.randrange(3000)}",
            street_name="MAIN",
            street_no=str(rng.randrange(-200, 200)),
            crash_date=at(60 * rng.randrange(600) + rng.choice((0, 0.000001))),
        )
        for _ in range(700)
    ]
    boundary_values = (2**63 - 1, 2**63 - 21, 2**63 - 42, -(2**63), 20 - 2**63)
    crashes += [
        crash(f"far {value}", street_name="MAIN", street_no=str(value))
        for value in boundary_values
    ]
    data_dir = write_tables(tmp_path, crashes=crashes)
    assert_matches_sql(
        double_reports.double_report_groups(spark, data_dir),
        duckdb_sql.DOUBLE_REPORT_GROUPS,
        data_dir,
    )


def test_distinct_crash_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, any_tables
):
    exact_sql = f"""
    SELECT coalesce(make, 'UNKNOWN') AS brand, coalesce(month, 'all'), count(*), count(DISTINCT crash_record_id)
    FROM (SELECT *, strftime({time("crash_date")}, '%Y-%m') AS month FROM vehicles)
    WHERE month IS NOT NULL AND crash_record_id IS NOT NULL GROUP BY brand, ROLLUP (month) ORDER BY 1, 2
    """
    _, exact = run_sql(exact_sql, any_tables)
    vehicles_df = read_raw(spark, any_tables, VEHICLE)
    estimated = collect_sorted(estimates.estimate_crashes_per_make(vehicles_df))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - ref[3]) <= 0.05 * ref[3] + 1
        for row, ref in zip(estimated, exact, strict=True)
    )
    doubled_df = estimates.estimate_crashes_per_make(
        vehicles_df.union(vehicles_df).repartition(7)
    )
    assert collect_sorted(doubled_df) == [
        (make, month, 2 * count, estimate) for make, month, count, estimate in estimated
    ]


def test_age_quantile_rank_error_is_within_one_percent(spark, any_tables):
    ages_sql = f"""
    SELECT person_type, injury_classification, list(years ORDER BY years)
    FROM (SELECT *, {number("age")} AS years FROM people) WHERE years BETWEEN 0 AND 110 GROUP BY ALL
    """
    ages_by_group = {
        (person_type, injury): ages
        for person_type, injury, ages in run_sql(ages_sql, any_tables)[1]
    }
    estimated = collect_sorted(estimates.approx_age_quantiles(spark, any_tables))
    assert len(estimated) == 5 * len(ages_by_group)
    for person_type, injury, percentile, group_size, age in estimated:
        ages = ages_by_group[person_type, injury]
        assert group_size == len(ages)
        assert bisect_left(ages, age) < bisect_right(ages, age)
        assert bisect_left(ages, age) <= (percentile + 1) / 100 * group_size + 1
        assert bisect_right(ages, age) >= (percentile - 1) / 100 * group_size - 1
