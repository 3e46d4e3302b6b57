"""Helpers for comparing job output with DuckDB results computed from the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "crashes",
    "vehicles",
    "people",
    "crash_updates",
    "vehicle_updates",
    "person_updates",
    "feed_pages",
    "filter_selections",
    "value_fixes",
)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted with nulls first."""
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with floats within 1e-12 relative or 1e-7 absolute."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{len(actual)} rows for {len(expected)} expected; got {actual_row} for {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)} expected"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert (
        df.columns == expected_columns
    ), f"columns {df.columns} for {expected_columns}"
    assert_same_rows(df.collect(), expected_rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return ()
    return (tuple(map(_sort_key, value)),) if isinstance(value, tuple) else (value,)


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, tuple) and isinstance(second, tuple):
        return len(first) == len(second) and all(map(_values_equal, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-12, abs_tol=1e-7)
    return type(first) is type(second) and first == second
