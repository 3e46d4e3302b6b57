"""DuckDB SQL expressions for parsing strings.

Each package defines reference queries for its jobs, in plain SQL over views named after the input tables.
The queries share no logic with the Spark code, and the tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Callable


def integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS BIGINT) END"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {matches_format} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def is_optional_number(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a valid number or a missing value (null or ``NaN``)."""
    return f"({expr} IS NULL OR {expr} = 'NaN' OR {number(expr)} IS NOT NULL)"


def time(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    matches_format = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def is_in_2023(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a timestamp in 2023, the default period."""
    return f"{time(expr)} BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'"


def name(expr: str) -> str:
    """Return SQL that trims and uppercases ``expr``, or null if the result is empty."""
    return f"nullif(upper(replace(trim({expr}, ' '), 'ß', 'SS')), '')"


def union_by_dataset_sql(build_query: Callable[[str, str, str], str]) -> str:
    """Build a query from each dataset's name, table and record id column, and combine them with UNION ALL."""
    datasets = (
        ("crash", "crashes", "crash_record_id"),
        ("vehicle", "vehicles", "crash_unit_id"),
        ("people", "people", "person_id"),
    )
    return " UNION ALL ".join(f"({build_query(*dataset)})" for dataset in datasets)
