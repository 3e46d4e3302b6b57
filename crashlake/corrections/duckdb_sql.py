"""DuckDB reference queries for the correction jobs."""

from __future__ import annotations

from crashlake.datasets import CRASH, DATASETS, Dataset
from crashlake.functions.duckdb_sql import integer, time
from crashlake.plans.duckdb_sql import (
    CONVERSION_CHECKS,
    CORRECTED_WIDE_TABLE,
    corrected_table_sql,
    output_columns_sql,
    wide_table_sql,
)


def _apply_fixes_sql(dataset: Dataset) -> str:
    replacements = (f"""
        CASE WHEN {is_valid} THEN {column} ELSE coalesce((
            SELECT arg_max([new_value], (record_id IS NOT NULL, fix_id)) FROM value_fixes
            WHERE dataset = '{dataset.name}' AND column_name = '{column}' AND raw_value IS NOT DISTINCT FROM {column}
                AND coalesce(record_id, {dataset.record_id}) = {dataset.record_id}
        ), [{column}])[1] END AS {column}
        """ for column, is_valid in CONVERSION_CHECKS[dataset.name].items())
    return f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {dataset.table})"


def _injuries_by_weather_sql(wide_sql: str) -> str:
    return f"""(
    SELECT weather_condition, CAST(sum(injuries_total) AS BIGINT) AS total FROM ({wide_sql})
    WHERE weather_condition IS NOT NULL GROUP BY weather_condition
    )"""


UPSERT_CRASHES = f"SELECT * FROM {corrected_table_sql(CRASH)}"

REFRESH_WIDE_TABLE = output_columns_sql(CORRECTED_WIDE_TABLE)

REPROCESS_QUARANTINE = output_columns_sql(
    wide_table_sql(*map(_apply_fixes_sql, DATASETS))
)

REFRESH_REPORT_TOTALS = f"""
SELECT weather_condition, coalesce(earlier.total, 0) AS total_before, coalesce(later.total, 0) AS total_after,
    total_after - total_before AS difference
FROM {_injuries_by_weather_sql(wide_table_sql())} earlier
FULL JOIN {_injuries_by_weather_sql(wide_table_sql(corrected_table_sql(CRASH)))} later USING (weather_condition)
"""

RELOAD_YEAR_PARTITIONS = f"""
SELECT coalesce(strftime({time("crash_date")}, '%Y-%m'), 'unknown') AS year_month, count(*) AS row_count,
    count(DISTINCT crash_record_id) AS crash_count, count(update_id) AS updated_rows,
    CAST(coalesce(sum({integer("injuries_total")}), 0) AS BIGINT) AS injuries_total
FROM (
    SELECT * FROM {corrected_table_sql(CRASH)} WHERE year({time("crash_date")}) = 2023
    UNION ALL SELECT *, NULL FROM crashes WHERE year({time("crash_date")}) IS DISTINCT FROM 2023
)
GROUP BY year_month
"""

CRASH_SEVERITY_HISTORY = """
WITH kept AS (
    SELECT * FROM crash_updates
    QUALIFY row_number() OVER (PARTITION BY crash_record_id, updated_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM kept WINDOW versions AS (PARTITION BY crash_record_id ORDER BY updated_at)
    QUALIFY row_number() OVER versions = 1
        OR most_severe_injury IS DISTINCT FROM lag(most_severe_injury) OVER versions
        OR injuries_total IS DISTINCT FROM lag(injuries_total) OVER versions
)
SELECT crash_record_id, CAST(row_number() OVER periods AS INTEGER) AS version_no, most_severe_injury, injuries_total,
    updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY crash_record_id ORDER BY updated_at)
"""

UPDATE_CHANGE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, column_name, count(*) FILTER (earlier IS NULL) AS filled,
        count(*) FILTER (value IS NULL) AS cleared, count(*) FILTER (earlier != value) AS changed,
        count(DISTINCT {dataset.record_id}) AS record_count
    FROM (
        SELECT *, lag(value) OVER versions AS earlier, row_number() OVER versions AS place
        FROM {dataset.updates_table} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(dataset.columns[1:])}))
        WINDOW versions AS (PARTITION BY {dataset.record_id}, column_name ORDER BY updated_at, update_id)
    )
    WHERE place > 1 AND earlier IS DISTINCT FROM value GROUP BY column_name
    """ for dataset in DATASETS)
