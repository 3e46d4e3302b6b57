"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from crashlake.datasets import DATASETS
from crashlake.functions.duckdb_sql import union_by_dataset_sql, integer, number, time
from crashlake.plans.duckdb_sql import (
    ROW_FILTERS,
    CLEAN_CRASHES,
    CLEAN_PEOPLE,
    CLEAN_VEHICLES,
    CONVERSION_CHECKS,
    CORRECTED_WIDE_TABLE,
    VALID_RESPONSES,
    IS_VALID_RESPONSE,
    LATEST_VALID_RESPONSES,
    records_sql,
    wide_table_sql,
)

FEED_PAGE_AUDIT = f"""
SELECT tried.*, used.response_id AS used_response_id, CAST(json_array_length(used.body) AS BIGINT) AS record_count
FROM (
    SELECT dataset, page_no, count(*) AS attempts, count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_failures,
        count(*) FILTER (http_status = 200 AND NOT is_good) AS bad_bodies, count(*) FILTER (is_good) AS good_responses
    FROM (SELECT *, {IS_VALID_RESPONSE} AS is_good FROM feed_pages) GROUP BY dataset, page_no
) tried LEFT JOIN ({LATEST_VALID_RESPONSES}) used USING (dataset, page_no)
"""

_KNOWN_COLUMNS = union_by_dataset_sql(
    lambda dataset, table, _: f"SELECT '{dataset}' AS dataset, column_name FROM (DESCRIBE {table})"
)

FEED_SCHEMA_DRIFT = f"""
WITH seen AS (
    SELECT dataset, column_name, count(*) AS records, count(DISTINCT response_id) AS responses,
        min(fetched_at) AS first_seen
    FROM (
        SELECT dataset, response_id, fetched_at, unnest(map_keys(record)) AS column_name,
            unnest(map_values(record)) AS value
        FROM ({records_sql(VALID_RESPONSES)})
    )
    WHERE value IS NOT NULL GROUP BY dataset, column_name
)
SELECT dataset, column_name,
    CASE WHEN known.dataset IS NULL THEN 'new' WHEN records IS NULL THEN 'unseen' ELSE 'known' END AS drift,
    coalesce(records, 0) AS record_count, coalesce(responses, 0) AS response_count, first_seen
FROM seen FULL JOIN ({_KNOWN_COLUMNS}) known USING (dataset, column_name)
"""

_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(*) FILTER ({column} = '') AS empty_count,
        count(DISTINCT {column}) AS distinct_count
    FROM {dataset.table}
    """ for dataset in DATASETS for column in dataset.columns)

MISSING_VALUE_PROFILE = f"""
SELECT *, null_count / nullif(row_count, 0) AS null_share, null_count > 0.8 * row_count AS sparse
FROM ({_COLUMN_COUNTS})
"""

REJECTED_ROWS = union_by_dataset_sql(
    lambda dataset, table, record_id: " UNION ALL ".join(f"""
        SELECT '{dataset}' AS dataset, {record_id} AS record_id, '{column}' AS column_name, {column} AS raw_value
        FROM {table} WHERE {ROW_FILTERS[dataset]} AND NOT ({is_convertible})
        """ for column, is_convertible in CONVERSION_CHECKS[dataset].items())
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS key_name, {key} AS key_value, CAST(sum(copies) AS BIGINT) AS row_count,
        count(*) AS variant_count
    FROM (SELECT *, count(*) AS copies FROM {table} WHERE {has_key} GROUP BY ALL)
    GROUP BY {key} HAVING row_count > 1
    """
    for table, key, has_key in (
        ("crashes", "crash_record_id", "true"),
        ("vehicles", "crash_unit_id", "true"),
        ("vehicles", "vehicle_id", "vehicle_id != 'NaN'"),
        ("people", "person_id", "true"),
    )
)

CALENDAR_FIELD_CHECK = " UNION ".join(
    f"""
    SELECT crash_record_id, '{column}' AS column_name, {column} AS stated_value,
        CAST({expected_expr} AS INTEGER) AS implied_value
    FROM (SELECT *, {time("crash_date")} AS moment FROM crashes)
    WHERE moment IS NOT NULL AND {integer(column)} IS DISTINCT FROM {expected_expr}
    """
    for column, expected_expr in (
        ("crash_hour", "hour(moment)"),
        ("crash_day_of_week", "dayofweek(moment) + 1"),
        ("crash_month", "month(moment)"),
    )
)

LINK_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link_name, count(*) AS row_count, count(*) - count(key) AS null_keys,
        count(key) - count(found) AS dangling, count(found) AS linked,
        count(DISTINCT key) - count(DISTINCT found) AS dangling_keys
    FROM (SELECT {key} AS key FROM {source}) LEFT JOIN (SELECT DISTINCT {key} AS found FROM {target}) ON key = found
    """
    for link, source, target, key in (
        ("vehicle_to_crash", "vehicles", "crashes", "crash_record_id"),
        ("person_to_crash", "people", "crashes", "crash_record_id"),
        ("crash_to_vehicle", "crashes", "vehicles", "crash_record_id"),
        ("crash_to_person", "crashes", "people", "crash_record_id"),
        ("person_to_vehicle", "people", "vehicles", number("vehicle_id")),
        ("vehicle_to_person", "vehicles", "people", number("vehicle_id")),
    )
)

UNMATCHED_PEOPLE_REASONS = f"""
WITH crash AS MATERIALIZED ({CLEAN_CRASHES}), vehicle AS MATERIALIZED ({CLEAN_VEHICLES})
SELECT person_type, reason, count(*) AS person_count
FROM (
    SELECT person_type, CASE
        WHEN vehicle_id IS NULL THEN 'no_vehicle_id'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicle JOIN crash USING (crash_record_id)) THEN 'matched'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicle JOIN crashes USING (crash_record_id)) THEN 'crash_removed'
        WHEN vehicle_id IN (SELECT vehicle_id FROM vehicle) THEN 'crash_missing'
        WHEN vehicle_id IN (SELECT {number("vehicles.vehicle_id")} FROM vehicles) THEN 'vehicle_removed'
        ELSE 'vehicle_missing'
    END AS reason
    FROM ({CLEAN_PEOPLE})
)
GROUP BY person_type, reason
"""

RECONCILE_CRASH_TOTALS = f"""
SELECT * FROM (
    SELECT crash_record_id, max({integer("num_units")}) AS stated_units,
        (SELECT count(DISTINCT crash_unit_id) FROM vehicles WHERE vehicles.crash_record_id = crashes.crash_record_id)
            AS found_units,
        max({integer("injuries_total")}) AS stated_injuries,
        (
            SELECT count(DISTINCT person_id) FROM people WHERE people.crash_record_id = crashes.crash_record_id
            AND injury_classification IN ('POSSIBLE', 'MINOR', 'INCAPACITATING', 'FATAL')
        ) AS found_injuries
    FROM crashes GROUP BY crash_record_id
)
WHERE stated_units != found_units OR stated_injuries != found_injuries
"""

STALE_WIDE_AUDIT = f"""
WITH kept AS MATERIALIZED ({wide_table_sql()}), expected AS MATERIALIZED ({CORRECTED_WIDE_TABLE})
SELECT person_id, count(*) FILTER (kind = 'stored') AS stored_rows,
    count(*) FILTER (kind = 'expected') AS expected_rows,
    count(*) FILTER (kind = 'obsolete') AS obsolete_rows, count(*) FILTER (kind = 'missing') AS missing_rows
FROM (
    SELECT person_id, 'stored' AS kind FROM kept
    UNION ALL SELECT person_id, 'expected' FROM expected
    UNION ALL SELECT person_id, 'obsolete' FROM (FROM kept EXCEPT ALL FROM expected)
    UNION ALL SELECT person_id, 'missing' FROM (FROM expected EXCEPT ALL FROM kept)
)
GROUP BY person_id HAVING obsolete_rows + missing_rows > 0
"""
