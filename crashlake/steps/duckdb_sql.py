"""DuckDB SQL equivalents of the individual steps."""

from __future__ import annotations

from crashlake.dashboard.duckdb_sql import lighting_matrix_sql
from crashlake.datasets import CRASH, PEOPLE, VEHICLE
from crashlake.functions.duckdb_sql import (
    integer,
    is_in_2023,
    is_optional_number,
    number,
)
from crashlake.plans import duckdb_sql as load

SOURCE_PAGED_JSON = f"""
SELECT page_no, record_no, {load.record_columns(CRASH)} FROM ({load.RECORDS_IN_YEAR}) WHERE dataset = 'crash'
"""

SCAN_JSON_ARRAY = f"""
SELECT {load.record_columns(PEOPLE)} FROM ({load.records_sql(load.LATEST_VALID_RESPONSES)}) WHERE dataset = 'people'
"""

SCAN_SPARSE_RECORDS = f"""
WITH vehicle AS MATERIALIZED (SELECT record FROM ({load.records_sql(load.LATEST_VALID_RESPONSES)}) WHERE dataset = 'vehicle')
SELECT column_name, (SELECT count(*) FROM vehicle) AS row_count, count(value) AS filled_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM (
    SELECT unnest(map_keys(record)) AS column_name, unnest(map_values(record)) AS value FROM vehicle
    UNION ALL SELECT unnest({list(VEHICLE.columns)}), NULL
)
GROUP BY column_name
"""

SINK_PARQUET = "SELECT * FROM crashes"
SCAN_PARQUET = "SELECT * FROM people"
SINK_RAW_APPEND = "FROM crashes UNION ALL SELECT * EXCLUDE (update_id, updated_at, landed_at) FROM crash_updates"
SCAN_RAW = "FROM people UNION ALL BY NAME FROM person_updates"
SINK_TABLE_REPLACE = load.CLEAN_CRASHES
TABLE_COPY = load.CLEAN_VEHICLES
TABLE_CREATE_IF_ABSENT = load.CLEAN_VEHICLES
TABLE_DROP = (
    f"SELECT make, count(*) AS vehicle_count FROM ({load.CLEAN_VEHICLES}) GROUP BY make"
)

PROJECT_COLUMNS = load.PUBLISH_REPORT_TABLE

EXCLUDE_COLUMNS = """
SELECT person_id, person_type, crash_record_id, vehicle_id, seat_no, home_city, home_state, sex, age, safety_equipment,
    airbag_deployed, ejection, injury_classification, driver_action, driver_vision, physical_condition, bac_result
FROM people
"""

DROP_COLUMNS_STRICT = """
SELECT crash_unit_id, crash_record_id, crash_date, unit_type, vehicle_id, cmrc_veh_i, make, model, lic_plate_state,
    vehicle_year, vehicle_defect, vehicle_type, vehicle_use, maneuver, fire_i, occupant_cnt, exceed_speed_limit_i,
    first_contact_point, hazmat_present_i, hazmat_vio_cause_crash_i
FROM vehicles
"""

RENAME_COLUMNS = "SELECT crash_unit_id, crash_record_id AS crash_record_id_v, vehicle_id AS vehicle_id_cv FROM vehicles"

FILTER_TIME_RANGE = (
    f"SELECT crash_record_id, crash_date FROM crashes WHERE {is_in_2023('crash_date')}"
)

FILTER_UPPER_BOUND = f"SELECT crash_unit_id, vehicle_year FROM vehicles WHERE {number('vehicle_year')} <= 2024"

FILTER_NOT_EQUAL = """
SELECT crash_unit_id, unit_type FROM vehicles
WHERE unit_type IS NULL OR unit_type NOT IN ('pedestrian', 'BICYCLE', 'EQUESTRIAN', 'NON-MOTOR VEHICLE')
"""

FILTER_NOT_NULL = """
SELECT crash_unit_id, unit_type, lic_plate_state FROM vehicles
WHERE unit_type IS NOT NULL AND lic_plate_state IS NOT NULL
"""

FILTER_NOT_IN = """
SELECT crash_unit_id, vehicle_type FROM vehicles
WHERE vehicle_type IS NULL OR vehicle_type NOT IN ('UNKNOWN/NA', 'NONE', 'OTHER')
"""

FILTER_OPTIONAL_IN = """
SELECT crash_record_id, device_condition, lighting_condition FROM crashes
WHERE (device_condition IS NULL OR device_condition = 'NO CONTROLS')
    AND lighting_condition IN ('DARKNESS', 'DARKNESS, STREET LIT')
"""

FILTER_EQUALS = "SELECT * FROM people WHERE injury_classification = 'FATAL'"

FILL_TEXT = f"""
SELECT reported_id AS crash_unit_id, * EXCLUDE (reported_id, crash_unit_id, vehicle_id, vehicle_year, occupant_cnt)
FROM (SELECT crash_unit_id AS reported_id, {load.VEHICLE_VALUES} FROM vehicles)
"""

FILL_NUMBER = "SELECT crash_record_id, coalesce(injuries_total, '0') AS injuries_total FROM crashes"

PARSE_NUMBER_LENIENT = f"SELECT crash_unit_id, vehicle_year, {number('vehicle_year')} AS model_year FROM vehicles"


def _build_conversion_sql(**types: str) -> tuple[str, str]:
    """Build a select list that casts columns as "integer", "number" or "lenient", and a conversion error expression."""
    cast_exprs, error_exprs = [], []
    for column, target_type in types.items():
        cast_exprs.append(
            f"{integer(column) if target_type == 'integer' else number(column)} AS {column}"
        )
        is_invalid = (
            f"{integer(column)} IS NULL"
            if target_type == "integer"
            else f"NOT {is_optional_number(column)}"
        )
        if target_type != "lenient":
            error_exprs.append(
                f"CASE WHEN {is_invalid} THEN '{column} is no {target_type}: ' || coalesce({column}, 'null') END"
            )
    return (
        ", ".join(cast_exprs),
        f"nullif(concat_ws('; ', {', '.join(error_exprs)}), '') AS conversion_error",
    )


_CRASH_INTEGERS = (
    "posted_speed_limit",
    "street_no",
    "num_units",
    "injuries_total",
    "crash_hour",
    "crash_month",
)

CAST_DOUBLE = "SELECT person_id, {}, {} FROM people".format(
    *_build_conversion_sql(vehicle_id="number", age="number")
)

CAST_LONG = "SELECT crash_record_id, {}, {} FROM crashes".format(
    *_build_conversion_sql(**dict.fromkeys(_CRASH_INTEGERS, "integer"))
)

CONFORM_SCHEMA = "SELECT * REPLACE ({}), {} FROM vehicles".format(
    *_build_conversion_sql(
        crash_unit_id="integer",
        vehicle_id="number",
        vehicle_year="lenient",
        occupant_cnt="number",
    )
)

LIMIT_ROWS = "SELECT person_id, crash_date FROM people ORDER BY person_id, crash_date NULLS FIRST LIMIT 500000"


def _build_injury_totals_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, CAST(sum(injuries_total) AS BIGINT) AS injuries_total FROM ({load.CLEAN_CRASHES})
    WHERE {group_key} IS NOT NULL GROUP BY {group_key}
    """


SCAN_SQL_QUERY = _build_injury_totals_sql("crash_hour")

AGG_VALUE_COUNTS = f"""
SELECT vehicle_use, count(*) AS row_count FROM ({load.CLEAN_VEHICLES}) WHERE vehicle_use IS NOT NULL GROUP BY ALL
"""

AGG_GROUPED_SUM = _build_injury_totals_sql("weather_condition")

AGG_PAIR_COUNTS = f"""
SELECT lighting_condition, crash_month, count(*) AS row_count FROM ({load.CLEAN_CRASHES})
WHERE lighting_condition IS NOT NULL GROUP BY ALL
"""

# DuckDB sorts pivoted columns lexicographically, so temporarily prefix each name with its zero-padded rank.
AGG_PIVOT_ZERO_FILL = rf"""
SELECT lighting_condition, COLUMNS('^\d+ (.*)') AS '\1' FROM (
    PIVOT (
        SELECT lighting_condition,
            printf('%09d crash_month_%d', dense_rank() OVER (ORDER BY crash_month), crash_month) AS heading
        FROM ({load.CLEAN_CRASHES}) WHERE lighting_condition IS NOT NULL
    ) ON heading USING count(*)
)
"""

AGG_MATRIX_RANGE = f"""
SELECT DISTINCT cell_min, cell_max FROM ({lighting_matrix_sql("crash_month", f"({load.CLEAN_CRASHES})")})
"""

AGG_DISTINCT = f"""
WITH crash AS ({load.CLEAN_CRASHES})
SELECT 'device_condition' AS dimension, device_condition AS option_value FROM crash
UNION SELECT 'lighting_condition', lighting_condition FROM crash
"""

AGG_SHARE_OF_TOTAL = f"""
SELECT *, injuries_total / nullif(sum(injuries_total) OVER (), 0) AS share
FROM ({_build_injury_totals_sql("lighting_condition")})
"""

SORT_BY_COUNT = f"""
SELECT *, CAST(rank() OVER (ORDER BY row_count DESC) AS INTEGER) AS count_rank FROM ({AGG_VALUE_COUNTS})
"""

SORT_BY_KEY = f"""
SELECT *, CAST(row_number() OVER (ORDER BY crash_hour) AS INTEGER) AS sort_order FROM ({SCAN_SQL_QUERY})
"""
