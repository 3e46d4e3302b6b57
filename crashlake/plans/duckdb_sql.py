"""DuckDB SQL queries that reproduce the results of the load jobs."""

from __future__ import annotations

from crashlake.dashboard.charts import REPORT_COLUMNS
from crashlake.datasets import CRASH, PEOPLE, VEHICLE, Dataset
from crashlake.functions.duckdb_sql import (
    union_by_dataset_sql,
    integer,
    is_in_2023,
    is_optional_number,
    number,
)
from crashlake.plans.merge import WIDE_COLUMNS

IS_VALID_RESPONSE = """
CASE WHEN http_status = 200 AND json_valid(body) THEN
    json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
ELSE false END
"""

VALID_RESPONSES = f"SELECT * FROM feed_pages WHERE {IS_VALID_RESPONSE}"

LATEST_VALID_RESPONSES = f"""
{VALID_RESPONSES}
QUALIFY row_number() OVER (PARTITION BY dataset, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
"""

RECORD_ID = """
record[CASE dataset WHEN 'crash' THEN 'crash_record_id' WHEN 'vehicle' THEN 'crash_unit_id' ELSE 'person_id' END]
"""


def records_sql(responses_query: str) -> str:
    """Build a query that unnests valid responses into one map per record, with its position in the response."""
    return f"""
    SELECT response_id, dataset, page_no, fetched_at,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_no, unnest(records) AS record
    FROM (SELECT *, CAST(CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)[]) AS records FROM ({responses_query}))
    """


def record_columns(dataset: Dataset) -> str:
    """Build a select list that extracts the dataset's known columns from the ``record`` map."""
    return ", ".join(f"record['{column}'] AS {column}" for column in dataset.columns)


RECORDS_IN_YEAR = f"""SELECT * FROM ({records_sql(LATEST_VALID_RESPONSES)}) WHERE {is_in_2023("record['crash_date']")}"""

IS_MOTOR_VEHICLE = f"""
{number("vehicle_year")} <= 2024 AND lic_plate_state IS NOT NULL
AND unit_type NOT IN ('pedestrian', 'BICYCLE', 'EQUESTRIAN', 'NON-MOTOR VEHICLE')
"""

VEHICLE_VALUES = f"""
{integer("crash_unit_id")} AS crash_unit_id, {number("vehicle_id")} AS vehicle_id,
coalesce(cmrc_veh_i, 'N') AS cmrc_veh_i, coalesce(make, 'UNKNOWN') AS make, coalesce(model, 'UNKNOWN') AS model,
{number("vehicle_year")} AS vehicle_year, coalesce(vehicle_defect, 'UNKNOWN') AS vehicle_defect,
coalesce(vehicle_type, 'UNKNOWN/NA') AS vehicle_type, coalesce(maneuver, 'UNKNOWN/NA') AS maneuver,
coalesce(fire_i, 'N') AS fire_i, {number("occupant_cnt")} AS occupant_cnt,
coalesce(first_contact_point, 'UNKNOWN') AS first_contact_point, coalesce(hazmat_present_i, 'U') AS hazmat_present_i,
coalesce(hazmat_vio_cause_crash_i, 'U') AS hazmat_vio_cause_crash_i
"""

# Per dataset: the filter that selects rows to validate, and the conversion check for each converted column.
ROW_FILTERS = {
    "crash": "street_direction IS NOT NULL",
    "vehicle": IS_MOTOR_VEHICLE,
    "people": "true",
}
CONVERSION_CHECKS = {
    "crash": {
        **{
            column: f"{integer(column)} IS NOT NULL"
            for column in (
                "posted_speed_limit",
                "street_no",
                "num_units",
                "crash_hour",
                "crash_month",
            )
        },
        "injuries_total": f"(injuries_total IS NULL OR {integer('injuries_total')} IS NOT NULL)",
    },
    "vehicle": {
        "crash_unit_id": f"{integer('crash_unit_id')} IS NOT NULL",
        "vehicle_id": is_optional_number("vehicle_id"),
        "occupant_cnt": is_optional_number("occupant_cnt"),
    },
    "people": {
        "vehicle_id": is_optional_number("vehicle_id"),
        "age": is_optional_number("age"),
    },
}


def conversion_check_sql(dataset: str) -> str:
    """Build a predicate that is true when a raw row passes all conversion checks."""
    return " AND ".join(CONVERSION_CHECKS[dataset].values())


def valid_rows_sql(dataset: str, source: str) -> str:
    """Build a subquery for the raw rows that pass the row filter and conversion checks."""
    return f"(SELECT * FROM {source} WHERE {ROW_FILTERS[dataset]} AND {conversion_check_sql(dataset)})"


def _clean_crashes_sql(source: str) -> str:
    return f"""
    SELECT crash_record_id, {integer("posted_speed_limit")} AS posted_speed_limit, traffic_control_device,
        device_condition, weather_condition, lighting_condition, first_crash_type, trafficway_type, alignment,
        roadway_surface_cond, road_defect, crash_type, damage, prim_contributory_cause, sec_contributory_cause,
        {integer("street_no")} AS street_no, street_direction, coalesce(street_name, 'Unknown') AS street_name,
        {integer("num_units")} AS num_units, coalesce(most_severe_injury, 'Unknown') AS most_severe_injury,
        coalesce({integer("injuries_total")}, 0) AS injuries_total, {integer("crash_hour")} AS crash_hour,
        crash_day_of_week, {integer("crash_month")} AS crash_month
    FROM {valid_rows_sql("crash", source)}
    """


def _clean_vehicles_sql(source: str) -> str:
    return f"""
    SELECT crash_unit_id, crash_record_id, crash_date, unit_type, vehicle_id, cmrc_veh_i, make, model,
        lic_plate_state, vehicle_year, vehicle_defect, vehicle_type, vehicle_use, maneuver, fire_i, occupant_cnt,
        exceed_speed_limit_i, first_contact_point, hazmat_present_i, hazmat_vio_cause_crash_i
    FROM (SELECT * REPLACE ({VEHICLE_VALUES}) FROM {valid_rows_sql("vehicle", source)})
    """


def _clean_people_sql(source: str) -> str:
    return f"""
    SELECT person_id, person_type, crash_record_id, {number("vehicle_id")} AS vehicle_id,
        coalesce(seat_no, '9') AS seat_no, home_city, home_state, coalesce(sex, 'UNKNOWN') AS sex,
        {number("age")} AS age, coalesce(safety_equipment, 'USAGE UNKNOWN') AS safety_equipment, airbag_deployed,
        coalesce(ejection, 'UNKNOWN') AS ejection, injury_classification,
        coalesce(driver_action, 'UNKNOWN') AS driver_action, driver_vision,
        coalesce(physical_condition, 'UNKNOWN') AS physical_condition, bac_result
    FROM {valid_rows_sql("people", source)}
    """


def wide_table_sql(
    crashes: str = "crashes", vehicles: str = "vehicles", people: str = "people"
) -> str:
    """Build a query that cleans and joins the three raw sources into the wide table, with all columns."""
    return f"""
    SELECT person.*, pair.*
    FROM ({_clean_people_sql(people)}) person
    LEFT JOIN (
        SELECT crash.* RENAME (crash_record_id AS crash_record_id_cv),
            vehicle.* RENAME (crash_record_id AS crash_record_id_v, vehicle_id AS vehicle_id_cv)
        FROM ({_clean_crashes_sql(crashes)}) crash
        JOIN ({_clean_vehicles_sql(vehicles)}) vehicle ON crash.crash_record_id = vehicle.crash_record_id
    ) pair ON person.vehicle_id = pair.vehicle_id_cv
    """


def output_columns_sql(wide_query: str) -> str:
    """Build a query that selects the job output columns from a wide table query."""
    return f"SELECT {', '.join(WIDE_COLUMNS)} FROM ({wide_query})"


def corrected_table_sql(dataset: Dataset) -> str:
    """Build a subquery for the raw table with each record's latest update upserted, including its ``update_id``."""
    updates_table = dataset.updates_table
    id_column = dataset.record_id
    return f"""(
    SELECT *, CAST(NULL AS BIGINT) AS update_id FROM {dataset.table}
    WHERE {id_column} NOT IN (SELECT {id_column} FROM {updates_table})
    UNION ALL
    SELECT * EXCLUDE (update_id, updated_at, landed_at), update_id FROM {updates_table}
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY updated_at DESC, update_id DESC) = 1
    )"""


def _downloaded_table_sql(dataset: Dataset) -> str:
    return f"(SELECT {record_columns(dataset)} FROM downloaded WHERE dataset = '{dataset.name}')"


CLEAN_CRASHES = _clean_crashes_sql("crashes")
CLEAN_VEHICLES = _clean_vehicles_sql("vehicles")
CLEAN_PEOPLE = _clean_people_sql("people")
JOIN_PEOPLE_CRASH_VEHICLE = wide_table_sql()
BUILD_WIDE_TABLE = output_columns_sql(wide_table_sql())
CORRECTED_WIDE_TABLE = wide_table_sql(
    corrected_table_sql(CRASH),
    corrected_table_sql(VEHICLE),
    corrected_table_sql(PEOPLE),
)

PUBLISH_CLEAN_TABLES = f"""
SELECT 'crash' AS dataset, * FROM ({CLEAN_CRASHES})
UNION ALL BY NAME SELECT 'vehicle' AS dataset, * FROM ({CLEAN_VEHICLES})
UNION ALL BY NAME SELECT 'people' AS dataset, * FROM ({CLEAN_PEOPLE})
"""

EXTRACT_DATASETS = f"""
SELECT dataset, page_no, record_no, {RECORD_ID} AS record_id, record['crash_date'] AS crash_date,
    CAST(len([
        entry FOR entry IN map_entries(record)
        IF entry.value IS NOT NULL AND (dataset != 'crash' OR entry.key IN {CRASH.columns})
    ]) AS INTEGER) AS field_count
FROM ({RECORDS_IN_YEAR})
"""

CAPPED_YEAR_EXTRACT = union_by_dataset_sql(lambda dataset, table, id_column: f"""
    SELECT '{dataset}' AS dataset, {id_column} AS record_id, count(*) OVER () > 500000 AS truncated
    FROM {table} WHERE {is_in_2023("crash_date")} ORDER BY record_id LIMIT 500000
    """)

LAND_RAW_ZONE = f"""
WITH records AS (SELECT *, count(*) OVER (PARTITION BY dataset) AS row_count FROM ({records_sql(VALID_RESPONSES)}))
SELECT dataset, key AS column_name, row_count, count(*) AS filled_count, count(DISTINCT value) AS distinct_count
FROM (SELECT dataset, row_count, unnest(map_keys(record)) AS key, unnest(map_values(record)) AS value FROM records)
WHERE value IS NOT NULL GROUP BY ALL
"""

COMPACT_RAW_ZONE = union_by_dataset_sql(lambda dataset, table, id_column: f"""
    SELECT '{dataset}' AS dataset, {id_column} AS record_id, crash_date, copies
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    """)

_FILTER_OUTCOMES = {
    "crash": "WHEN street_direction IS NULL THEN 'no_direction'",
    "vehicle": f"""
        WHEN NOT coalesce({number("vehicle_year")} <= 2024, false) THEN 'bad_year'
        WHEN unit_type IN ('pedestrian', 'BICYCLE', 'EQUESTRIAN', 'NON-MOTOR VEHICLE') THEN 'not_a_vehicle'
        WHEN unit_type IS NULL THEN 'no_unit_type'
        WHEN lic_plate_state IS NULL THEN 'no_plate_state'
    """,
    "people": "",
}

CLEAN_ALL_DATASETS = union_by_dataset_sql(lambda dataset, table, _: f"""
    SELECT '{dataset}' AS dataset,
        CASE {_FILTER_OUTCOMES[dataset]} WHEN {conversion_check_sql(dataset)} THEN 'kept' ELSE 'bad_value' END AS outcome,
        count(*) AS row_count
    FROM {table} GROUP BY outcome
    """)

STRICT_LOAD_GATE = union_by_dataset_sql(
    lambda dataset, table, _: " UNION ALL ".join(f"""
        SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS checked_rows,
            count(*) FILTER (NOT ({is_convertible})) AS failing_rows,
            count(*) FILTER (NOT ({conversion_check_sql(dataset)})) = 0 AS published
        FROM {table} WHERE {ROW_FILTERS[dataset]}
        """ for column, is_convertible in CONVERSION_CHECKS[dataset].items())
)

JOIN_CRASH_VEHICLE = f"""
SELECT crash.*, vehicle.* RENAME (crash_record_id AS crash_record_id_v)
FROM ({CLEAN_CRASHES}) crash LEFT JOIN ({CLEAN_VEHICLES}) vehicle ON crash.crash_record_id = vehicle.crash_record_id
"""

JOIN_PEOPLE_VEHICLE = f"""
SELECT person.*, vehicle.* RENAME (crash_record_id AS crash_record_id_v, vehicle_id AS vehicle_id_v)
FROM ({CLEAN_PEOPLE}) person LEFT JOIN ({CLEAN_VEHICLES}) vehicle ON person.vehicle_id = vehicle.vehicle_id
"""

JOIN_CRASH_PEOPLE = (
    f"SELECT * FROM ({CLEAN_CRASHES}) JOIN ({CLEAN_PEOPLE}) USING (crash_record_id)"
)

ETL_END_TO_END = f"""
WITH downloaded AS MATERIALIZED ({RECORDS_IN_YEAR})
{output_columns_sql(wide_table_sql(_downloaded_table_sql(CRASH), _downloaded_table_sql(VEHICLE), _downloaded_table_sql(PEOPLE)))}
"""

ETL_RERUN_APPEND = f"""
SELECT unnest([1, 2]) AS run_no, table_name, unnest([size, size * growth]) AS row_count
FROM (
    SELECT 'raw_crash' AS table_name, count(*) AS size, 2 AS growth FROM crashes
    UNION ALL SELECT 'raw_vehicle', count(*), 2 FROM vehicles
    UNION ALL SELECT 'raw_people', count(*), 2 FROM people
    UNION ALL SELECT 'clean_crash', count(*), 2 FROM ({CLEAN_CRASHES})
    UNION ALL SELECT 'clean_vehicle', count(*), 2 FROM ({CLEAN_VEHICLES})
    UNION ALL SELECT 'clean_people', count(*), 2 FROM ({CLEAN_PEOPLE})
    UNION ALL SELECT 'wide', count(*), 1 FROM ({wide_table_sql()})
)
"""

ETL_APPEND = f"SELECT table_name, row_count FROM ({ETL_RERUN_APPEND}) WHERE run_no = 1"

ETL_RESTART_AFTER_STOP = f"""
SELECT person_id, vehicle_id, crash_unit_id, crash_record_id_cv, injuries_total FROM ({wide_table_sql()})
"""

COPY_RAW_TO_TABLE = "SELECT * FROM crashes"

PUBLISH_REPORT_TABLE = f"SELECT {', '.join(REPORT_COLUMNS)} FROM ({wide_table_sql()})"

CRASH_DOCUMENTS = f"""
WITH person AS (SELECT crash_record_id, {number("vehicle_id")} AS vehicle_id, person_id FROM people),
unit AS (
    SELECT *, (
        SELECT count(DISTINCT person_id) FROM person
        WHERE person.crash_record_id = listed.crash_record_id AND person.vehicle_id = listed.vehicle_id
    ) AS occupants
    FROM (
        SELECT DISTINCT crash_record_id, crash_unit_id, unit_type, {number("vehicle_id")} AS vehicle_id FROM vehicles
    ) listed
)
SELECT crash_record_id,
    (SELECT count(DISTINCT person_id) FROM person WHERE person.crash_record_id = crash.crash_record_id) AS person_count,
    coalesce((
        SELECT list(
            struct_pack(crash_unit_id, unit_type, vehicle_id, occupants)
            ORDER BY crash_unit_id, unit_type NULLS FIRST, vehicle_id NULLS FIRST
        )
        FROM unit WHERE unit.crash_record_id = crash.crash_record_id
    ), []) AS units
FROM (SELECT DISTINCT crash_record_id FROM crashes) crash
"""
