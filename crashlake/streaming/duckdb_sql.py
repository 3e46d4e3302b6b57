"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from __future__ import annotations

from crashlake.analysis.duckdb_sql import crash_totals_sql
from crashlake.corrections.duckdb_sql import REFRESH_WIDE_TABLE
from crashlake.dashboard.duckdb_sql import DASHBOARD_REFRESH
from crashlake.functions.duckdb_sql import time
from crashlake.plans.duckdb_sql import (
    BUILD_WIDE_TABLE,
    CLEAN_VEHICLES,
    VALID_RESPONSES,
    RECORD_ID,
    records_sql,
)

STREAM_LAND_PAGES = f"""
SELECT response_id, record_no, dataset, {RECORD_ID} AS record_id, record['crash_date'] AS crash_date
FROM ({records_sql(VALID_RESPONSES)})
"""

STREAM_CLEAN_VEHICLES = f"SELECT DISTINCT * FROM ({CLEAN_VEHICLES})"

STREAM_WIDE_TABLE = BUILD_WIDE_TABLE

STREAM_CRASH_VEHICLE_MATCH = f"""
SELECT DISTINCT crash_record_id, crash_unit_id, {time("crashes.crash_date")} AS crash_time,
    {time("vehicles.crash_date")} AS vehicle_time, lighting_condition, unit_type
FROM crashes JOIN vehicles USING (crash_record_id)
WHERE abs(epoch_us(crash_time) - epoch_us(vehicle_time)) <= 3600000000
"""

STREAM_LATEST_PEOPLE = """
SELECT person_id, update_id, updated_at, crash_record_id, vehicle_id, injury_classification,
    count(*) OVER (PARTITION BY person_id) AS update_count
FROM person_updates QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, update_id DESC) = 1
"""

STREAM_HOURLY_INJURIES = crash_totals_sql(
    hour_start="date_trunc('hour', moment)", lighting_condition="lighting_condition"
)

STREAM_DASHBOARD = DASHBOARD_REFRESH

STREAM_CORRECTIONS = REFRESH_WIDE_TABLE
