"""DuckDB SQL equivalents of the dashboard jobs."""

from __future__ import annotations

from crashlake.plans.duckdb_sql import (
    CLEAN_CRASHES,
    CORRECTED_WIDE_TABLE,
    wide_table_sql,
)

_WIDE_CTE = f"WITH wide AS MATERIALIZED ({wide_table_sql()})"

_INJURY_KEYS = {
    "injuries_by_lighting": "lighting_condition",
    "injuries_by_weather": "weather_condition",
    "injuries_by_direction": "street_direction",
    "injuries_by_hour": "crash_hour",
    "injuries_by_severity": "most_severe_injury",
    "injuries_by_road_defect": "road_defect",
}
_COUNT_CHART_SPECS = {
    "count_by_vehicle_year": ("vehicle_year", "vehicle_year IS NOT NULL"),
    "count_by_vehicle_defect": (
        "vehicle_defect",
        "vehicle_defect NOT IN ('UNKNOWN', 'NONE', 'OTHER')",
    ),
    "count_by_contact_point": (
        "first_contact_point",
        "first_contact_point != 'UNKNOWN'",
    ),
    "count_by_vehicle_type": (
        "vehicle_type",
        "vehicle_type NOT IN ('UNKNOWN/NA', 'NONE', 'OTHER')",
    ),
    "count_by_sex": ("sex", "true"),
}


def _injury_totals_sql(key: str) -> str:
    return f"""
    {_WIDE_CTE}
    SELECT {key}, CAST(sum(injuries_total) AS BIGINT) AS injuries_total,
        CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS sort_order
    FROM wide WHERE {key} IS NOT NULL GROUP BY {key}
    """


def _person_counts_sql(key: str, condition: str) -> str:
    return f"""
    {_WIDE_CTE}
    SELECT {key}, count(*) AS person_count, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS count_rank
    FROM wide WHERE {condition} GROUP BY {key}
    """


def lighting_matrix_sql(key: str, source: str = "wide") -> str:
    """Return SQL counting rows by lighting condition and ``key``, with missing cells as 0 and the overall min/max."""
    return f"""
    SELECT *, min(person_count) OVER () AS cell_min, max(person_count) OVER () AS cell_max
    FROM (
        WITH seen AS (
            SELECT lighting_condition, {key}, count(*) AS size FROM {source}
            WHERE lighting_condition IS NOT NULL AND {key} IS NOT NULL GROUP BY ALL
        )
        SELECT lighting_condition, {key}, coalesce(size, 0) AS person_count
        FROM (
            SELECT lighting_condition, unnest((SELECT list(DISTINCT {key}) FROM seen)) AS {key}
            FROM (SELECT DISTINCT lighting_condition FROM seen)
        ) LEFT JOIN seen USING (lighting_condition, {key})
    )
    """


def _filterable_cells_sql(source: str, extra_key: str = "") -> str:
    def chart_cells_sql(report: str, key: str, condition: str, agg_expr: str) -> str:
        category, axis = (
            ("NULL", key) if key in ("crash_hour", "vehicle_year") else (key, "NULL")
        )
        return f"""
        SELECT {extra_key} '{report}' AS report, CAST({category} AS VARCHAR) AS category,
            CAST(NULL AS VARCHAR) AS weekday_text, CAST({axis} AS DOUBLE) AS axis_number,
            CAST({agg_expr} AS BIGINT) AS total
        FROM {source} WHERE {condition} GROUP BY {extra_key} {key}
        """

    injury_queries = [
        chart_cells_sql(report, key, f"{key} IS NOT NULL", "sum(injuries_total)")
        for report, key in _INJURY_KEYS.items()
    ]
    count_queries = [
        chart_cells_sql(report, *spec, "count(*)")
        for report, spec in _COUNT_CHART_SPECS.items()
    ]
    return " UNION ALL ".join(injury_queries + count_queries)


INJURIES_BY_LIGHTING = f"""
{_WIDE_CTE}
SELECT lighting_condition, CAST(sum(injuries_total) AS BIGINT) AS injuries_total,
    sum(injuries_total) / nullif(sum(sum(injuries_total)) OVER (), 0) AS share
FROM wide WHERE lighting_condition IS NOT NULL GROUP BY lighting_condition
"""
INJURIES_BY_WEATHER = _injury_totals_sql("weather_condition")
INJURIES_BY_DIRECTION = _injury_totals_sql("street_direction")
INJURIES_BY_HOUR = _injury_totals_sql("crash_hour")
INJURIES_BY_SEVERITY = _injury_totals_sql("most_severe_injury")
INJURIES_BY_ROAD_DEFECT = _injury_totals_sql("road_defect")

LIGHTING_BY_WEEKDAY = f"{_WIDE_CTE} {lighting_matrix_sql('crash_day_of_week')}"
LIGHTING_BY_MONTH = f"{_WIDE_CTE} {lighting_matrix_sql('crash_month')}"

COUNT_BY_VEHICLE_YEAR = _person_counts_sql(*_COUNT_CHART_SPECS["count_by_vehicle_year"])
COUNT_BY_VEHICLE_DEFECT = _person_counts_sql(
    *_COUNT_CHART_SPECS["count_by_vehicle_defect"]
)
COUNT_BY_CONTACT_POINT = _person_counts_sql(
    *_COUNT_CHART_SPECS["count_by_contact_point"]
)
COUNT_BY_VEHICLE_TYPE = _person_counts_sql(*_COUNT_CHART_SPECS["count_by_vehicle_type"])
COUNT_BY_SEX = _person_counts_sql(*_COUNT_CHART_SPECS["count_by_sex"])
FATAL_CONTACT_POINTS = _person_counts_sql(
    "first_contact_point",
    "first_contact_point != 'UNKNOWN' AND injury_classification = 'FATAL'",
)

FILTER_OPTIONS = f"""
{_WIDE_CTE}
SELECT 'device_condition' AS dimension, device_condition AS option_value FROM wide
UNION SELECT 'lighting_condition', lighting_condition FROM wide
"""


def _dashboard_sql(wide_sql: str, condition: str = "true") -> str:
    return f"""
    WITH wide AS MATERIALIZED ({wide_sql}), selected AS (SELECT * FROM wide WHERE {condition})
    {_filterable_cells_sql("selected")}
    UNION ALL SELECT 'lighting_by_weekday', lighting_condition, crash_day_of_week, NULL, person_count
    FROM ({lighting_matrix_sql("crash_day_of_week")})
    UNION ALL SELECT 'lighting_by_month', lighting_condition, NULL, crash_month, person_count
    FROM ({lighting_matrix_sql("crash_month")})
    """


DASHBOARD_REFRESH = _dashboard_sql(wide_table_sql())

CHARTS_FROM_STORED_WIDE = _dashboard_sql(
    CORRECTED_WIDE_TABLE,
    """device_condition IN ('NO CONTROLS', 'FUNCTIONING PROPERLY')
    AND lighting_condition IN ('DARKNESS', 'DARKNESS, STREET LIT')""",
)

_LENIENT_WIDE = wide_table_sql(
    crashes="(SELECT * REPLACE (coalesce(street_direction, 'Unknown') AS street_direction) FROM crashes)",
    people="(SELECT * REPLACE (coalesce(sex, 'NOT RECORDED') AS sex) FROM people)",
).replace("<= 2024", "<= 2025")

RULE_CHANGE_IMPACT = f"""
SELECT report, category, weekday_text, axis_number, CAST(sum(earlier) AS BIGINT) AS total_before,
    CAST(sum(later) AS BIGINT) AS total_after, total_after - total_before AS difference
FROM (
    SELECT *, total AS earlier, 0 AS later FROM ({DASHBOARD_REFRESH})
    UNION ALL SELECT *, 0, total FROM ({_dashboard_sql(_LENIENT_WIDE)})
)
GROUP BY report, category, weekday_text, axis_number
"""


def _matches_selection_sql(value: str, selected_values: str) -> str:
    return f"""(
        coalesce(len({selected_values}), 0) = 0
        OR len([choice FOR choice IN {selected_values} IF choice IS NOT DISTINCT FROM {value}]) > 0
    )"""


DASHBOARD_BY_SELECTION = f"""
{_WIDE_CTE},
chosen AS MATERIALIZED (
    SELECT selection_id, wide.* FROM wide JOIN filter_selections
    ON {_matches_selection_sql("device_condition", "device_conditions")}
    AND {_matches_selection_sql("lighting_condition", "lighting_conditions")}
)
SELECT * EXCLUDE (weekday_text) FROM ({_filterable_cells_sql("chosen", "selection_id,")})
"""

FILTER_CUBE = f"""
{_WIDE_CTE}
SELECT crash_hour, grouping(device_condition) = 1 AS all_devices, device_condition,
    grouping(lighting_condition) = 1 AS all_lightings, lighting_condition, count(*) AS person_count,
    CAST(sum(injuries_total) AS BIGINT) AS injuries_total, count(DISTINCT crash_record_id_cv) AS crash_count
FROM wide WHERE crash_record_id_cv IS NOT NULL GROUP BY crash_hour, CUBE (device_condition, lighting_condition)
"""

INJURY_OVERCOUNT = f"{_WIDE_CTE}, crash AS MATERIALIZED ({CLEAN_CRASHES})" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS dimension, CAST(value AS VARCHAR) AS category, count(*) AS crash_count,
        CAST(sum(worst) AS BIGINT) AS true_injuries,
        (SELECT CAST(coalesce(sum(injuries_total), 0) AS BIGINT) FROM wide WHERE {key} = value) AS dashboard_injuries
    FROM (SELECT {key} AS value, max(injuries_total) AS worst FROM crash GROUP BY {key}, crash_record_id)
    WHERE value IS NOT NULL GROUP BY value
    """ for key in _INJURY_KEYS.values()
)

INJURY_RATE_BY_SPEED_AND_AIRBAG = f"""
{_WIDE_CTE}
SELECT posted_speed_limit, crash_type, airbag_deployed, count(*) AS person_count,
    count(*) FILTER (injury_classification != 'NO INJURY') AS injured_count,
    count(*) FILTER (injury_classification = 'FATAL') AS fatal_count, injured_count / person_count AS injury_rate
FROM wide
WHERE crash_record_id_cv IS NOT NULL
    AND injury_classification IN ('NO INJURY', 'POSSIBLE', 'MINOR', 'INCAPACITATING', 'FATAL')
GROUP BY posted_speed_limit, crash_type, airbag_deployed
"""
