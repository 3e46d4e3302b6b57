"""DuckDB reference queries for the analysis jobs. Approximate results are tested against error bounds instead."""

from __future__ import annotations

from crashlake.analysis.causes import CONDITION_COLUMNS
from crashlake.functions.duckdb_sql import integer, name, number, time

_TIMESTAMPED_CRASHES = (
    f"(SELECT *, {time('crash_date')} AS moment FROM crashes WHERE moment IS NOT NULL)"
)

GEOLOCATED_CRASHES = f"""(
SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon FROM crashes
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND lat != 0 AND lon != 0
)"""


def crash_totals_sql(**keys: str) -> str:
    """Build SQL that counts distinct timestamped crashes and sums their maximum injury counts, grouped by ``keys``."""
    aliased_keys = ", ".join(
        f"{expression} AS {key}" for key, expression in keys.items()
    )
    return f"""
    SELECT {", ".join(keys)}, count(*) AS crash_count, CAST(coalesce(sum(worst), 0) AS BIGINT) AS injuries_total
    FROM (
        SELECT {aliased_keys}, crash_record_id, max({integer("injuries_total")}) AS worst FROM {_TIMESTAMPED_CRASHES} GROUP BY ALL
    )
    GROUP BY ALL
    """


DAILY_CRASH_TREND = f"""
WITH counted AS ({crash_totals_sql(crash_day="CAST(moment AS DATE)")}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(crash_day), max(crash_day), INTERVAL 1 DAY)) AS DATE) AS crash_day
    FROM counted
)
SELECT *,
    CASE WHEN row_number() OVER (ORDER BY crash_day) >= 7
        THEN avg(crash_count) OVER (ORDER BY crash_day ROWS 6 PRECEDING) END AS mean_7_days,
    lag(crash_count, 364) OVER (ORDER BY crash_day) AS count_year_before
FROM (
    SELECT crash_day, coalesce(crash_count, 0) AS crash_count, coalesce(injuries_total, 0) AS injuries_total
    FROM calendar LEFT JOIN counted USING (crash_day)
)
"""

TOP_STREETS_BY_MONTH = f"""
SELECT year_month,
    CAST(row_number() OVER (PARTITION BY year_month ORDER BY injuries_total DESC, crash_count DESC, street) AS INTEGER)
        AS place,
    street, crash_count, injuries_total
FROM ({crash_totals_sql(year_month="strftime(moment, '%Y-%m')", street=name("street_name"))})
WHERE street IS NOT NULL QUALIFY place <= 10
"""

NOTIFICATION_DELAY_BY_BEAT = f"""
SELECT beat_of_occurrence, count(*) AS crash_count,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(9 * count(*) + 9) // 10] AS p90_minutes,
    count(*) FILTER (minutes > 1440) AS late_count
FROM (
    SELECT beat_of_occurrence, crash_record_id, min(delay) // 60000000 AS minutes
    FROM (SELECT *, epoch_us({time("date_police_notified")}) - epoch_us(moment) AS delay FROM {_TIMESTAMPED_CRASHES})
    WHERE delay >= 0 GROUP BY beat_of_occurrence, crash_record_id
)
GROUP BY beat_of_occurrence
"""

TOP_CAUSES_BY_WEATHER = """
WITH used AS (SELECT * FROM crashes WHERE weather_condition IS NOT NULL),
named AS (
    SELECT * FROM (
        SELECT weather_condition, crash_record_id, unnest([prim_contributory_cause, sec_contributory_cause]) AS cause
        FROM used
    )
    WHERE cause NOT IN ('NONE', 'NOT DETERMINED')
)
SELECT weather_condition, cause, crash_count, crash_count / in_weather AS share,
    share / (with_cause / (SELECT count(DISTINCT crash_record_id) FROM used)) AS lift,
    CAST(rank() OVER (PARTITION BY weather_condition ORDER BY crash_count DESC) AS INTEGER) AS cause_rank
FROM (SELECT weather_condition, cause, count(DISTINCT crash_record_id) AS crash_count FROM named GROUP BY ALL)
JOIN (SELECT weather_condition, count(DISTINCT crash_record_id) AS in_weather FROM used GROUP BY ALL)
    USING (weather_condition)
JOIN (SELECT cause, count(DISTINCT crash_record_id) AS with_cause FROM named GROUP BY ALL) USING (cause)
QUALIFY cause_rank <= 3
"""

FREQUENT_CONDITION_SETS = f"""
WITH RECURSIVE used AS (SELECT * FROM crashes WHERE {integer("injuries_total")} > 0),
total AS (SELECT count(DISTINCT crash_record_id) FROM used),
items AS (
    SELECT DISTINCT crash_record_id, aspect || '=' || value AS item
    FROM used UNPIVOT (value FOR aspect IN ({", ".join(CONDITION_COLUMNS)}))
    WHERE value NOT IN ('', 'UNKNOWN', 'OTHER')
), subsets AS (
    SELECT crash_record_id, [item] AS conditions FROM items
    UNION ALL
    SELECT crash_record_id, list_append(conditions, item)
    FROM (
        SELECT * FROM subsets QUALIFY count(*) OVER (PARTITION BY conditions) >= greatest(2, (FROM total) / 50)
    ) JOIN items USING (crash_record_id)
    WHERE item > conditions[-1]
)
SELECT conditions, count(*) AS crash_count, count(*) / (FROM total) AS support
FROM subsets GROUP BY conditions HAVING count(*) >= 2 AND count(*) * 50 >= (FROM total)
"""

VULNERABLE_ROAD_USERS = """
SELECT person_type, lighting_condition, count(DISTINCT crash_record_id) AS crash_count,
    count(DISTINCT person_id) AS person_count,
    count(DISTINCT person_id) FILTER (injury_classification IN ('INCAPACITATING', 'FATAL')) AS serious_count,
    serious_count / person_count AS serious_share
FROM people JOIN crashes USING (crash_record_id)
WHERE person_type IN ('PEDESTRIAN', 'BICYCLE') GROUP BY person_type, lighting_condition
"""

VEHICLE_TYPE_PAIRS = f"""
WITH typed AS (
    SELECT DISTINCT crash_record_id, crash_unit_id, vehicle_type FROM vehicles
    WHERE vehicle_type NOT IN ('UNKNOWN/NA', 'NONE', 'OTHER')
)
SELECT a.vehicle_type AS type_a, b.vehicle_type AS type_b, count(DISTINCT crash_record_id) AS crash_count,
    count(DISTINCT crash_record_id) FILTER ({integer("injuries_total")} > 0) AS injury_crashes,
    injury_crashes / crash_count AS injury_share
FROM typed a JOIN typed b USING (crash_record_id) JOIN crashes USING (crash_record_id)
WHERE a.crash_unit_id != b.crash_unit_id AND a.vehicle_type <= b.vehicle_type GROUP BY type_a, type_b
"""

SECONDARY_CRASHES = f"""
WITH event AS MATERIALIZED (
    SELECT crash_record_id, epoch_us({time("crash_date")}) AS micros, radians(lat) AS phi, radians(lon) AS theta
    FROM {GEOLOCATED_CRASHES} WHERE micros IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY micros, lat, lon) = 1
)
SELECT a.crash_record_id AS first_id, b.crash_record_id AS second_id, (b.micros - a.micros) // 1000000 AS gap_seconds,
    2 * 6371000 * asin(sqrt(least(
        1, sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ** 2
    ))) AS distance_m
FROM event a JOIN event b ON b.micros > a.micros AND b.micros <= a.micros + 3600000000
WHERE distance_m <= 200
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT CAST(floor(CAST(latitude AS DECIMAL(30, 24)) * 1000) AS BIGINT) AS y,
        CAST(floor(CAST(longitude AS DECIMAL(30, 24)) * 1000) AS BIGINT) AS x,
        count(DISTINCT crash_record_id) AS crash_count
    FROM {GEOLOCATED_CRASHES} GROUP BY y, x HAVING crash_count >= 3
), reached AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT dense.y, dense.x, origin
    FROM (SELECT unnest([y - 1, y, y + 1]) AS y, x, origin FROM reached) near
    JOIN dense ON dense.y = near.y AND abs(dense.x - near.x) <= 1
)
SELECT y AS cell_y, x AS cell_x, crash_count, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
    CAST(sum(crash_count) OVER (PARTITION BY hotspot) AS BIGINT) AS hotspot_crashes
FROM dense JOIN (SELECT y, x, min(origin) AS hotspot FROM reached GROUP BY y, x) USING (y, x)
"""

DOUBLE_REPORT_GROUPS = f"""
WITH RECURSIVE report AS MATERIALIZED (
    SELECT DISTINCT crash_record_id, {name("street_name")} AS street, {name("street_direction")} AS direction,
        CAST({integer("street_no")} AS HUGEINT) AS house, epoch_us(moment) AS micros
    FROM {_TIMESTAMPED_CRASHES}
), link AS MATERIALIZED (
    SELECT DISTINCT a.crash_record_id AS here, b.crash_record_id AS there
    FROM report a JOIN report b USING (street, direction)
    WHERE here != there AND abs(a.house - b.house) <= 20 AND abs(a.micros - b.micros) <= 600000000
), reached AS (
    SELECT here, here AS origin FROM link
    UNION
    SELECT there, origin FROM reached JOIN link USING (here)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT here AS crash_record_id, min(origin) AS group_id FROM reached GROUP BY here)
"""

APPROX_FREQUENT_MODELS = """
SELECT make, model, count(*) AS count_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM vehicles WHERE make != 'UNKNOWN' AND model != 'UNKNOWN' GROUP BY make, model
QUALIFY count_estimate * 200 >= total_rows
"""
