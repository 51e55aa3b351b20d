"""DuckDB SQL queries for rolling late-arrival rates and delay propagation chains."""

from wayfold.plans.flights.inputs_sql import TYPED_FLIGHTS

_DISTINCT_FLIGHTS = f"""
{TYPED_FLIGHTS},
once AS (
    SELECT f.*, v.year, v.tail_num FROM all_flights f JOIN valid v USING (line_id)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY v.line)
)
"""

_HISTORY_GROUP_KEYS = {
    "origin": "origin",
    "carrier": "unique_carrier",
    "route": "origin, dest",
}
_HISTORY_WINDOW_FRAME = (
    "RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING"
)
_HISTORY_COLUMNS = ", ".join(
    f"{measure} OVER (PARTITION BY {keys} ORDER BY flight_date {_HISTORY_WINDOW_FRAME}) AS {name}_{suffix}"
    for name, keys in _HISTORY_GROUP_KEYS.items()
    for measure, suffix in (("count(*)", "flights"), ("avg(label)", "late_share"))
)

ROLLING_LATE_RATES = f"""
WITH {_DISTINCT_FLIGHTS},
dated AS (
    SELECT *, try_cast(written AS DATE) AS flight_date, (arr_delay > 15)::INT AS label
    FROM (SELECT *, concat_ws('-', year, month, day_of_month) AS written FROM once)
    WHERE regexp_full_match(written, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND year != '0000'
)
SELECT line_id, flight_date, label, {_HISTORY_COLUMNS} FROM dated WHERE flight_date IS NOT NULL
"""

DELAY_CHAINS = f"""
WITH {_DISTINCT_FLIGHTS},
legs AS (
    SELECT *, [tail_num, year, month, day_of_month] AS duty FROM once
    WHERE tail_num NOT IN ('', 'NA')
),
marked AS (
    SELECT *, (lag(arr_delay) OVER flown > 15 AND lag(dest) OVER flown = origin AND dep_delay > 0)
        IS NOT TRUE AS is_first
    FROM legs WINDOW flown AS (PARTITION BY duty ORDER BY crs_dep_time, line_id)
),
chained AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY duty ORDER BY crs_dep_time, line_id) AS chain
    FROM marked WHERE arr_delay > 15
)
SELECT max(line_id) FILTER (is_first) AS line_id, tail_num, max(origin) FILTER (is_first) AS origin,
    max(arr_delay) FILTER (is_first) AS first_delay, count(*) AS legs,
    coalesce(sum(arr_delay) FILTER (NOT is_first), 0) AS knock_on_delay
FROM chained GROUP BY duty, tail_num, chain
"""
