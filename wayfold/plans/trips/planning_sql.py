"""DuckDB SQL equivalents of the `planning` queries that can be expressed in SQL."""

from wayfold.plans.trips.inputs_sql import RECORDS

STOCK_NEEDS = f"""
WITH {RECORDS},
once AS (SELECT DISTINCT ON (trip_id) * FROM records),
events AS (
    SELECT src AS id, started_at AS moment, -1 AS change FROM once
    UNION ALL SELECT dst, ended_at, 1 FROM once
),
balances AS (
    SELECT *, moment::DATE AS flow_date,
        sum(change) OVER (PARTITION BY id, moment::DATE ORDER BY moment)::BIGINT AS balance
    FROM events WHERE id IS NOT NULL AND moment IS NOT NULL
)
SELECT id, flow_date, greatest(0, -min(balance)) AS bikes_needed,
    greatest(0, max(balance)) AS docks_needed, arg_max(balance, moment) AS net_change,
    first(moment ORDER BY balance, moment) FILTER (balance < 0) AS lowest_at
FROM balances GROUP BY id, flow_date
"""
