"""DuckDB SQL equivalents of the `ingest` queries."""

from wayfold.plans.trips.inputs import MARKET
from wayfold.plans.trips.inputs_sql import (
    GRAPH,
    NEW_RECORDS,
    RECORDS,
    build_sample_predicate,
)

PARSED_TRIP_FILES = f"WITH {NEW_RECORDS} SELECT * EXCLUDE (src, dst) FROM new_records"

TIMED_EDGES = f"""
WITH {GRAPH}
SELECT trip_id, src, dst, bike_id, started_at, ended_at,
    date_diff('second', started_at, ended_at) AS elapsed_seconds
FROM edges
"""

QUALITY_ISSUES_PER_MONTH = f"""
WITH {RECORDS},
deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY file_month) AS delivery,
        min(trip_id) OVER (PARTITION BY src, dst, bike_id, start_time, end_time) AS first_id
    FROM records
)
SELECT file_month, count(*) AS trip_rows, count(*) FILTER (delivery > 1) AS redelivered,
    count(*) FILTER (delivery = 1 AND trip_id > first_id) AS renumbered,
    count(*) FILTER (src IS NULL OR dst IS NULL) AS missing_station,
    count(*) FILTER (bike_id IS NULL) AS missing_bike,
    count(*) FILTER (started_at IS NULL OR ended_at IS NULL) AS unreadable_time,
    count(*) FILTER (ended_at < started_at) AS ends_before_start,
    count(*) FILTER (strftime(started_at, '%Y-%m') <> file_month) AS from_other_month
FROM deliveries GROUP BY file_month
"""

NAME_VARIANTS = """
SELECT station_id, name, count(*) AS mentions,
    first(name) OVER (PARTITION BY station_id ORDER BY count(*) DESC, name) AS usual_name
FROM (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
        unnest([start_station_name, end_station_name]) AS name
    FROM trips
)
WHERE station_id IS NOT NULL AND name IS NOT NULL
GROUP BY station_id, name QUALIFY name <> usual_name
"""

VERTEX_MENTIONS = f"""
WITH {RECORDS}
SELECT id, count(*) AS mentions, count(*) FILTER (src IS NOT NULL AND dst IS NOT NULL) AS edge_ends
FROM (SELECT src, dst, unnest([src, dst]) AS id FROM records) WHERE id IS NOT NULL GROUP BY id
"""

MARKET_SUBGRAPH = f"""
WITH {GRAPH}
SELECT 'edge' AS kind, src, dst, trip_id FROM edges WHERE '{MARKET}' IN (src, dst)
UNION ALL
SELECT 'vertex', id, NULL, NULL FROM vertices
"""

SAMPLED_EDGES = f"""
WITH {GRAPH} SELECT trip_id, src, dst, bike_id FROM edges WHERE {build_sample_predicate("trip_id")}
"""

ROUTE_GROWTH = f"""
WITH {RECORDS}, {NEW_RECORDS},
merged AS (
    SELECT src, dst, bool_or(is_old) AS is_old
    FROM (
        SELECT src, dst, bike_id, start_time, end_time, true AS is_old FROM records
        UNION ALL
        SELECT src, dst, bike_id, start_time, end_time, false FROM new_records
    )
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst, bike_id, start_time, end_time
)
SELECT src, dst, count(*) FILTER (is_old) AS trips_before,
    count(*) FILTER (NOT is_old) AS trips_added, count(*) AS trips_after
FROM merged GROUP BY src, dst
"""

EDGE_FIELDS = f"""
WITH {NEW_RECORDS},
cells AS (
    SELECT r.line_id, src, dst, l.fields, unnest(h.fields) AS column_name,
        generate_subscripts(h.fields, 1)::INT AS place
    FROM new_records r JOIN parsed l USING (line_id) JOIN headers h ON h.file_name = r.file_name
    WHERE src IS NOT NULL AND dst IS NOT NULL
)
SELECT line_id, place AS position, src, dst, column_name, nullif(fields[place], '') AS field_text
FROM cells
"""

CLEAN_EDGES = """
WITH once AS (SELECT DISTINCT ON (trip_id) * FROM trips),
ends AS (
    SELECT start_station_id AS number, start_station_name AS name FROM once
    UNION ALL SELECT end_station_id, end_station_name FROM once
),
usual AS (
    SELECT number, name FROM ends WHERE name != 'NULL' GROUP BY number, name
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY count(*) DESC, name) = 1
),
named AS (
    SELECT trips.*, coalesce(s.name, nullif(start_station_name, 'NULL')) AS src,
        coalesce(e.name, nullif(end_station_name, 'NULL')) AS dst
    FROM trips
    LEFT JOIN usual s ON s.number = start_station_id
    LEFT JOIN usual e ON e.number = end_station_id
)
SELECT min(trip_id) AS trip_id, src, dst, bike_id, start_time, end_time, count(*) AS source_rows,
    arg_min((src = start_station_name AND dst = end_station_name) IS NOT TRUE, trip_id) AS renamed
FROM named WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src, dst, bike_id, start_time, end_time
"""
