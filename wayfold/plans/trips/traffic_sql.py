"""DuckDB SQL equivalents of the queries in `traffic`."""

from wayfold.plans.graph_sql import DEGREES
from wayfold.plans.trips.inputs import MARKET
from wayfold.plans.trips.inputs_sql import GRAPH

GRAPH_SIZE = f"""
WITH {GRAPH}
SELECT (SELECT count(*) FROM vertices) AS stations,
    (SELECT count(*) FROM edges) AS edges,
    (SELECT count(*) FROM trips) AS trip_rows,
    (SELECT count(*) FROM records WHERE src IS NULL OR dst IS NULL) AS incomplete_rows,
    (SELECT count(*) FROM routes) AS routes,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops
"""

ROUTE_COUNTS = f"WITH {GRAPH} SELECT * FROM routes"

MARKET_ROUTES = f"""
WITH {GRAPH}
SELECT (row_number() OVER (ORDER BY n_trips DESC, src, dst))::INT AS place, *
FROM routes WHERE '{MARKET}' IN (src, dst) QUALIFY place <= 10
"""

BUSIEST_ROUTES_PER_STATION = f"""
WITH {GRAPH}
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n_trips DESC, src, dst))::INT AS place,
    src, dst, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY id) AS share
FROM (SELECT DISTINCT unnest([src, dst]) AS id, * FROM routes) QUALIFY place <= 10
"""

DEGREES_BY_DIRECTION = f"""
WITH {GRAPH}
SELECT dst AS id, 'in' AS direction, count(*) AS degree FROM edges GROUP BY dst
UNION ALL
SELECT src, 'out', count(*) FROM edges GROUP BY src
"""

DEGREE_RATIOS = f"""
WITH {GRAPH}, {DEGREES}
SELECT *, in_degree / out_degree AS degree_ratio FROM degrees WHERE in_degree > 0 AND out_degree > 0
"""

_MOVEMENTS = """
movements AS (
    SELECT dst AS id, ended_at AS time, true AS arriving FROM edges WHERE ended_at IS NOT NULL
    UNION ALL
    SELECT src, started_at, false FROM edges WHERE started_at IS NOT NULL
)
"""
_FLOW_AGGREGATES = "count(*) FILTER (arriving) AS arrivals, count(*) FILTER (NOT arriving) AS departures"

HOURLY_FLOW = f"""
WITH {GRAPH}, {_MOVEMENTS}
SELECT id, hour(time)::INT AS hour_of_day, {_FLOW_AGGREGATES}, arrivals / nullif(departures, 0) AS degree_ratio
FROM movements GROUP BY id, hour_of_day
"""

DAILY_FLOW = f"""
WITH {GRAPH}, {_MOVEMENTS}
SELECT id, time::DATE AS flow_date, {_FLOW_AGGREGATES} FROM movements GROUP BY id, flow_date
"""

HEAVY_ROUTES = f"""
WITH {GRAPH}
SELECT *, (sum(n_trips) OVER ())::BIGINT AS total_trips FROM routes
QUALIFY n_trips * 1000 >= total_trips
"""

DISTINCT_TRIPS_PER_ROUTE = f"""
WITH {GRAPH}
SELECT src, dst, count(DISTINCT trip_id) AS n_trips, max(started_at) AS last_started_at
FROM edges GROUP BY src, dst
"""
