"""DuckDB SQL reference queries for `airports`."""

from wayfold.plans.flights.inputs_sql import SPLIT_LINES
from wayfold.plans.graph_sql import (
    DEGREES,
    ROUTES,
    build_distances_cte,
    build_pagerank_cte,
)

_OPERATED_FLIGHTS = f"""
{SPLIT_LINES},
flown AS (
    SELECT *, origin AS src, dest AS dst FROM fields
    WHERE cancelled = '0' AND origin NOT IN ('', 'NA') AND dest NOT IN ('', 'NA')
)
"""

_GRAPH = f"""
{_OPERATED_FLIGHTS},
edges AS (SELECT src, dst FROM flown),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges),
{ROUTES}
"""

AIRPORT_RANKS = f"""
WITH RECURSIVE {_GRAPH}, {DEGREES}, {build_pagerank_cte()}
SELECT id, in_degree, out_degree, pagerank FROM degrees JOIN ranks USING (id)
"""

AIRPORT_DISTANCES = f"""
WITH RECURSIVE {_GRAPH}, {build_distances_cte("outward", "ORD")}, {build_distances_cte("homeward", "ORD", "dst", "src")}
SELECT id, outward.hops AS hops_from, homeward.hops AS hops_to
FROM vertices LEFT JOIN outward USING (id) LEFT JOIN homeward USING (id)
"""

AIRCRAFT_ROUND_TRIPS = f"""
WITH {_OPERATED_FLIGHTS},
legs AS (
    SELECT line, min(line_id) AS line_id, tail_num, [year, month, day_of_month] AS day, src, dst,
        crs_dep_time::INT // 100 * 60 + crs_dep_time::INT % 100 AS start
    FROM flown WHERE tail_num NOT IN ('', 'NA') AND regexp_full_match(crs_dep_time, '[0-9]{{1,4}}')
    GROUP BY ALL
)
SELECT ab.line_id AS ab_line_id, bc.line_id AS bc_line_id, ca.line_id AS ca_line_id, tail_num,
    ab.src AS a_id, bc.src AS b_id, ca.src AS c_id, ca.start - ab.start AS duration
FROM legs ab JOIN legs bc USING (tail_num, day) JOIN legs ca USING (tail_num, day)
WHERE ab.dst = bc.src AND bc.dst = ca.src AND ca.dst = ab.src
    AND ab.src <> ab.dst AND bc.src <> bc.dst AND ab.start < bc.start AND bc.start < ca.start
"""
