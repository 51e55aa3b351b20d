"""DuckDB SQL equivalents of the queries in `ranks`."""

from wayfold.plans.graph_sql import (
    DEGREES,
    STRONG_COMPONENTS,
    WEAK_COMPONENTS,
    build_distances_cte,
    build_pagerank_cte,
    build_shortest_paths_cte,
)
from wayfold.plans.trips.inputs import MARKET, ORCHARD, TERMINAL
from wayfold.plans.trips.inputs_sql import GRAPH, RECORDS, build_graph_ctes

STATION_RANKS = f"WITH RECURSIVE {GRAPH}, {DEGREES}, {build_pagerank_cte()} SELECT id, pagerank FROM ranks"

_MARKET_PAGERANK_CTE = build_pagerank_cte(seed=f"id = '{MARKET}'")
RANKS_FROM_MARKET = f"""
WITH RECURSIVE {GRAPH}, {DEGREES}, {_MARKET_PAGERANK_CTE} SELECT id, pagerank FROM ranks
"""

MONTHLY_RANKS = f"""
WITH RECURSIVE {RECORDS},
monthly AS (
    SELECT if(src IS NULL, NULL, [file_month, src]) AS src,
        if(dst IS NULL, NULL, [file_month, dst]) AS dst
    FROM records
),
{build_graph_ctes("monthly")}, {DEGREES}, {build_pagerank_cte()},
scaled AS (
    SELECT id[1] AS file_month, id[2] AS station,
        score / avg(score) OVER (PARTITION BY id[1]) AS pagerank
    FROM ranks
),
months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS month_before
    FROM trips GROUP BY file_month
)
SELECT now.file_month, now.station AS id, now.pagerank, earlier.pagerank AS previous_pagerank
FROM scaled now JOIN months USING (file_month)
    LEFT JOIN scaled earlier ON earlier.file_month = month_before AND earlier.station = now.station
"""

_DEGREE_RATIO = "nullif(in_degree, 0) / nullif(out_degree, 0)"
_PATHS = build_shortest_paths_cte(f"id = '{TERMINAL}'", f"id = '{ORCHARD}'")

GRAPH_REPORT = f"""
WITH RECURSIVE {GRAPH}, {DEGREES}, {build_pagerank_cte()}, {_PATHS}
SELECT section,
    (row_number() OVER (
        PARTITION BY section ORDER BY if(section = 'ratio_low', score, -score), item
    ))::INT AS place,
    item, score
FROM (
    SELECT 'pagerank' AS section, id AS item, round(pagerank, 6) AS score FROM ranks
    UNION ALL SELECT 'stations', NULL, count(*) FROM vertices
    UNION ALL SELECT 'edges', NULL, count(*) FROM edges
    UNION ALL SELECT 'routes', src || ' > ' || dst, n_trips FROM routes
        WHERE '{MARKET}' IN (src, dst)
    UNION ALL SELECT 'paths', path, hops FROM paths
    UNION ALL SELECT 'in_degree', id, nullif(in_degree, 0) FROM degrees
    UNION ALL SELECT 'out_degree', id, nullif(out_degree, 0) FROM degrees
    UNION ALL SELECT unnest(['ratio_high', 'ratio_low']), id, {_DEGREE_RATIO} FROM degrees
)
WHERE score IS NOT NULL QUALIFY place <= 10
"""

STATION_PROFILES = f"""
WITH RECURSIVE {GRAPH}, {DEGREES}, {build_pagerank_cte()}, {WEAK_COMPONENTS}, {STRONG_COMPONENTS},
{build_distances_cte("outward", TERMINAL)}
SELECT id, in_degree, out_degree, {_DEGREE_RATIO} AS degree_ratio, pagerank,
    weak.component AS weak_component, strong.component AS strong_component, hops
FROM degrees JOIN ranks USING (id) JOIN weak USING (id) JOIN strong USING (id)
    LEFT JOIN outward USING (id)
"""
