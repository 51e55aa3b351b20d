"""DuckDB SQL equivalents of the `paths` queries."""

from wayfold.plans.graph_sql import build_distances_cte, build_shortest_paths_cte
from wayfold.plans.trips.inputs import ORCHARD, TERMINAL
from wayfold.plans.trips.inputs_sql import GRAPH, RECORDS, build_graph_ctes

_ORCHARD_PATHS_CTE = build_shortest_paths_cte(f"id = '{TERMINAL}'", f"id = '{ORCHARD}'")
_HILL_TO_HARBOUR_PATHS_CTE = build_shortest_paths_cte(
    "starts_with(id, 'Upper ')", "ends_with(id, '(Harbour)')"
)
_SUBSCRIBER_GRAPH = build_graph_ctes(usable="user_type = 'Subscriber'")

PATHS_TO_ORCHARD = (
    f"WITH RECURSIVE {GRAPH}, {_ORCHARD_PATHS_CTE} SELECT path, hops FROM paths"
)

SUBSCRIBER_PATHS_TO_ORCHARD = f"""
WITH RECURSIVE {RECORDS}, {_SUBSCRIBER_GRAPH}, {_ORCHARD_PATHS_CTE} SELECT path, hops, min_trips FROM paths
"""

PATHS_FROM_HILL_TO_HARBOUR = f"""
WITH RECURSIVE {GRAPH}, {_HILL_TO_HARBOUR_PATHS_CTE} SELECT path, from_id, to_id, hops FROM paths
"""

REQUEST_ANSWERS = f"""
WITH RECURSIVE {GRAPH},
walks(request_id, goal, max_hops, id, hops, n) AS (
    SELECT request_id, to_station,
        least(coalesce(max_hops, 5), (SELECT count(*) FROM vertices)), id, 0, 1::DOUBLE
    FROM path_requests JOIN vertices ON id = from_station WHERE coalesce(max_hops, 5) >= 0
    UNION ALL
    SELECT request_id, goal, max_hops, dst, hops + 1, least(sum(n), 1e30)
    FROM walks JOIN routes ON id = src WHERE hops < max_hops GROUP BY ALL
)
SELECT request_id, min(hops) AS hops, coalesce(arg_min(n, hops), 0)::BIGINT AS n_paths
FROM path_requests LEFT JOIN (SELECT * FROM walks WHERE id = goal) USING (request_id)
GROUP BY request_id
"""

TERMINAL_DISTANCES = f"""
WITH RECURSIVE {GRAPH},
{build_distances_cte("outward", TERMINAL)},
{build_distances_cte("homeward", TERMINAL, "dst", "src")}
SELECT id, outward.hops AS hops_from, homeward.hops AS hops_to
FROM vertices LEFT JOIN outward USING (id) LEFT JOIN homeward USING (id)
"""
