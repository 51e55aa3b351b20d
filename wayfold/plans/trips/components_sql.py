"""DuckDB SQL equivalents of the `components` queries."""

from wayfold.plans.graph_sql import NEIGHBOURS, STRONG_COMPONENTS, WEAK_COMPONENTS
from wayfold.plans.trips.inputs_sql import (
    GRAPH,
    NEW_RECORDS,
    RECORDS,
    build_graph_ctes,
    build_sample_predicate,
)

WEAK_LABELS = f"WITH RECURSIVE {GRAPH}, {WEAK_COMPONENTS} SELECT * FROM weak"

WEAK_LABELS_WITH_SIZES = f"""
SELECT *, count(*) OVER (PARTITION BY component) AS stations FROM ({WEAK_LABELS})
"""

STRONG_LABELS = f"WITH RECURSIVE {GRAPH}, {STRONG_COMPONENTS} SELECT * FROM strong"

_LABELLED_ROUTES = f"""
{GRAPH}, {STRONG_COMPONENTS},
labelled AS (
    SELECT a.component AS src_component, b.component AS dst_component, n_trips
    FROM routes JOIN strong a ON a.id = src JOIN strong b ON b.id = dst
)
"""

STRONG_SIZES = f"""
WITH RECURSIVE {_LABELLED_ROUTES}
SELECT component, count(*) AS stations,
    (
        SELECT coalesce(sum(n_trips), 0)::BIGINT FROM labelled
        WHERE src_component = component AND dst_component = component
    ) AS inner_trips
FROM strong GROUP BY component
"""

FLOWS_BETWEEN_COMPONENTS = f"""
WITH RECURSIVE {_LABELLED_ROUTES}
SELECT src_component, dst_component, sum(n_trips)::BIGINT AS n_trips, count(*) AS n_routes
FROM labelled WHERE src_component <> dst_component GROUP BY ALL
"""

SAMPLED_LABELS = f"""
WITH RECURSIVE {RECORDS}, {build_graph_ctes(usable=build_sample_predicate("trip_id"))},
{WEAK_COMPONENTS}, {STRONG_COMPONENTS}
SELECT id, weak.component AS weak_component, strong.component AS strong_component,
    count(*) OVER (PARTITION BY strong.component) AS strong_size
FROM weak JOIN strong USING (id)
"""

OLD_AND_NEW_LABELS = f"""
SELECT id, earlier.component AS old_component, later.component
FROM (
    WITH RECURSIVE {RECORDS}, {NEW_RECORDS},
    {build_graph_ctes("(SELECT src, dst FROM records UNION ALL SELECT src, dst FROM new_records)")},
    {WEAK_COMPONENTS}
    SELECT * FROM weak
) later LEFT JOIN ({WEAK_LABELS}) earlier USING (id)
"""

COMMUNITIES = f"""
WITH RECURSIVE {GRAPH}, {NEIGHBOURS},
labels(step, id, label) AS (
    SELECT 0, id, id FROM vertices
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT step, dst, label, count(*) AS votes
        FROM labels JOIN neighbours ON id = src WHERE step < 5 GROUP BY ALL
    )
    GROUP BY step, dst
)
SELECT *, count(*) OVER (PARTITION BY community) AS community_size
FROM (SELECT id, arg_max(label, step) AS community FROM labels GROUP BY id)
"""
