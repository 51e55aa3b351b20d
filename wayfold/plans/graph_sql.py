"""Brute-force graph algorithms implemented as DuckDB CTEs.

They depend on `vertices (id)` and `edges (src, dst)`, and are intended for small graphs.
"""

ROUTES = "routes AS MATERIALIZED (SELECT src, dst, count(*) AS n_trips FROM edges GROUP BY ALL)"

DEGREES = """
degrees AS MATERIALIZED (
    SELECT id,
        (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
        (SELECT count(*) FROM edges WHERE src = id) AS out_degree
    FROM vertices
)
"""

NEIGHBOURS = """
neighbours AS MATERIALIZED (
    SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM routes WHERE src <> dst
)
"""

WEAK_COMPONENTS = f"""
{NEIGHBOURS},
joined(origin, id) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT origin, dst FROM joined JOIN neighbours ON id = src WHERE origin < dst
),
weak AS (SELECT id, min(origin) AS component FROM joined GROUP BY id)
"""

STRONG_COMPONENTS = """
reaches(origin, id) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT origin, dst FROM reaches JOIN routes ON id = src WHERE origin < dst
),
reached_by(origin, id) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT origin, src FROM reached_by JOIN routes ON id = dst WHERE origin < src
),
strong AS MATERIALIZED (
    SELECT id, min(origin) AS component FROM reaches JOIN reached_by USING (origin, id) GROUP BY id
)
"""


def build_pagerank_cte(seed: str = "1", iterations: int = 10) -> str:
    """Build `ranks (id, score, pagerank)`: raw PageRank and PageRank scaled to the seed total."""
    return f"""
    iterated(step, id, score) AS (
        SELECT 0, id, ({seed})::DOUBLE FROM vertices
        UNION ALL
        SELECT step + 1, target, sum(base + share * score)
        FROM iterated JOIN (
            SELECT id, id AS target, 0.15::DOUBLE * ({seed})::DOUBLE AS base, 0 AS share
            FROM vertices
            UNION ALL
            SELECT id, dst, 0, 0.85::DOUBLE * n_trips / out_degree
            FROM routes JOIN degrees ON id = src
        ) USING (id)
        WHERE step < {iterations} GROUP BY step, target
    ),
    ranks AS (
        SELECT id, score, score * sum(({seed})::DOUBLE) OVER () / sum(score) OVER () AS pagerank
        FROM iterated WHERE step = {iterations} QUALIFY sum(score) OVER () > 0
    )
    """


def build_distances_cte(
    name: str, source_id: str, from_column: str = "src", to_column: str = "dst"
) -> str:
    """Build `name (id, hops)` by BFS from `source_id`, traversing `from_column` to `to_column`."""
    return f"""
    {name}_levels(hops, frontier, seen) AS (
        SELECT 0, [id], [id] FROM vertices WHERE id = '{source_id}'
        UNION ALL
        SELECT hops + 1, list(DISTINCT {to_column}), any_value(seen) || list(DISTINCT {to_column})
        FROM {name}_levels JOIN routes ON list_contains(frontier, {from_column})
        WHERE NOT list_contains(seen, {to_column}) GROUP BY hops
    ),
    {name} AS (SELECT unnest(frontier) AS id, hops FROM {name}_levels)
    """


def build_shortest_paths_cte(source_predicate: str, target_predicate: str) -> str:
    """Build `paths (path, from_id, to_id, hops, min_trips)` from two predicates on vertex `id`."""
    return f"""
    walks(id, hops) AS (
        SELECT id, 0 FROM vertices WHERE {source_predicate}
        UNION
        SELECT dst, hops + 1 FROM walks JOIN routes ON id = src WHERE hops < 5
    ),
    traced(id, remaining, path, to_id, hops, min_trips) AS (
        SELECT id, hops, id, id, hops, NULL::BIGINT FROM walks
        WHERE {target_predicate} AND hops = (SELECT min(hops) FROM walks WHERE {target_predicate})
        UNION ALL
        SELECT src, remaining - 1, src || ' > ' || path, to_id, t.hops, least(min_trips, n_trips)
        FROM traced t JOIN routes ON t.id = dst
            JOIN walks w ON w.id = src AND w.hops = remaining - 1
    ),
    paths AS (SELECT path, id AS from_id, to_id, hops, min_trips FROM traced WHERE remaining = 0)
    """
