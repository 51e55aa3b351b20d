"""Brute-force reference implementations of the exact queries in DuckDB SQL."""

from wayfold.llm.queries import URL_RULES

_REACH = """
reach(id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON reach.other = links.a
),
linked AS (
    SELECT id, min(other) AS smallest, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id
)"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n >= 80 * (x.size + y.size - n)
),{_REACH}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON id = doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
comparable AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, x.v AS v, y.v AS w
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
),
links AS (
    SELECT a, b FROM comparable WHERE a != b AND list_cosine_similarity(v, w) >= 0.98
),{_REACH}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
    component_id = vec_id AS kept
FROM embeddings LEFT JOIN linked ON id = vec_id
"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
places AS (
    SELECT page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT places.*, winner.rule, coalesce(winner.verdict, 'allow') AS verdict
FROM places LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || places.host, '.' || rules.host) AND starts_with(places.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) winner ON true
"""
