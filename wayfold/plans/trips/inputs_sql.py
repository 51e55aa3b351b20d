"""DuckDB CTEs that build a graph from trips and raw trip files."""

from wayfold.plans.graph_sql import ROUTES
from wayfold.sources.trip_files import COLUMNS

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def _parse_timestamp_sql(column: str) -> str:
    is_valid_sql = f"regexp_matches({column}, '^{_TIMESTAMP_PATTERN}') AND {column} NOT LIKE '0000%'"
    return f"if({is_valid_sql}, try_cast(left({column}, 19) AS TIMESTAMP), NULL)"


RECORDS = f"""
records AS (
    SELECT *, start_station_name AS src, end_station_name AS dst,
        {_parse_timestamp_sql("start_time")} AS started_at, {_parse_timestamp_sql("end_time")} AS ended_at
    FROM trips
)
"""


def build_graph_ctes(source_table: str = "records", usable: str = "true") -> str:
    """Build the `vertices`, `edges` and `routes` CTEs from a table with `src` and `dst` columns."""
    return f"""
    vertices AS MATERIALIZED (
        SELECT DISTINCT id FROM (SELECT unnest([src, dst]) AS id FROM {source_table})
        WHERE id IS NOT NULL
    ),
    edges AS (SELECT * FROM {source_table} WHERE src IS NOT NULL AND dst IS NOT NULL AND {usable}),
    {ROUTES}
    """


GRAPH = f"{RECORDS}, {build_graph_ctes()}"


def build_sample_predicate(key: str) -> str:
    """Build a predicate that selects the default 20% sample by hashing `key`."""
    return f"('0x' || left(md5('s:' || {key}), 8))::BIGINT % 100 < 20"


_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(l.fields[list_position(h.fields, '{name}')], '') AS {name}"
    for name in COLUMNS
)
NEW_RECORDS = f"""
parsed AS (
    SELECT *, if(
        regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'),
        [
            if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1)
        ],
        NULL
    ) AS fields
    FROM trip_lines
),
headers AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
),
new_records AS (
    SELECT *, start_station_name AS src, end_station_name AS dst
    FROM (
        SELECT l.line_id, file_name, {_COLUMNS_BY_HEADER}
        FROM parsed l JOIN headers h USING (file_name)
        WHERE l.line NOT IN ('', h.line) AND l.fields IS NOT NULL
    )
)
"""
