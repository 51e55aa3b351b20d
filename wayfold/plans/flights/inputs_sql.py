"""DuckDB CTEs that parse raw lines into typed flights and encode their features."""

from wayfold.operators.delays.categories import CATEGORY_COLUMNS
from wayfold.operators.delays.features import RAW_FEATURES
from wayfold.sources.flight_files import FIELDS

_NUMERIC_FIELDS = (
    "DepTime CRSDepTime ArrTime CRSArrTime ActualElapsedTime CRSElapsedTime AirTime ArrDelay "
    "DepDelay Distance"
).split()
_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
_PATTERNS = dict.fromkeys(_NUMERIC_FIELDS, _INTEGER_PATTERN) | {
    "ArrDelay": _INTEGER_PATTERN + r"(\.[0-9]+)?"
}

_FIELD_COLUMNS = ", ".join(
    f"f[{i}] AS {name}" for i, name in enumerate(FIELDS.values(), start=1)
)
_FIRST_INVALID_FIELD = " ".join(
    f"WHEN NOT regexp_full_match({FIELDS[name]}, '{pattern}') THEN ['{name}', {FIELDS[name]}]"
    for name, pattern in _PATTERNS.items()
)
_MINUTE_COLUMNS = ", ".join(
    f"{name}::INT // 100 * 60 + {name}::INT % 100 AS {name}"
    for name in ("dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
)

SPLIT_LINES = f"""
fields AS (
    SELECT line_id, file_name, file_year, line, len(f)::INT AS n_fields, {_FIELD_COLUMNS}
    FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines)
),
checked AS (SELECT *, CASE {_FIRST_INVALID_FIELD} END AS fault FROM fields),
valid AS MATERIALIZED (SELECT * FROM checked WHERE cancelled = '0' AND fault IS NULL)
"""

TYPED_FLIGHTS = f"""
{SPLIT_LINES},
all_flights AS (
    SELECT line_id, if(file_year = 2007, 'train', 'test') AS split,
        month, day_of_month, day_of_week, {_MINUTE_COLUMNS}, unique_carrier,
        actual_elapsed_time::INT AS actual_elapsed_time, crs_elapsed_time::INT AS crs_elapsed_time,
        air_time::INT AS air_time, arr_delay::DOUBLE AS arr_delay, dep_delay::INT AS dep_delay,
        origin, distance::INT AS distance, dest
    FROM valid WHERE file_year IN (2007, 2008)
),
flights AS MATERIALIZED (SELECT * EXCLUDE (dest) FROM all_flights WHERE dest = 'ORD')
"""

_CATEGORY_ROWS = " UNION ALL ".join(
    f"SELECT split, '{name}' AS feature, {name} AS category FROM flights"
    for name in CATEGORY_COLUMNS
)
_ENCODED_COLUMNS = ", ".join(f"""coalesce(
        (SELECT code FROM codes WHERE feature = '{name}' AND category = flights.{name}),
        (SELECT count(*) FROM codes WHERE feature = '{name}')
    )::DOUBLE AS {name}_cat""" for name in CATEGORY_COLUMNS)
_DOUBLE_COLUMNS = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in RAW_FEATURES[len(CATEGORY_COLUMNS) :]
)

ENCODED_FLIGHTS = f"""
{TYPED_FLIGHTS},
categories AS ({_CATEGORY_ROWS}),
codes AS MATERIALIZED (
    SELECT feature, category, count(*) AS train_flights,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS code
    FROM categories WHERE split = 'train' GROUP BY feature, category
),
coded AS MATERIALIZED (SELECT line_id, split, {_ENCODED_COLUMNS}, {_DOUBLE_COLUMNS}, arr_delay FROM flights)
"""
