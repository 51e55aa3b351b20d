"""DuckDB SQL equivalents of the `ingest` queries."""

from wayfold.plans.flights.inputs_sql import SPLIT_LINES, TYPED_FLIGHTS
from wayfold.sources.flight_files import HEADER

FILE_CONTENTS = r"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (line = '') AS n_empty,
    sum(length(line))::BIGINT AS n_chars, max(length(line))::INT AS max_chars
FROM flight_lines WHERE NOT regexp_matches(line, '[\r\n\x{FEFF}]') GROUP BY file_name
"""

FIELDS_WITHOUT_HEADERS = f"""
WITH {SPLIT_LINES}
SELECT * EXCLUDE (file_name, line) FROM fields
WHERE line IS DISTINCT FROM (SELECT arg_min(line, line_id) FROM flight_lines WHERE file_year = 2007)
"""

TRAIN_AND_TEST_FLIGHTS = f"WITH {TYPED_FLIGHTS} SELECT * FROM flights"

LINES_PER_VERDICT = f"""
WITH {SPLIT_LINES}
SELECT file_year,
    CASE
        WHEN line = '{HEADER}' THEN 'header'
        WHEN n_fields < 22 THEN 'short'
        WHEN cancelled <> '0' THEN 'cancelled'
        WHEN dest <> 'ORD' THEN 'other_destination'
        WHEN arr_delay = 'NA' THEN 'unknown_delay'
        WHEN fault IS NOT NULL THEN 'bad_number'
        ELSE 'kept'
    END AS verdict,
    count(*) AS n_lines
FROM checked GROUP BY ALL
"""

MALFORMED_LINES = f"""
WITH {SPLIT_LINES}
SELECT line_id, file_name, 'bad_number' AS reason, fault[1] AS field_name, fault[2] AS field_text
FROM checked WHERE cancelled = '0' AND dest = 'ORD' AND arr_delay <> 'NA' AND fault IS NOT NULL
UNION ALL
SELECT line_id, file_name, 'short', NULL, NULL FROM checked WHERE n_fields < 22
"""

MONTHLY_TOTALS = f"""
WITH {SPLIT_LINES}
SELECT year::INT AS flight_year, month::INT AS flight_month, count(*) AS flights,
    count(*) FILTER (arr_delay::DOUBLE > 15) AS late_flights,
    sum(distance::INT)::BIGINT AS total_distance
FROM (
    SELECT DISTINCT line, year, month, arr_delay, distance FROM valid
    WHERE file_year IN (2007, 2008) AND regexp_full_match(year, '[0-9]{{4}}')
        AND regexp_full_match(month, '[0-9]{{1,2}}') AND try_cast(month AS INT) BETWEEN 1 AND 12
)
GROUP BY ALL
"""
