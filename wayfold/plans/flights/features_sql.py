"""DuckDB SQL reference queries for `features`."""

from itertools import combinations

from wayfold.operators.delays.features import RAW_FEATURES, SCALED_FEATURES
from wayfold.plans.flights.inputs_sql import ENCODED_FLIGHTS, TYPED_FLIGHTS

CATEGORY_CODES = f"WITH {ENCODED_FLIGHTS} SELECT * FROM codes"

RAW_FEATURE_ROWS = f"WITH {ENCODED_FLIGHTS} SELECT * EXCLUDE (arr_delay) FROM coded"

_SCALED_COLUMNS = ", ".join(f"""coalesce(
        {name} / (SELECT nullif(stddev_samp({name}), 0) FROM coded WHERE split = 'train'), 0
    ) AS {name}""" for name in SCALED_FEATURES)
SCALED_FEATURE_ROWS = (
    f"WITH {ENCODED_FLIGHTS} SELECT line_id, split, {_SCALED_COLUMNS} FROM coded"
)

_LOW_CARDINALITY_FEATURES = ("month", "day_of_week", "dep_delay_sign", "distance")
_RECODED_COLUMNS = ", ".join(
    f"max(recoded) FILTER (feature = '{name}') AS {name}"
    for name in _LOW_CARDINALITY_FEATURES
)
RECODED_FEATURE_ROWS = f"""
WITH {TYPED_FLIGHTS},
numbers AS (
    UNPIVOT (
        SELECT line_id, split, try_cast(month AS INT) AS month,
            try_cast(day_of_week AS INT) AS day_of_week, sign(dep_delay) AS dep_delay_sign, distance
        FROM flights
        WHERE regexp_full_match(month, '[0-9]{{1,2}}')
            AND regexp_full_match(day_of_week, '[0-9]{{1,2}}')
    ) ON {", ".join(_LOW_CARDINALITY_FEATURES)} INTO NAME feature VALUE number
),
seen AS (
    SELECT feature, number,
        row_number() OVER (PARTITION BY feature ORDER BY number <> 0, number) - 1 AS code
    FROM numbers WHERE split = 'train' GROUP BY feature, number
),
sizes AS (SELECT feature, count(*) AS n FROM seen GROUP BY feature)
SELECT line_id, split, {_RECODED_COLUMNS}
FROM (
    SELECT *, if(n > 10, number, coalesce(code, n, 0))::DOUBLE AS recoded
    FROM numbers LEFT JOIN seen USING (feature, number) LEFT JOIN sizes USING (feature)
)
GROUP BY line_id, split
"""

LABELS = f"""
WITH {TYPED_FLIGHTS}
SELECT line_id, split, arr_delay, (arr_delay > 15)::INT AS binary_label,
    CASE WHEN arr_delay < 0 THEN 0 WHEN arr_delay < 15 THEN 1 ELSE 2 END AS class_label
FROM flights
"""

CATEGORY_DRIFT = f"""
WITH {ENCODED_FLIGHTS}
SELECT *,
    CASE WHEN train_flights = 0 THEN 'unseen' WHEN test_flights = 0 THEN 'gone' ELSE 'both' END
        AS status,
    train_flights / nullif(sum(train_flights) OVER (PARTITION BY feature), 0) AS train_share,
    test_flights / nullif(sum(test_flights) OVER (PARTITION BY feature), 0) AS test_share
FROM (
    SELECT feature, category, count(*) FILTER (split = 'train') AS train_flights,
        count(*) FILTER (split = 'test') AS test_flights
    FROM categories GROUP BY ALL
)
"""

_CORRELATION_PAIRS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', correlation: nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"
    for a, b in combinations(sorted((*RAW_FEATURES, "arr_delay")), 2)
)
CORRELATIONS = f"""
WITH {ENCODED_FLIGHTS}
SELECT unnest(pairs, recursive := true)
FROM (SELECT [{_CORRELATION_PAIRS}] AS pairs FROM coded WHERE split = 'train')
"""

LATE_RATES = f"""
WITH {TYPED_FLIGHTS}
SELECT split, unique_carrier, origin, dest, count(*) AS flights,
    count(*) FILTER (arr_delay < 0) AS early,
    count(*) FILTER (arr_delay >= 0 AND arr_delay < 15) AS on_time,
    count(*) FILTER (arr_delay >= 15) AS late,
    count(*) FILTER (arr_delay > 15) / count(*) AS over_15_share
FROM all_flights GROUP BY ALL
"""
