"""DuckDB SQL equivalents of the queries in `patterns`."""

from wayfold.plans.graph_sql import NEIGHBOURS
from wayfold.plans.trips.inputs_sql import GRAPH, RECORDS, build_sample_predicate
from wayfold.plans.trips.patterns import TRIP_ATTRIBUTES

_ATTRIBUTES = ", ".join(
    f"{leg}.{name} AS {leg}_{name}"
    for leg in ("ab", "bc", "ca")
    for name in TRIP_ATTRIBUTES
)
DAILY_TRIANGLES = f"""
WITH {GRAPH},
rides AS (SELECT DISTINCT *, started_at::DATE AS ride_date FROM edges WHERE src <> dst)
SELECT ab.src AS a_id, bc.src AS b_id, ca.src AS c_id, bike_id, ride_date, {_ATTRIBUTES}
FROM rides ab JOIN rides bc USING (bike_id, ride_date) JOIN rides ca USING (bike_id, ride_date)
WHERE ab.dst = bc.src AND bc.dst = ca.src AND ca.dst = ab.src
"""

CYCLES = f"""
WITH {GRAPH}
SELECT ab.src AS a_id, bc.src AS b_id, ca.src AS c_id,
    (ab.n_trips::HUGEINT * bc.n_trips * ca.n_trips)::DECIMAL(38, 0) AS n_matches
FROM routes ab JOIN routes bc ON ab.dst = bc.src
    JOIN routes ca ON bc.dst = ca.src AND ca.dst = ab.src
"""

SHORTCUTS = f"""
WITH {GRAPH}
SELECT ac.src, ac.dst, ac.n_trips, count(*) AS stopovers,
    first(ab.dst ORDER BY least(ab.n_trips, bc.n_trips) DESC, ab.dst) AS best_stopover
FROM routes ac JOIN routes ab ON ab.src = ac.src
    JOIN routes bc ON bc.src = ab.dst AND bc.dst = ac.dst
WHERE ac.src <> ac.dst AND ab.dst NOT IN (ac.src, ac.dst) GROUP BY ALL
"""

CLUSTERING = f"""
WITH {GRAPH}, {NEIGHBOURS},
corners AS (
    SELECT ab.src, count(*) // 2 AS n
    FROM neighbours ab JOIN neighbours bc ON ab.dst = bc.src
        JOIN neighbours ca ON bc.dst = ca.src AND ca.dst = ab.src
    GROUP BY ab.src
)
SELECT src AS id, count(*) AS neighbours, coalesce(n, 0) AS triangles,
    2 * triangles / nullif(count(*) * (count(*) - 1), 0) AS clustering
FROM neighbours LEFT JOIN corners USING (src) GROUP BY src, n
"""

ONE_WAY_ROUTES = f"""
WITH {GRAPH}
SELECT * FROM routes there ANTI JOIN routes back ON there.src = back.dst AND there.dst = back.src
"""


def _build_round_trip_ctes(quantifier: str, condition: str = "true") -> str:
    """Build the `legs` and three-leg `matches` CTEs. `quantifier` is ALL or DISTINCT."""
    return f"""
    {GRAPH},
    legs AS MATERIALIZED (
        SELECT {quantifier} trip_id, bike_id, src, dst, start_time, end_time, started_at, ended_at
        FROM edges WHERE bike_id IS NOT NULL AND started_at IS NOT NULL AND {condition}
    ),
    matches AS (
        SELECT ab.trip_id AS ab_trip_id, bc.trip_id AS bc_trip_id, ca.trip_id AS ca_trip_id,
            bike_id, ab.src AS a_id, bc.src AS b_id, ca.src AS c_id, ab.started_at,
            date_diff('second', ab.started_at, ca.started_at) AS duration,
            ab.start_time, ca.end_time, if(ca.ended_at >= ca.started_at, ca.ended_at, NULL) ended_at
        FROM legs ab JOIN legs bc USING (bike_id) JOIN legs ca USING (bike_id)
        WHERE ab.dst = bc.src AND bc.dst = ca.src AND ca.dst = ab.src
            AND ab.src <> ab.dst AND bc.src <> bc.dst
            AND ab.started_at < bc.started_at AND bc.started_at < ca.started_at
    )
    """


_TEN_QUICKEST = """
SELECT a_id, b_id, c_id, start_time, end_time, duration FROM matches
ORDER BY duration, a_id, b_id, c_id, start_time, end_time NULLS LAST LIMIT 10
"""

QUICKEST_ROUND_TRIPS = f"WITH {_build_round_trip_ctes('ALL')} {_TEN_QUICKEST}"

QUICKEST_SAMPLED_ROUND_TRIPS = f"WITH {_build_round_trip_ctes('ALL', build_sample_predicate('trip_id'))} {_TEN_QUICKEST}"

ALL_ROUND_TRIPS = f"""
WITH {_build_round_trip_ctes("DISTINCT")} SELECT * EXCLUDE (start_time, end_time, ended_at) FROM matches
"""

QUICKEST_ROUND_TRIP_PER_BIKE = f"""
WITH {_build_round_trip_ctes("DISTINCT")}
SELECT bike_id, a_id, b_id, c_id, started_at, ended_at,
    date_diff('second', started_at, ended_at) AS duration
FROM matches WHERE a_id <> c_id AND ended_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bike_id ORDER BY ended_at - started_at, started_at, a_id, b_id, c_id
) = 1
"""

CLOSING_TRIPS = f"""
WITH {_build_round_trip_ctes("DISTINCT")}
SELECT ca_trip_id AS trip_id, bike_id, count(*) AS n_matches, min(duration) AS duration
FROM matches GROUP BY ALL
"""

ROUND_TRIP_ESTIMATE = f"""
WITH {_build_round_trip_ctes("DISTINCT")}
SELECT bike_id, count(duration) AS n_matches,
    (5 * sum(count(duration)) OVER ())::BIGINT AS estimated_matches
FROM (SELECT DISTINCT bike_id FROM trips WHERE {build_sample_predicate("bike_id")})
    LEFT JOIN matches USING (bike_id)
GROUP BY bike_id
"""

FIRST_RETURNS = f"""
WITH {_build_round_trip_ctes("DISTINCT")}
SELECT there.trip_id, back.trip_id AS return_trip_id, bike_id, there.src AS a_id, there.dst AS b_id,
    date_diff('second', there.started_at, back.started_at) AS duration
FROM legs there JOIN legs back USING (bike_id)
WHERE there.dst = back.src AND back.dst = there.src AND there.src <> there.dst
    AND there.started_at < back.started_at
QUALIFY row_number() OVER (PARTITION BY there.trip_id ORDER BY back.started_at, back.trip_id) = 1
"""

RELOCATIONS = f"""
WITH {RECORDS},
rides AS (
    SELECT bike_id, started_at, src, dst, min(trip_id) AS trip_id FROM records
    WHERE bike_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT bike_id, src AS found_at,
        lag(dst) OVER (PARTITION BY bike_id ORDER BY started_at, trip_id) AS left_at
    FROM rides
)
SELECT left_at AS src, found_at AS dst, count(*) AS relocations, count(DISTINCT bike_id) AS bikes
FROM gaps WHERE left_at <> found_at GROUP BY ALL
"""
