"""Data quality checks and cleaning for trips. Most jobs use the raw station names and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.times import parse_time
from wayfold.operators.sieve import split_by_bloom_filter, split_duplicate_candidates
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store
from wayfold.sources.trip_files import END_STATION, REQUIRED_COLUMNS, START_STATION

_STATION_ENDPOINTS_SQL = (
    f"stack(2, start_station_id, {START_STATION}, end_station_id, {END_STATION}) "
    "AS (station_id, name)"
)
_CANONICAL_NAME_SQL = "min(struct(-mentions AS rarity, name)).name AS usual_name"
# Placeholder that some exports use for a missing name.
_NULL_NAME_MARKER = "NULL"


def count_quality_issues(trips: DataFrame) -> DataFrame:
    """Count `trip_rows` and rows with each issue per `file_month`. A row may have several issues.

    `redelivered` rows are exact duplicates of a row from the same or an earlier month. `renumbered`
    rows have the same bike, times and stations as a smaller `trip_id` from any month.
    """
    distinct_trips = trips.groupBy(*REQUIRED_COLUMNS, "trip_id").agg(
        F.min("file_month").alias("file_month")
    )
    first_month = F.expr("min(struct(trip_id, file_month)).file_month AS file_month")
    distinct_rides = distinct_trips.groupBy(*REQUIRED_COLUMNS).agg(first_month)
    start_time = parse_time("start_time")
    end_time = parse_time("end_time")
    checks = {
        "missing_station": F.col(START_STATION).isNull() | F.col(END_STATION).isNull(),
        "missing_bike": F.col("bike_id").isNull(),
        "unreadable_time": start_time.isNull() | end_time.isNull(),
        "ends_before_start": end_time < start_time,
        "from_other_month": start_time.isNotNull()
        & ~F.startswith("start_time", "file_month"),
    }
    issue_flags = F.struct(
        *(condition.alias(name) for name, condition in checks.items())
    ).alias("has")
    flagged = trips.select("file_month", F.lit("row").alias("kind"), issue_flags)
    combined = flagged.union(distinct_trips.selectExpr("file_month", "'id'", "NULL"))
    combined = combined.union(distinct_rides.selectExpr("file_month", "'ride'", "NULL"))
    return combined.groupBy("file_month").agg(
        F.expr("count_if(kind = 'row') AS trip_rows"),
        F.expr("count_if(kind = 'row') - count_if(kind = 'id') AS redelivered"),
        F.expr("count_if(kind = 'id') - count_if(kind = 'ride') AS renumbered"),
        *(F.count_if(F.col("has")[name]).alias(name) for name in checks),
    )


def find_name_variants(trips: DataFrame) -> DataFrame:
    """Return the names of each station ID that differ from its canonical name, `usual_name`.

    Vertices are keyed by name, so any variant, such as a trailing space or a different Unicode
    normalisation form, splits a station in two. The canonical name is the one with the most
    `mentions`, with ties going to the lexicographically smallest.
    """
    counts = (
        trips.selectExpr(_STATION_ENDPOINTS_SQL)
        .dropna()
        .groupBy("station_id", "name")
        .agg(F.count("*").alias("mentions"))
    )
    name_counts = store(counts, "names").frame
    ambiguous_stations = (
        name_counts.groupBy("station_id")
        .agg(F.expr(_CANONICAL_NAME_SQL), F.count("*").alias("names"))
        .where("names > 1")
    )
    return (
        lookup(name_counts, store(ambiguous_stations, "stations"), ["station_id"])
        .where("name != usual_name")
        .select("station_id", "name", "mentions", "usual_name")
    )


def count_spellings(trips: DataFrame) -> DataFrame:
    """Count trip endpoints per `station_id` and `name` as `mentions`, including null names.

    Duplicate trips are counted once.
    """
    endpoints = trips.select(
        "trip_id", "start_station_id", START_STATION, "end_station_id", END_STATION
    )
    duplicate_candidates, unique_trips = split_duplicate_candidates(
        endpoints, ["trip_id"]
    )
    return (
        unique_trips.union(duplicate_candidates.distinct())
        .selectExpr(_STATION_ENDPOINTS_SQL)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id", "name")
        .agg(F.count("*").alias("mentions"))
    )


def get_canonical_names(spellings: DataFrame) -> DataFrame:
    """Return each station's most frequent spelling as `station_id, usual_name`.

    Ties go to the lexicographically smallest name. The string `NULL` is treated as missing.
    """
    return (
        spellings.where(F.col("name") != _NULL_NAME_MARKER)
        .groupBy("station_id")
        .agg(F.expr(_CANONICAL_NAME_SQL))
    )


def with_canonical_names(
    trips: DataFrame, stations: MaterialisedFrame, spellings: DataFrame
) -> DataFrame:
    """Add canonical names as `src` and `dst`, falling back to the raw names, and a `renamed` flag.

    `spellings` must come from these trips. Only trips that may have a non-canonical name are joined.
    """
    endpoints = {
        "src": ("start_station_id", START_STATION),
        "dst": ("end_station_id", END_STATION),
    }
    raw_names = {
        endpoint: F.nullif(name, F.lit(_NULL_NAME_MARKER))
        for endpoint, (_, name) in endpoints.items()
    }
    join_keys = ["station_id", "name"]
    variants = spellings.select(*join_keys).join(
        stations.frame.withColumnRenamed("usual_name", "name"), join_keys, "left_anti"
    )
    candidates, already_canonical = split_by_bloom_filter(
        trips, variants, *endpoints.values()
    )
    resolved = candidates = store(candidates, "doubtful").frame
    for endpoint, (id_col, _) in endpoints.items():
        canonical_names = stations.select_expr(
            f"station_id AS {id_col}", f"usual_name AS {endpoint}"
        )
        resolved = lookup(
            resolved, canonical_names, [id_col], "left", origin=candidates
        )
        resolved = resolved.withColumn(
            endpoint, F.coalesce(endpoint, raw_names[endpoint])
        )
    resolved = already_canonical.withColumns(raw_names).unionByName(
        store(resolved, "named").frame
    )
    is_unchanged = F.expr(f"src <=> {START_STATION} AND dst <=> {END_STATION}")
    return resolved.withColumn("renamed", ~is_unchanged)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate on stations, bike and times, keeping the smallest ID and counting `source_rows`.

    Only possible duplicates are shuffled. `renamed` is null for trips without an ID.
    """
    dedup_keys = ["src", "dst", "bike_id", "start_time", "end_time"]
    duplicate_candidates, unique_trips = split_duplicate_candidates(trips, dedup_keys)
    deduplicated = duplicate_candidates.groupBy(*dedup_keys).agg(
        F.min("trip_id").alias("trip_id"),
        F.count("*").alias("source_rows"),
        F.min_by("renamed", "trip_id").alias("renamed"),
    )
    renamed_expr = "if(trip_id IS NULL, NULL, renamed) AS renamed"
    return deduplicated.unionByName(
        unique_trips.selectExpr(
            *dedup_keys, "trip_id", "1L AS source_rows", renamed_expr
        )
    )
