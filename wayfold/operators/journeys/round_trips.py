"""Round trips: three legs of one vehicle, from `a` to `b`, `b` to `c` and `c` back to `a`.

Start times must be strictly increasing, but the legs need not be consecutive. `b` differs from `a`
and `c`, while `c` may equal `a`.

The number of matches is cubic in a vehicle's leg count, so they are enumerated only when all are
requested. Other queries use `itineraries` for vehicles whose legs fit in one task, and `timelines`
for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.functions.sampling import DEFAULT_SEED, DEFAULT_FRACTION, in_sample
from wayfold.functions.times import parse_seconds, seconds_to_timestamp
from wayfold.operators.graph.core import HAS_BOTH_ENDS, Graph
from wayfold.operators.graph.motifs import find, split_by_group_size
from wayfold.operators.journeys import itineraries, timelines
from wayfold.operators.journeys.legs import (
    BIKE_KEYS,
    build_bike_legs,
    filter_complete_legs,
    round_trip_pattern,
)
from wayfold.operators.skew import lookup
from wayfold.scratch import store

_STATION_COLUMNS = ("a AS a_id", "b AS b_id", "c AS c_id")
_DURATION_SQL = "closing.at + opening.earliness"
# For hot vehicles, search for round trips within 30 minutes, then one day, then with no limit.
_SEARCH_HORIZONS_SECONDS = (1800, 86_400)


def find_all_round_trips(
    legs: DataFrame, vehicle_keys: Sequence[str] = BIKE_KEYS
) -> DataFrame:
    """Return all round trips of deduplicated legs: stations `a, b, c` and legs `ab, bc, ca` as structs."""
    return find(
        Graph.from_records(legs), round_trip_pattern(vehicle_keys), drop_copies=True
    )


def find_quickest_round_trips(
    legs: DataFrame,
    k: int = 10,
    vehicle_keys: Sequence[str] = BIKE_KEYS,
    distinct_stations: bool = False,
) -> DataFrame:
    """Return the `k` round trips with the shortest `duration`, from first to third leg start.

    `legs` must have the string columns `start_time` and `end_time`. Ties are broken by station,
    then by the first leg's start and the third leg's end as strings, nulls last. Duplicate legs
    produce duplicate matches.
    """
    if distinct_stations:
        legs = legs.where("src != dst")
    legs = legs.selectExpr(
        *vehicle_keys,
        "src",
        "dst",
        "at",
        "struct(-at AS earliness, start_time) AS opening",
        "struct(at, end_time IS NULL AS unfinished, end_time) AS closing",
    )
    # Keep at most k duplicates of a leg, since that is already enough to fill the top k.
    regular_legs, hot_legs = _split_by_leg_count(
        legs, vehicle_keys, copies_that_matter=k
    )
    quickest = _find_quickest(regular_legs, None, vehicle_keys, k)
    if hot_legs is not None:
        regular_top_k = store(
            quickest, "quickest", slowest=F.max(F.expr(_DURATION_SQL))
        )
        duration_bound = (
            regular_top_k.metrics["slowest"] if regular_top_k.rows == k else None
        )
        hot_candidates = _find_quickest_for_hot_vehicles(
            hot_legs, vehicle_keys, k, duration_bound
        )
        quickest = _top_k_by_duration(regular_top_k.frame.union(hot_candidates), k)
    return quickest.selectExpr(
        *_STATION_COLUMNS,
        "opening.start_time",
        "closing.end_time",
        f"{_DURATION_SQL} AS duration",
    )


def find_quickest_round_trip_per_vehicle(
    legs: DataFrame, vehicle_keys: Sequence[str] = BIKE_KEYS
) -> DataFrame:
    """Return each vehicle's quickest round trip through three distinct stations.

    `duration` runs from the first leg's start to the third leg's `end_time`, which must be
    parseable and not before that leg's start. Ties are broken by earliest start, then by station.
    """
    end_seconds = parse_seconds("end_time")
    legs = legs.where("src != dst").select(
        *vehicle_keys,
        "src",
        "dst",
        "at",
        (-F.col("at")).alias("opening"),
        F.when(end_seconds >= F.col("at"), end_seconds).alias("closing"),
    )
    regular_legs, hot_legs = _split_by_leg_count(legs, vehicle_keys)
    candidates = itineraries.find_quickest_matches(regular_legs, vehicle_keys)
    if hot_legs is not None:
        candidates = candidates.unionByName(
            timelines.tightest_matches(hot_legs, vehicle_keys)
        )
    sort_key = F.expr(
        "struct(closing + opening AS duration, -opening AS started, a, b, c)"
    )
    return (
        candidates.groupBy(*vehicle_keys)
        .agg(F.min(sort_key).alias("best"))
        .select(*vehicle_keys, "best.*")
        .withColumn("started_at", seconds_to_timestamp(F.col("started")))
        .withColumn(
            "ended_at", seconds_to_timestamp(F.col("started") + F.col("duration"))
        )
        .selectExpr(
            *vehicle_keys, *_STATION_COLUMNS, "started_at", "ended_at", "duration"
        )
    )


def closing_legs(
    legs: DataFrame, vehicle_keys: Sequence[str] = BIKE_KEYS, wanted: str = "true"
) -> DataFrame:
    """Return the legs that satisfy the SQL predicate `wanted` and complete a round trip.

    Duplicate legs count once. `n_matches` counts the round trips a leg completes, and `duration` is
    the shortest time from the start of any of them to the start of that leg.
    """
    regular_legs, hot_legs = _split_by_leg_count(legs, vehicle_keys)
    matched_legs = itineraries.find_closing_legs(
        regular_legs.distinct(), vehicle_keys, wanted
    )
    if hot_legs is not None:
        matched_legs = matched_legs.unionByName(
            timelines.closing_legs(hot_legs, vehicle_keys).where(wanted)
        )
    return matched_legs.withColumn("duration", F.col("at") - F.col("started")).drop(
        "started"
    )


def estimate_round_trips(
    trips: DataFrame, fraction: float = DEFAULT_FRACTION, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Estimate the total number of round trips from a random sample of bikes.

    Returns `bike_id, n_matches` for each sampled bike, with `estimated_matches` for all bikes.
    Sampling is by bike because a row-level sample would retain a round trip only if it included
    all three legs.
    """
    sampled = trips.where(in_sample(F.col("bike_id"), fraction, seed))
    matches_per_leg = closing_legs(build_bike_legs(sampled, "trip_id")).select(
        "bike_id", "n_matches"
    )
    counts = store(
        matches_per_leg.union(sampled.selectExpr("bike_id", "0L"))
        .groupBy("bike_id")
        .agg(F.sum("n_matches").alias("n_matches")),
        "counts",
        total=F.sum("n_matches"),
    )
    estimate = round(counts.metrics["total"] / fraction) if counts.rows else 0
    return counts.frame.withColumn("estimated_matches", F.lit(estimate).cast("long"))


def _duration_sort_keys() -> list[Column | str]:
    return [F.expr(_DURATION_SQL), "a", "b", "c", "opening.start_time", "closing"]


def _top_k_by_duration(candidates: DataFrame, k: int) -> DataFrame:
    return candidates.orderBy(*_duration_sort_keys()).limit(k)


def _find_quickest(
    regular_legs: DataFrame,
    hot_legs: DataFrame | None,
    group_keys: Sequence[str],
    k: int,
) -> DataFrame:
    order_by_sql = "best.closing.at + best.opening.earliness, best.opening.start_time, best.closing"
    candidates = itineraries.find_top_candidates(
        regular_legs, group_keys, order_by_sql, k
    )
    if hot_legs is not None:
        candidates = candidates.union(
            timelines.top_candidates(hot_legs, group_keys, _duration_sort_keys(), k)
        )
    return _top_k_by_duration(candidates, k)


def _find_quickest_for_hot_vehicles(
    legs: DataFrame, vehicle_keys: Sequence[str], k: int, duration_bound: int | None
) -> DataFrame:
    """Find the quickest round trips of hot vehicles by searching progressively wider time windows.

    Quick round trips fit in short windows, which split a hot vehicle's legs into small groups. The
    result is exact: the search widens until it finds `k` round trips or covers `duration_bound`.
    """
    horizons = _SEARCH_HORIZONS_SECONDS
    if duration_bound is not None:
        horizons = [
            *(horizon for horizon in horizons if horizon < duration_bound),
            duration_bound,
        ]
    for horizon in horizons:
        candidates = _find_quickest(
            *_group_by_sliding_window(legs, vehicle_keys, horizon),
            [*vehicle_keys, "burst"],
            k,
        )
        matches = store(candidates.where(f"{_DURATION_SQL} <= {horizon}"), "quickest")
        if horizon == duration_bound or matches.rows == k:
            return matches.frame
    return timelines.top_candidates(legs, vehicle_keys, _duration_sort_keys(), k)


def _group_by_sliding_window(
    legs: DataFrame, vehicle_keys: Sequence[str], horizon: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign legs to sliding windows so each round trip within `horizon` matches in exactly one.

    A window, identified by `burst`, spans two periods of length `horizon`, and only legs in the
    first may start a round trip. Returns the legs in small windows and the legs in large windows
    (None if there are no large windows).
    """
    period = F.floor(F.col("at") / horizon)
    window_id = F.col("burst")
    window_keys = [*vehicle_keys, "burst"]
    windowed_legs = legs.withColumn("burst", F.explode(F.array(period, period - 1)))
    windowed_legs = windowed_legs.withColumn(
        "opening", F.when(window_id == period, F.col("opening"))
    )
    is_large = F.col("count") > settings.get_small_group_max_rows(legs.sparkSession)
    window_sizes = windowed_legs.groupBy(*window_keys).count().where("count >= 3")
    windows = store(window_sizes, "bursts", large=F.count_if(is_large))
    candidate_legs = store(lookup(windowed_legs, windows, window_keys), "legs").frame
    return candidate_legs.where(~is_large), (
        candidate_legs.where(is_large) if windows.metrics["large"] else None
    )


def _split_by_leg_count(
    legs: DataFrame, vehicle_keys: Sequence[str], copies_that_matter: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split legs into those of regular vehicles and those of hot vehicles (None if none are hot)."""

    def cap_duplicates(df: DataFrame) -> DataFrame:
        leg_counts = filter_complete_legs(df, vehicle_keys).groupBy(*df.columns).count()
        copy_indices = F.sequence(F.lit(1), F.least("count", F.lit(copies_that_matter)))
        return leg_counts.withColumn("copy", F.explode(copy_indices)).select(
            *df.columns
        )

    regular_legs, hot_legs = split_by_group_size(legs, vehicle_keys, cap_duplicates)
    return regular_legs.where(HAS_BOTH_ENDS), hot_legs
