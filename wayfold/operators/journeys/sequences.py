"""Per-bike trip sequence analysis: first return trips and relocations between trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.journeys.legs import (
    BIKE_KEYS,
    build_bike_legs,
    filter_complete_legs,
)
from wayfold.operators.running import with_running_aggregates
from wayfold.operators.skew import lookup, split_large_groups
from wayfold.scratch import store


def first_returns(trips: DataFrame) -> DataFrame:
    """Pair each trip between two distinct stations with the bike's next trip on the reverse route.

    Returns `trip_id, return_trip_id, bike_id, a_id, b_id` and the start-to-start `duration`. Ties
    between return trips that start in the same second are broken by smallest `trip_id`.
    """
    regular_legs, hot_legs = _split_hot_bikes(trips)
    paired = _with_return_trip(
        filter_complete_legs(regular_legs).distinct(), sliced=False
    )
    if hot_legs is not None:
        legs = store(filter_complete_legs(hot_legs).distinct(), "legs").frame
        leg_keys = ["bike_id", "src", "dst", "at"]
        unique_legs = store(
            legs.groupBy(*leg_keys).agg(F.min("trip_id").alias("trip_id")), "moments"
        )
        return_trips = store(
            _with_return_trip(unique_legs.frame, sliced=True).drop("trip_id"), "returns"
        )
        paired = paired.unionByName(lookup(legs, return_trips, leg_keys))
    return paired.selectExpr(
        "trip_id",
        "way_back.trip_id AS return_trip_id",
        "bike_id",
        "src AS a_id",
        "dst AS b_id",
        "way_back.at - at AS duration",
    )


def relocations(trips: DataFrame) -> DataFrame:
    """Return `bike_id, src, dst` wherever a bike ends a trip at `src` but starts the next at `dst`.

    Trips are deduplicated by bike, start second and stations. Trips with a null station stay in
    the sequence, so no false relocation is inferred across them.
    """
    regular_legs, hot_legs = _split_hot_bikes(trips)
    relocations_df = _find_relocations(_deduplicate_rides(regular_legs), sliced=False)
    if hot_legs is not None:
        rides = store(_deduplicate_rides(hot_legs), "rides").frame
        relocations_df = relocations_df.union(_find_relocations(rides, sliced=True))
    return relocations_df


def _split_hot_bikes(trips: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split trips into the legs of regular bikes and the legs of hot bikes.

    A regular bike's legs fit in one task and need only one shuffle.
    """
    spark = trips.sparkSession
    rides = build_bike_legs(trips, "trip_id").where("bike_id IS NOT NULL")
    regular_legs, hot_legs = split_large_groups(
        rides, BIKE_KEYS, settings.hot_key_rows(spark)
    )
    # Size partitions by row count. Spark would use compressed bytes, which greatly underestimate
    # the memory needed to sort, and would never exceed the session's shuffle partition count.
    num_partitions = math.ceil(rides.count() / settings.get_max_rows_per_task(spark))
    return (
        regular_legs.repartition(
            max(num_partitions, settings.get_shuffle_partitions(spark)), *BIKE_KEYS
        ),
        hot_legs,
    )


def _with_return_trip(legs: DataFrame, sliced: bool) -> DataFrame:
    """Add the next trip on the reverse route as `way_back`, dropping legs that have none.

    Both directions of a station pair share a window partition, so each can look up the other.
    """
    legs = legs.where("src != dst")
    by_direction = legs.selectExpr(
        "*",
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "if(src < dst, struct(at, trip_id), NULL) AS next_up",
        "if(src > dst, struct(at, trip_id), NULL) AS next_down",
    )
    next_trip_aggs = {"next_up": F.min, "next_down": F.min}
    return (
        with_running_aggregates(
            by_direction,
            ["bike_id", "low", "high"],
            later=next_trip_aggs,
            sliced=sliced,
        )
        .selectExpr(*legs.columns, "if(src < dst, next_down, next_up) AS way_back")
        .where("way_back IS NOT NULL")
    )


def _deduplicate_rides(rides: DataFrame) -> DataFrame:
    timestamped_rides = rides.where("at IS NOT NULL")
    return timestamped_rides.groupBy("bike_id", "at", "src", "dst").agg(
        F.min("trip_id").alias("trip_id")
    )


def _find_relocations(rides: DataFrame, sliced: bool) -> DataFrame:
    rides = rides.withColumn("previous", F.struct("at", "trip_id", "dst"))
    return (
        with_running_aggregates(
            rides,
            BIKE_KEYS,
            earlier={"previous": F.max},
            then_by="trip_id",
            sliced=sliced,
        )
        .where("previous.dst != src")
        .select(
            "bike_id", F.col("previous.dst").alias("src"), F.col("src").alias("dst")
        )
    )
