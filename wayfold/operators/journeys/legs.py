"""Build legs from bike trips and flight records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.times import minute_of_day, parse_seconds
from wayfold.operators.flights.cleaning import get_operated_flights, is_present
from wayfold.operators.graph.pattern import CYCLE, Pattern
from wayfold.sources.trip_files import END_STATION, START_STATION

BIKE_KEYS = ("bike_id",)
AIRCRAFT_DAY_KEYS = ("tail_num", "year", "month", "day_of_month")


def round_trip_pattern(vehicle_keys: Sequence[str]) -> Pattern:
    """Build the pattern for one vehicle's three-leg cycle. Only the last leg may be a self-loop."""
    return replace(
        CYCLE, different=[("a", "b"), ("b", "c")], same=vehicle_keys, rising="at"
    )


def build_bike_legs(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert trips to legs, with `at` as the start time in seconds, keeping `extra_cols`.

    Incomplete trips are not filtered out here, so counting trips per bike scans only one column.
    """
    return trips.select(
        "bike_id",
        F.col(START_STATION).alias("src"),
        F.col(END_STATION).alias("dst"),
        parse_seconds("start_time").alias("at"),
        *extra_cols,
    )


def filter_complete_legs(
    legs: DataFrame, vehicle_keys: Sequence[str] = BIKE_KEYS
) -> DataFrame:
    """Drop rows with a null vehicle key, station or start time."""
    return legs.dropna(subset=[*vehicle_keys, "src", "dst", "at"])


def build_aircraft_legs(lines: DataFrame) -> DataFrame:
    """Convert operated flights with a tail number to legs.

    `at` is the scheduled departure as a minute of the day. Identical lines are deduplicated,
    keeping the smallest `line_id`.
    """
    scheduled_departure = F.col("crs_dep_time")
    return (
        get_operated_flights(lines)
        .where(is_present("tail_num") & scheduled_departure.rlike(r"\A[0-9]{1,4}\z"))
        .groupBy(
            "line",
            *AIRCRAFT_DAY_KEYS,
            F.col("origin").alias("src"),
            F.col("dest").alias("dst"),
            minute_of_day(scheduled_departure.try_cast("int")).alias("at"),
        )
        .agg(F.min("line_id").alias("line_id"))
        .drop("line")
    )
