"""Streaming job entry points, called by a scheduler to process any newly arrived files."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.flights.cleaning import DESTINATION, TEST_YEAR
from wayfold.streaming import flights, trips
from wayfold.streaming.runner import read_parquet_stream

_TRIP_TABLES = {
    "routes": trips.follow_route_counts,
    "flow": trips.follow_station_flow,
    "round-trips": trips.follow_round_trips,
    "components": trips.follow_components,
}


def follow_trips(
    spark: SparkSession,
    table: Literal["routes", "flow", "round-trips", "components"],
    arrivals: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update a station graph table from new Parquet files of trips."""
    return _TRIP_TABLES[table](
        read_parquet_stream(spark, arrivals, "trips", files_per_batch), folder
    )


def follow_flights(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    destination: str | None = DESTINATION,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean raw flight lines from new Parquet files and append them to the flight table."""
    lines = read_parquet_stream(spark, arrivals, "flight_lines", files_per_batch)
    return flights.clean_flight_stream(lines, folder, destination)


def follow_predictions(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    model_folder: str,
    destination: str | None = DESTINATION,
    year: int = TEST_YEAR,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score raw flight lines from new Parquet files using a saved model."""
    lines = read_parquet_stream(spark, arrivals, "flight_lines", files_per_batch)
    return flights.score_flight_stream(lines, folder, model_folder, destination, year)
