"""Input loaders and station name constants for the trip queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wayfold.operators.graph.core import Graph, Network
from wayfold.sources.tables import read_table
from wayfold.sources.trip_files import END_STATION, START_STATION
from wayfold.streaming.runner import replay_table

TERMINAL = "Marrowgate Terminal"
MARKET = "Quillon Market"
ORCHARD = "Fennick Orchard"


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_trip_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stream the trips in several micro-batches, selecting the station names and `columns`."""
    return replay_table(
        spark, data_dir, "trips", [START_STATION, END_STATION, *columns]
    )


def load_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all trips, renaming the station name columns to `src` and `dst`."""
    return read_trips(spark, data_dir).withColumnsRenamed(
        {START_STATION: "src", END_STATION: "dst"}
    )


def load_station_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_records(load_trip_records(spark, data_dir))


def load_station_network(
    spark: SparkSession, data_dir: str, usable: Column | None = None
) -> Network:
    return Network.from_records(load_trip_records(spark, data_dir), usable=usable)
