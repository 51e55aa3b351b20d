"""Graph queries with airports as vertices and flights as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.flights.cleaning import DESTINATION, get_operated_flights
from wayfold.operators.graph.core import Network
from wayfold.operators.graph.distances import hop_distances
from wayfold.operators.graph.pagerank import pagerank
from wayfold.operators.journeys.legs import AIRCRAFT_DAY_KEYS, build_aircraft_legs
from wayfold.operators.journeys.round_trips import find_all_round_trips
from wayfold.plans.flights.inputs import flight_lines
from wayfold.scratch import store


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's arrivals, departures and PageRank, excluding cancelled flights."""
    return pagerank(_load_airport_network(spark, data_dir))


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the modelled airport to every other airport, and back."""
    return hop_distances(_load_airport_network(spark, data_dir), DESTINATION)


def aircraft_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-leg round trips flown by one aircraft in one day. Durations are in minutes."""
    legs = store(build_aircraft_legs(flight_lines(spark, data_dir)), "legs").frame
    return find_all_round_trips(legs, AIRCRAFT_DAY_KEYS).selectExpr(
        *(f"{leg}.line_id AS {leg}_line_id" for leg in ("ab", "bc", "ca")),
        "ab.tail_num",
        *(f"{airport}.id AS {airport}_id" for airport in "abc"),
        "ca.at - ab.at AS duration",
    )


def _load_airport_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.from_records(
        get_operated_flights(flight_lines(spark, data_dir)), "origin", "dest"
    )
