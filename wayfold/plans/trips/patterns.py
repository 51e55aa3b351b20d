"""Motif queries over routes and over each bike's trip sequence."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.sampling import DEFAULT_FRACTION
from wayfold.functions.times import parse_time, seconds_to_timestamp
from wayfold.jobs.station_graph import find_round_trips
from wayfold.operators.graph import route_motifs
from wayfold.operators.graph.core import Graph
from wayfold.operators.graph.motifs import find
from wayfold.operators.graph.pattern import CYCLE
from wayfold.operators.graph.triangles import compute_clustering_coefficients
from wayfold.operators.journeys import round_trips as loops
from wayfold.operators.journeys import sequences
from wayfold.operators.journeys.legs import build_bike_legs
from wayfold.plans.trips.inputs import (
    read_trip_stream,
    load_station_graph,
    load_station_network,
    read_trips,
)
from wayfold.scratch import scratch_path
from wayfold.sources.tables import table_path
from wayfold.streaming.trips import follow_round_trips

TRIP_ATTRIBUTES = (
    "trip_id",
    "file_month",
    "duration_sec",
    "start_time",
    "end_time",
    "start_station_id",
    "end_station_id",
    "user_type",
    "member_birth_year",
)


def motif_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station triangles ridden by one bike on one day, with all three trips' attributes.

    Demonstrates the generic motif matcher. Trip order is not enforced, so each triangle appears
    once per rotation. Callers can filter on the trip attributes.
    """
    graph = load_station_graph(spark, data_dir)
    edges = graph.edges.withColumn("ride_date", parse_time("start_time").cast("date"))
    pattern = replace(
        CYCLE,
        different=[("a", "b"), ("b", "c"), ("c", "a")],
        same=["bike_id", "ride_date"],
    )
    matches = find(Graph(graph.vertices, edges), pattern, drop_copies=True)
    return matches.selectExpr(
        *(f"{station}.id AS {station}_id" for station in pattern.vertex_names),
        *(f"ab.{name}" for name in pattern.same),
        *(
            f"{leg}.{attr} AS {leg}_{attr}"
            for leg in pattern.edge_names
            for attr in TRIP_ATTRIBUTES
        ),
    )


def motif_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all directed 3-cycles and count the trip combinations that form each one."""
    return route_motifs.cycles(load_station_network(spark, data_dir).routes)


def motif_shortcuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct routes that also have a two-hop alternative."""
    return route_motifs.find_shortcuts(load_station_network(spark, data_dir).routes)


def station_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's triangle count and local clustering coefficient."""
    return compute_clustering_coefficients(
        load_station_graph(spark, data_dir).edges.withColumn("n_trips", F.lit(1))
    )


def one_way_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with no trips in the reverse direction."""
    return route_motifs.one_way_routes(load_station_graph(spark, data_dir).edges)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest three-leg round trips, each made by a single bike."""
    return find_round_trips(spark, table_path(data_dir, "trips"))


def sampled_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `round_trips` on a 20% trip sample, which is cheaper but can miss the fastest matches."""
    return find_round_trips(
        spark, table_path(data_dir, "trips"), share=DEFAULT_FRACTION
    )


def round_trip_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every three-leg round trip made by a single bike, with the trip ID of each leg."""
    matches = loops.find_all_round_trips(
        build_bike_legs(read_trips(spark, data_dir), "trip_id")
    )
    return matches.withColumn(
        "started_at", seconds_to_timestamp(F.col("ab.at"))
    ).selectExpr(
        *(f"{leg}.trip_id AS {leg}_trip_id" for leg in ("ab", "bc", "ca")),
        "ab.bike_id",
        *(f"{station}.id AS {station}_id" for station in "abc"),
        "started_at",
        "ca.at - ab.at AS duration",
    )


def shortest_round_trip_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bike's fastest three-station round trip, timed from departure to final arrival."""
    return loops.find_quickest_round_trip_per_vehicle(
        build_bike_legs(read_trips(spark, data_dir), "end_time")
    )


def approx_round_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of round trips from a 20% sample of bikes."""
    return loops.estimate_round_trips(read_trips(spark, data_dir))


def out_and_back_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to the same bike's earliest subsequent trip on the reverse route."""
    return sequences.first_returns(read_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relocations (moves with no recorded trip) and distinct bikes per station pair."""
    return (
        sequences.relocations(read_trips(spark, data_dir))
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("relocations"),
            F.count_distinct("bike_id").alias("bikes"),
        )
    )


def stream_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips that complete a round trip using a streaming query."""
    trip_stream = read_trip_stream(spark, data_dir, "trip_id", "bike_id", "start_time")
    return follow_round_trips(trip_stream, scratch_path(spark, "stream"))
