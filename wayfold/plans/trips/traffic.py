"""Route and station traffic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.graph import traffic
from wayfold.operators.graph.core import with_degree_ratio
from wayfold.plans.trips.inputs import (
    MARKET,
    read_trip_stream,
    load_station_graph,
    load_trip_records,
)
from wayfold.scratch import scratch_path
from wayfold.streaming.trips import follow_route_counts, follow_station_flow


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station graph counts, reconciled against the input trip count."""
    return traffic.compute_graph_counts(load_trip_records(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per directed route."""
    return load_station_graph(spark, data_dir).routes()


def station_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes into or out of `MARKET`."""
    return traffic.get_top_routes(load_station_graph(spark, data_dir).touching(MARKET))


def top_routes_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ten busiest routes and their share of the station's trips."""
    return traffic.get_top_routes_per_vertex(load_station_graph(spark, data_dir))


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's in-degree and out-degree as separate rows, omitting zeros."""
    degrees = load_station_graph(spark, data_dir).degrees().toDF("id", "in", "out")
    return degrees.unpivot("id", ["in", "out"], "direction", "degree").where(
        "degree > 0"
    )


def degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bike imbalance as the ratio of arrivals to departures, for stations with both."""
    degrees = load_station_graph(spark, data_dir).degrees()
    return with_degree_ratio(degrees).where("degree_ratio IS NOT NULL")


def degree_ratio_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals, departures and their ratio per station and hour of day."""
    flow = traffic.compute_station_flow(
        load_station_graph(spark, data_dir).edges, "hour_of_day", F.hour
    )
    return flow.withColumn("degree_ratio", F.try_divide("arrivals", "departures"))


def approx_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station, route and bike counts per `file_month` and overall."""
    return traffic.estimate_graph_size(load_trip_records(spark, data_dir), "file_month")


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of all trips."""
    return traffic.find_heavy_hitter_routes(load_station_graph(spark, data_dir).edges)


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per route using a streaming query."""
    trip_stream = read_trip_stream(spark, data_dir, "trip_id", "start_time")
    return follow_route_counts(trip_stream, scratch_path(spark, "stream"))


def stream_station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily arrivals and departures per station using a streaming query."""
    trip_stream = read_trip_stream(spark, data_dir, "start_time", "end_time")
    return follow_station_flow(trip_stream, scratch_path(spark, "stream"))
