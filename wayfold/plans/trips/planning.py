"""Network planning queries: travel times, cut vertices, station closures and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.functions.times import elapsed_seconds, parse_time
from wayfold.jobs.station_graph import assess_closure
from wayfold.operators.graph.cuts import find_cut_vertices
from wayfold.operators.graph.travel_times import (
    compute_median_route_times,
    find_quickest_paths,
)
from wayfold.operators.stock import compute_daily_stock_needs
from wayfold.plans.trips.inputs import (
    MARKET,
    TERMINAL,
    load_station_graph,
    load_station_network,
    load_trip_records,
)
from wayfold.sources.tables import table_path


def fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from `TERMINAL` to each station, weighted by median trip duration."""
    graph = load_station_graph(spark, data_dir)
    duration_seconds = elapsed_seconds(parse_time("start_time"), parse_time("end_time"))
    valid_trips = graph.edges.withColumn("seconds", duration_seconds).where(
        "seconds > 0"
    )
    return find_quickest_paths(
        graph.vertices, compute_median_route_times(valid_trips), TERMINAL
    )


def critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components and disconnected stations that result from removing each station."""
    return find_cut_vertices(load_station_network(spark, data_dir))


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess how closing `TERMINAL` affects each station's trips, rank, distance and component."""
    return assess_closure(spark, table_path(data_dir, "trips"), [TERMINAL], MARKET)


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks required per station at the start of each day."""
    return compute_daily_stock_needs(load_trip_records(spark, data_dir))
