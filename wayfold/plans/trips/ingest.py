"""Queries that read trip files and build and maintain the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.times import elapsed_seconds, parse_time
from wayfold.jobs.clean_graph import publish_clean_graph
from wayfold.jobs.csv_import import import_graph, imported_fields
from wayfold.jobs.monthly_merge import merge_trip_files, store_trips
from wayfold.jobs.station_graph import build_graph, read_graph
from wayfold.operators.graph.core import HAS_BOTH_ENDS, explode_endpoints
from wayfold.operators.trip_quality import count_quality_issues, find_name_variants
from wayfold.plans.trips.inputs import (
    MARKET,
    load_station_graph,
    load_trip_records,
    read_trips,
)
from wayfold.scratch import scratch_path
from wayfold.sources.tables import read_table, table_path
from wayfold.sources.trip_files import TripFiles


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the new month's CSV files using each file's header, quarantining malformed lines."""
    files = TripFiles(read_table(spark, data_dir, "trip_lines"))
    files.set_aside(scratch_path(spark, "quarantine"))
    return files.records()


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an edge with parsed timestamps for each trip that has both stations."""
    edges = load_station_graph(spark, data_dir).edges.select(
        "trip_id",
        "src",
        "dst",
        "bike_id",
        parse_time("start_time").alias("started_at"),
        parse_time("end_time").alias("ended_at"),
    )
    return edges.withColumn(
        "elapsed_seconds", elapsed_seconds(edges.started_at, edges.ended_at)
    )


def trip_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, unparseable and late-arriving rows in each monthly file."""
    return count_quality_issues(read_trips(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split one station into multiple vertices."""
    return find_name_variants(read_trips(spark, data_dir))


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph and count the trip and edge endpoints that reference each stored vertex."""
    graph_dir = scratch_path(spark, "graph")
    build_graph(spark, table_path(data_dir, "trips"), graph_dir)
    graph = read_graph(spark, graph_dir)
    incomplete_trips = load_trip_records(spark, data_dir).where(
        f"NOT ({HAS_BOTH_ENDS})"
    )
    counts = (
        explode_endpoints(graph.edges, F.lit(True).alias("on_edge"))
        .union(explode_endpoints(incomplete_trips, F.lit(False)))
        .groupBy("id")
        .agg(F.count("*").alias("mentions"), F.count_if("on_edge").alias("edge_ends"))
    )
    return graph.vertices.join(counts, "id")


def station_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices, plus the edges incident to `MARKET`."""
    graph = load_station_graph(spark, data_dir).touching(MARKET)
    edges = graph.edges.selectExpr("'edge' AS kind", "src", "dst", "trip_id")
    vertices = graph.vertices.selectExpr("'vertex' AS kind", "id AS src")
    return edges.unionByName(vertices, allowMissingColumns=True)


def sample_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% sample of the trip edges."""
    sampled_graph = load_station_graph(spark, data_dir).sample("trip_id")
    return sampled_graph.edges.select("trip_id", "src", "dst", "bike_id")


def trips_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the existing trips, merge in the new month's files and return growth per route."""
    trips_dir = scratch_path(spark, "trips")
    store_trips(spark, table_path(data_dir, "trips"), trips_dir)
    new_lines_path = table_path(data_dir, "trip_lines")
    return merge_trip_files(
        spark, new_lines_path, trips_dir, scratch_path(spark, "quarantine")
    )


def csv_graph_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the new month's CSV files as a stored graph and read back every edge field."""
    graph_dir = scratch_path(spark, "graph")
    import_graph(spark, table_path(data_dir, "trip_lines"), graph_dir)
    return imported_fields(spark, graph_dir)


def clean_trip_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize names per station ID, deduplicate trips and return the published edges."""
    return publish_clean_graph(
        spark, table_path(data_dir, "trips"), scratch_path(spark, "graph")
    )
