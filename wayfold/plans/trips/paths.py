"""Shortest path, hop distance and reachability queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.graph import distances
from wayfold.operators.graph.paths import (
    answer_path_requests,
    format_path,
    shortest_paths,
)
from wayfold.operators.graph.reach import approximate_reach
from wayfold.plans.trips.inputs import ORCHARD, TERMINAL, load_station_network
from wayfold.sources.tables import read_table


def bfs_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all shortest paths of at most five hops from `TERMINAL` to `ORCHARD`."""
    network = load_station_network(spark, data_dir)
    paths = shortest_paths(network, F.col("id") == TERMINAL, F.col("id") == ORCHARD)
    return paths.select(format_path("vertices").alias("path"), "hops")


def bfs_filtered_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `bfs_paths` search on subscriber trips, adding each path's minimum trips per hop."""
    network = load_station_network(
        spark, data_dir, usable=F.col("user_type") == "Subscriber"
    )
    paths = shortest_paths(network, F.col("id") == TERMINAL, F.col("id") == ORCHARD)
    min_trips = F.array_min("hop_trips").alias("min_trips")
    return paths.select(format_path("vertices").alias("path"), "hops", min_trips)


def bfs_between_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest paths from any hill station to any harbour station."""
    is_hill = F.col("id").startswith("Upper ")
    is_harbour = F.col("id").endswith("(Harbour)")
    return shortest_paths(
        load_station_network(spark, data_dir), is_hill, is_harbour
    ).select(
        format_path("vertices").alias("path"),
        F.element_at("vertices", 1).alias("from_id"),
        F.element_at("vertices", -1).alias("to_id"),
        "hops",
    )


def bfs_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and number of shortest paths for each row in `path_requests`.

    `n_paths` is null on bigint overflow. Use `answer_path_requests` for the exact count.
    """
    requests = read_table(spark, data_dir, "path_requests")
    results = answer_path_requests(load_station_network(spark, data_dir), requests)
    return results.withColumn("n_paths", F.col("n_paths").try_cast("long"))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hop distance from and to `TERMINAL`."""
    return distances.hop_distances(load_station_network(spark, data_dir), TERMINAL)


def approx_station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations reachable within one to five hops of each station."""
    return approximate_reach(load_station_network(spark, data_dir))
