"""Station PageRank queries and reports that combine station metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.jobs.station_graph import graph_report, publish_profile
from wayfold.operators.graph import pagerank as ranking
from wayfold.plans.trips.inputs import (
    MARKET,
    ORCHARD,
    TERMINAL,
    load_station_network,
    load_trip_records,
)
from wayfold.scratch import scratch_path
from wayfold.sources.tables import table_path


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank using ten iterations."""
    return ranking.pagerank(load_station_network(spark, data_dir)).select(
        "id", "pagerank"
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank to within 0.1% of its converged value."""
    return ranking.converged_pagerank(load_station_network(spark, data_dir)).select(
        "id", "pagerank"
    )


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's personalized PageRank with `MARKET` as the source vertex."""
    network = load_station_network(spark, data_dir)
    return ranking.personalized_pagerank(network, MARKET).select("id", "pagerank")


def monthly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station PageRank per `file_month`, along with the previous month's value."""
    return ranking.pagerank_per_period(load_trip_records(spark, data_dir), "file_month")


def station_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report graph size, `MARKET` routes, top stations and paths from `TERMINAL` to `ORCHARD`."""
    return graph_report(spark, table_path(data_dir, "trips"), MARKET, TERMINAL, ORCHARD)


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of each station's degrees, PageRank, components and distance."""
    output_path = scratch_path(spark, "profile")
    return publish_profile(spark, table_path(data_dir, "trips"), TERMINAL, output_path)
