"""Connected components and community detection on the station graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.jobs.monthly_merge import label_components, update_components
from wayfold.jobs.station_graph import sampled_components
from wayfold.operators.graph import components
from wayfold.operators.graph.communities import label_propagation
from wayfold.plans.trips.inputs import read_trip_stream, load_station_network
from wayfold.scratch import scratch_path
from wayfold.sources.tables import table_path
from wayfold.streaming.trips import follow_components


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station with its weakly connected component, ignoring trip direction."""
    return components.weak_components(load_station_network(spark, data_dir)).select(
        "id", "component"
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station with its strongly connected component."""
    return components.strong_components(load_station_network(spark, data_dir)).select(
        "id", "component"
    )


def strong_components_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strong components in at most three iterations; unresolved stations are singletons."""
    labels = components.capped_strong_components(
        load_station_network(spark, data_dir), 3
    )
    return labels.select("id", "component", "resolved")


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and internal trips in each strong component."""
    network = load_station_network(spark, data_dir)
    return components.component_sizes(network, components.strong_components(network))


def component_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and routes between distinct strong components. These flows are always one-way."""
    network = load_station_network(spark, data_dir)
    flows = components.count_routes_between_components(
        network, components.strong_components(network)
    )
    return flows.where("src_component != dst_component")


def sampled_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weak and strong components on a deterministic 20% sample of the trips."""
    return sampled_components(spark, table_path(data_dir, "trips"))


def components_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weak components, then update them incrementally from the new month's files."""
    labels_dir = scratch_path(spark, "labels")
    label_components(spark, table_path(data_dir, "trips"), labels_dir)
    return update_components(spark, table_path(data_dir, "trip_lines"), labels_dir)


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities using five iterations of label propagation."""
    return label_propagation(load_station_network(spark, data_dir))


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a stream and return the resulting weak components."""
    return follow_components(
        read_trip_stream(spark, data_dir), scratch_path(spark, "stream")
    )
