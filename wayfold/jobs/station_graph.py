"""Station graph analysis jobs. Trips are read from CSV files with a header or a Parquet table.

Every job warns about malformed lines and files missing a required column. If `quarantine` is set,
they are written to that new directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.sampling import DEFAULT_SEED, DEFAULT_FRACTION, in_sample
from wayfold.operators.graph.closures import compute_closure_impact
from wayfold.operators.graph.components import weak_and_strong_components
from wayfold.operators.graph.core import Graph, Network, with_degree_ratio
from wayfold.operators.graph.distances import hop_distances
from wayfold.operators.graph.pagerank import ITERATIONS, RESET_PROBABILITY, pagerank
from wayfold.operators.graph.paths import MAX_HOPS, format_path, shortest_paths
from wayfold.operators.journeys.legs import build_bike_legs
from wayfold.operators.journeys.round_trips import find_quickest_round_trips
from wayfold.operators.ranking import top_k_per_group
from wayfold.parallel import run_concurrently
from wayfold.scratch import checkpoint_folder
from wayfold.sources.tables import write_table
from wayfold.sources.trip_files import END_STATION, START_STATION, read_trips
from wayfold.sources.versioned import VersionedTable

_PROFILE_SCHEMA = (
    "id string, in_degree bigint, out_degree bigint, degree_ratio double, pagerank double, "
    "weak_component string, strong_component string, hops int"
)


def build_graph(
    spark: SparkSession,
    trips_input: str,
    graph_folder: str,
    quarantine: str | None = None,
) -> None:
    """Write the `vertices` and `edges` tables to a new directory, keeping all trip columns."""
    trips = read_trips(spark, trips_input, quarantine)
    graph = Graph.from_records(trips, START_STATION, END_STATION)
    write_table(graph.vertices, f"{graph_folder}/vertices")
    write_table(graph.edges, f"{graph_folder}/edges")


def read_graph(spark: SparkSession, graph_folder: str) -> Graph:
    """Read a graph written by `build_graph`."""
    return Graph(
        *(
            spark.read.parquet(f"{graph_folder}/{name}")
            for name in ("vertices", "edges")
        )
    )


def graph_report(
    spark: SparkSession,
    trips_input: str,
    station: str,
    path_from: str,
    path_to: str,
    k: int = 10,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    max_hops: int = MAX_HOPS,
    quarantine: str | None = None,
) -> DataFrame:
    """Report graph size, a station's routes, PageRank, degrees, degree ratios and shortest paths.

    Returns up to `k` rows per `section`, each with its rank (`place`), `item` and `score`. `reset`
    and `iterations` configure PageRank, and `max_hops` limits the path length.
    """
    trips = read_trips(spark, trips_input, quarantine)
    network = Network.from_records(trips, START_STATION, END_STATION)
    _reconcile_row_counts(trips, network)
    endpoint_filters = F.col("id") == path_from, F.col("id") == path_to
    stations, paths = run_concurrently(
        spark,
        lambda: with_degree_ratio(pagerank(network, iterations, reset)),
        lambda: shortest_paths(network, *endpoint_filters, max_hops, first=k),
    )
    routes = Graph(network.vertices, network.routes.frame).touching(station).edges

    def build_section(
        df: DataFrame, name: str, item: Column, score: Column
    ) -> DataFrame:
        return df.select(F.lit(name), item.cast("string"), score.cast("double"))

    rankings = stations.select(
        F.col("id").alias("item"),
        F.round("pagerank", 6).alias("pagerank"),
        *(F.col(name).cast("double") for name in ("in_degree", "out_degree")),
        *(F.col("degree_ratio").alias(name) for name in ("ratio_high", "ratio_low")),
    ).unpivot("item", None, "section", "score")
    sections = [
        rankings.where("score > 0").select("section", "item", "score"),
        build_section(stations, "stations", F.lit(None), F.count("*")),
        build_section(
            stations, "edges", F.lit(None), F.coalesce(F.sum("out_degree"), F.lit(0))
        ),
        build_section(
            routes, "routes", format_path(F.array("src", "dst")), F.col("n_trips")
        ),
        build_section(paths, "paths", format_path("vertices"), F.col("hops")),
    ]
    sort_key = F.expr("if(section = 'ratio_low', score, -score)")
    candidates = reduce(DataFrame.union, sections)
    report = top_k_per_group(candidates, ["section"], [sort_key, "item"], k)
    return report.select("section", "place", "item", "score")


def sampled_components(
    spark: SparkSession,
    trips_input: str,
    share: float = DEFAULT_FRACTION,
    seed: str = DEFAULT_SEED,
    checkpoint_dir: str | None = None,
    max_iterations: int | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Compute weak and strong components for all stations from a deterministic sample of trips.

    Each iteration is checkpointed to `checkpoint_dir` (default: `spark.checkpoint.dir`). Stations
    whose strong component is unresolved after `max_iterations` become singleton components.
    """
    with checkpoint_folder(checkpoint_dir):
        trips = read_trips(spark, trips_input, quarantine)
        sample_filter = in_sample(F.col("trip_id"), share, seed)
        network = Network.from_records(trips, START_STATION, END_STATION, sample_filter)
        return weak_and_strong_components(network, max_iterations)


def find_round_trips(
    spark: SparkSession,
    trips_input: str,
    k: int = 10,
    share: float | None = None,
    seed: str = DEFAULT_SEED,
    distinct_stations: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Find the `k` quickest three-leg round trips, each made by a single bike.

    Uses all trips unless a sampling fraction `share` is set, in which case every leg of a round
    trip must be in the sample.
    """
    trips = read_trips(spark, trips_input, quarantine)
    if share is not None:
        trips = trips.where(in_sample(F.col("trip_id"), share, seed))
    legs = build_bike_legs(trips, "start_time", "end_time")
    return find_quickest_round_trips(legs, k, distinct_stations=distinct_stations)


def assess_closure(
    spark: SparkSession,
    trips_input: str,
    closed: Sequence[str],
    measured_from: str,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    max_hops: int = MAX_HOPS,
    quarantine: str | None = None,
) -> DataFrame:
    """Measure how closures affect each open station's trips, rank, distance and connectivity."""
    trips = read_trips(spark, trips_input, quarantine)
    network = Network.from_records(trips, START_STATION, END_STATION)
    return compute_closure_impact(
        network, closed, measured_from, reset, iterations, max_hops
    )


def profile_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the station profile table written by `publish_profile`."""
    return VersionedTable(spark, table, _PROFILE_SCHEMA)


def publish_profile(
    spark: SparkSession,
    trips_input: str,
    terminal: str,
    table: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Publish each station's degrees, PageRank, components and hop distance from `terminal`.

    The new profile atomically replaces the previous one once it is fully written.
    """
    trips = read_trips(spark, trips_input, quarantine)
    network = Network.from_records(trips, START_STATION, END_STATION)
    ranks, components, distances = run_concurrently(
        spark,
        lambda: with_degree_ratio(pagerank(network)),
        lambda: weak_and_strong_components(network),
        lambda: hop_distances(network, terminal, both_ways=False).toDF("id", "hops"),
    )
    output_table = profile_table(spark, table)
    output_table.replace(ranks.join(components, "id").join(distances, "id"))
    return output_table.read()


def _reconcile_row_counts(trips: DataFrame, network: Network) -> None:
    """Raise if stored edges plus rows missing a station do not equal the input row count."""
    missing_station = F.col(START_STATION).isNull() | F.col(END_STATION).isNull()
    stored_edge_count = network.routes.frame.agg(
        F.coalesce(F.sum("n_trips"), F.lit(0))
    ).scalar()
    counts = trips.agg(F.count("*"), F.count_if(missing_station)).select(
        "*", stored_edge_count
    )
    n_rows, n_incomplete, n_edges = counts.head()
    if n_edges + n_incomplete != n_rows:
        raise RuntimeError(
            f"{n_edges} edges and {n_incomplete} incomplete rows, but {n_rows} rows read"
        )
