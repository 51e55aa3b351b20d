"""Incremental monthly updates of the trip, route count and component label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.graph.components import (
    compute_weak_component_updates,
    weak_components,
)
from wayfold.operators.graph.core import Graph, Network
from wayfold.scratch import store, temporary_results
from wayfold.sources.tables import column_names
from wayfold.sources.trip_files import (
    END_STATION,
    START_STATION,
    TripFiles,
    read_trip_lines,
    read_trips,
)
from wayfold.sources.versioned import VersionedTable

# These columns, compared as strings, form the deduplication key for trips.
_TRIP_SCHEMA = (
    "src string, dst string, bike_id string, start_time string, end_time string"
)
_ROUTE_KEYS = ["src", "dst"]
_START_MONTH_EXPR = "12 * try_cast(substr(start_time, 1, 4) AS int) + try_cast(substr(start_time, 6, 2) AS int)"


class TripStore:
    """Versioned tables of deduplicated trips (`edges`) and trips per route (`route_counts`).

    Each merge creates a version of both tables. Counts are updated from unprocessed versions of
    `edges`, so if a merge fails between the two writes, the next merge completes it. A merge only
    reads stored trips from the months in which the incoming trips start.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.edges = VersionedTable(
            spark, f"{folder}/edges", _TRIP_SCHEMA, part=_START_MONTH_EXPR
        )
        self.route_counts = VersionedTable(
            spark,
            f"{folder}/route_counts",
            "src string, dst string, n_trips bigint",
            _ROUTE_KEYS,
        )

    def merge(self, records: DataFrame) -> None:
        """Insert new trips and upsert their route counts."""
        columns = column_names(_TRIP_SCHEMA)
        edges = Graph.from_records(records, START_STATION, END_STATION).edges
        with temporary_results(records.sparkSession):
            incoming = store(edges.select(*columns).distinct(), "arriving").frame
            existing = self.edges.read(near=incoming)
            join_condition = [
                incoming[name].eqNullSafe(existing[name]) for name in columns
            ]
            self.edges.append(
                incoming.join(existing.hint("merge"), join_condition, "left_anti")
            )

        new_edges = self.edges.changes_after(self.route_counts.version())
        count_deltas = new_edges.groupBy(*_ROUTE_KEYS).agg(
            F.count("*").alias("n_trips")
        )
        self.route_counts.accumulate(
            count_deltas, {"n_trips": F.sum}, self.edges.version()
        )

    def growth_since(self, version: int) -> DataFrame:
        """Return `trips_before, trips_added, trips_after` per route since `version`."""
        previous_counts = self.route_counts.read(as_of=version).withColumnRenamed(
            "n_trips", "before"
        )
        return (
            self.route_counts.read()
            .join(previous_counts, _ROUTE_KEYS, "left")
            .selectExpr(
                *_ROUTE_KEYS,
                "coalesce(before, 0) AS trips_before",
                "n_trips - coalesce(before, 0) AS trips_added",
                "n_trips AS trips_after",
            )
        )


def store_trips(
    spark: SparkSession,
    trips_input: str,
    store_folder: str,
    quarantine: str | None = None,
) -> None:
    """Merge previously loaded trips into the store and update the route counts."""
    TripStore(spark, store_folder).merge(read_trips(spark, trips_input, quarantine))


def merge_trip_files(
    spark: SparkSession,
    files_input: str,
    store_folder: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Merge new trip files into the store and return the change in trip count per route.

    Redelivered trips are deduplicated. Malformed lines and files missing a required column are
    counted in a warning and, if `quarantine` is set, written to that new directory.
    """
    files = TripFiles(read_trip_lines(spark, files_input))
    files.set_aside(quarantine)
    trip_store = TripStore(spark, store_folder)
    previous_version = trip_store.route_counts.version()
    trip_store.merge(files.records())
    return trip_store.growth_since(previous_version)


def label_table(spark: SparkSession, table: str) -> VersionedTable:
    """Return the table that maps each station to its weakly connected component."""
    return VersionedTable(spark, table, "id string, component string", ["id"])


def label_components(
    spark: SparkSession, trips_input: str, table: str, quarantine: str | None = None
) -> None:
    """Recompute all weakly connected components and overwrite the label table."""
    trips = read_trips(spark, trips_input, quarantine)
    network = Network.from_records(trips, START_STATION, END_STATION)
    label_table(spark, table).replace(weak_components(network))


def update_components(
    spark: SparkSession, files_input: str, table: str, quarantine: str | None = None
) -> DataFrame:
    """Update components using only new trip files and return `id, old_component, component`."""
    labels = label_table(spark, table)
    old_labels = labels.read()
    files = TripFiles(read_trip_lines(spark, files_input))
    files.set_aside(quarantine)
    delta = Network.from_records(files.records(), START_STATION, END_STATION)
    labels.upsert(
        compute_weak_component_updates(
            old_labels, delta, labels.read(matching=delta.vertices)
        )
    )
    return old_labels.withColumnRenamed("component", "old_component").join(
        labels.read(), "id", "right"
    )
