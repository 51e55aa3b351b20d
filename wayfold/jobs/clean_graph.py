"""Publish a station graph with one canonical name per station ID and one edge per distinct trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.graph.core import HAS_BOTH_ENDS, explode_endpoints
from wayfold.operators.trip_quality import (
    count_spellings,
    deduplicate_trips,
    get_canonical_names,
    with_canonical_names,
)
from wayfold.scratch import store, temporary_results
from wayfold.sources.tables import SCHEMAS, column_names
from wayfold.sources.trip_files import read_trips
from wayfold.sources.versioned import VersionedTable

_TABLES = {
    "stations": "station_id string, usual_name string",
    "quarantine": SCHEMAS["trips"],
    "vertices": "id string",
    "edges": (
        "trip_id bigint, src string, dst string, bike_id string, start_time string, "
        "end_time string, source_rows bigint, renamed boolean"
    ),
}


def clean_graph_table(
    spark: SparkSession, folder: str, table_name: str
) -> VersionedTable:
    """Return a published table by name: `stations`, `quarantine`, `vertices` or `edges`."""
    return VersionedTable(spark, f"{folder}/{table_name}", _TABLES[table_name])


def publish_clean_graph(
    spark: SparkSession, trips_input: str, folder: str
) -> DataFrame:
    """Standardise station names, deduplicate trips, publish the graph and return its edges.

    Rows still missing a station name go to the `quarantine` table. Nothing is published unless the
    input and output row counts reconcile. Each table is then overwritten, with `edges` last.
    """
    with temporary_results(spark):
        trips = read_trips(spark, trips_input).select(*column_names(SCHEMAS["trips"]))
        spelling_counts = store(count_spellings(trips), "spellings").frame
        stations = store(get_canonical_names(spelling_counts), "stations")
        canonical_trips = with_canonical_names(trips, stations, spelling_counts)
        quarantined = store(
            canonical_trips.where(f"NOT ({HAS_BOTH_ENDS})").select(*trips.columns),
            "nameless",
        )
        duplicate_count = F.expr("coalesce(sum(source_rows - 1), 0)")
        edges = store(
            deduplicate_trips(canonical_trips.where(HAS_BOTH_ENDS)),
            "edges",
            merged=duplicate_count,
        )
        counts = edges.rows, edges.metrics["merged"], quarantined.rows
        if sum(counts) != (input_count := trips.count()):
            raise RuntimeError(
                f"{counts} rows kept, merged and set aside, but {input_count} rows read"
            )
        output_dfs = (
            stations.frame,
            quarantined.frame,
            explode_endpoints(edges.frame).distinct(),
            edges.frame,
        )
        for table_name, df in zip(_TABLES, output_dfs):
            clean_graph_table(spark, folder, table_name).replace(df)
    return clean_graph_table(spark, folder, "edges").read()
