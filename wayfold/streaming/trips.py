"""Incrementally update the station graph tables from a stream of trips.

Batch n reads its tables as of version n - 1 and writes version n of each. A batch retried after a
failure therefore computes the same rows and skips any versions already committed. The streaming
queries are stateless, and each batch reads only the partitions or keys that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.times import parse_time
from wayfold.operators.graph.components import compute_weak_component_updates
from wayfold.operators.graph.core import Graph, Network
from wayfold.operators.graph.traffic import compute_station_flow
from wayfold.operators.journeys.legs import build_bike_legs, filter_complete_legs
from wayfold.operators.journeys.round_trips import closing_legs
from wayfold.operators.skew import lookup
from wayfold.scratch import store
from wayfold.sources.trip_files import END_STATION, START_STATION
from wayfold.sources.versioned import VersionedTable
from wayfold.streaming.runner import run_available_now, create_foreach_batch_writer

# IDs are assigned in arrival order, so each batch touches only a few ID range partitions.
_IDS_PER_PARTITION = 2**24
_NUM_BIKE_PARTITIONS = 32


def follow_route_counts(trips: DataFrame, folder: str) -> DataFrame:
    """Maintain `n_trips` and `last_started_at` per route, counting each `trip_id` once."""
    spark = trips.sparkSession
    processed_table = VersionedTable(
        spark,
        f"{folder}/counted",
        "trip_id bigint, src string, dst string, started_at timestamp_ntz",
        part=f"trip_id div {_IDS_PER_PARTITION}",
    )
    routes_table = VersionedTable(
        spark,
        f"{folder}/routes",
        "src string, dst string, n_trips bigint, last_started_at timestamp_ntz",
        ["src", "dst"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            _append_new_trips(processed_table, batch_df, batch_id)
            .groupBy("src", "dst")
            .agg(
                F.count("*").alias("n_trips"),
                F.max("started_at").alias("last_started_at"),
            )
        )
        routes_table.accumulate(
            counts_df, {"n_trips": F.sum, "last_started_at": F.max}, batch_id
        )

    started_at = parse_time("start_time").alias("started_at")
    edges_df = _build_edges(trips).select("trip_id", "src", "dst", started_at)
    run_available_now(
        folder, routes=create_foreach_batch_writer(edges_df, process_batch)
    )
    return routes_table.read()


def follow_station_flow(trips: DataFrame, folder: str) -> DataFrame:
    """Maintain daily `arrivals` and `departures` per station. Late trips count by event date."""
    flow_table = VersionedTable(
        trips.sparkSession,
        f"{folder}/flow",
        "id string, flow_date date, arrivals bigint, departures bigint",
        ["id", "flow_date"],
        part="unix_date(flow_date) div 7",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_flow = store(
            compute_station_flow(batch_df, "flow_date", lambda ts: ts.cast("date")),
            "flow",
        )
        flow_table.accumulate(
            batch_flow.frame, {"arrivals": F.sum, "departures": F.sum}, batch_id
        )

    run_available_now(
        folder, flow=create_foreach_batch_writer(_build_edges(trips), process_batch)
    )
    return flow_table.read()


def follow_round_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Maintain the trips that close a round trip, with their `n_matches` and minimum `duration`.

    A new leg only affects legs of the same bike that start at or after it, so only those are updated.
    """
    spark = trips.sparkSession
    legs_table = VersionedTable(
        spark,
        f"{folder}/legs",
        "trip_id bigint, bike_id string, src string, dst string, at bigint",
        part=f"pmod(xxhash64(bike_id), {_NUM_BIKE_PARTITIONS})",
    )
    closing_legs_table = VersionedTable(
        spark,
        f"{folder}/closings",
        "trip_id bigint, bike_id string, n_matches bigint, duration bigint",
        ["trip_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_legs_df = _append_new_trips(legs_table, batch_df, batch_id)
        affected_bikes = store(
            new_legs_df.groupBy("bike_id").agg(F.min("at").alias("changed_from")),
            "bikes",
        )
        history_df = lookup(
            legs_table.read(as_of=batch_id, near=affected_bikes.frame),
            affected_bikes,
            ["bike_id"],
        )
        closing_legs_table.upsert(
            closing_legs(history_df, wanted="at >= changed_from"), batch_id
        )

    legs_df = filter_complete_legs(build_bike_legs(trips, "trip_id"))
    run_available_now(
        folder, closings=create_foreach_batch_writer(legs_df, process_batch)
    )
    return closing_legs_table.read()


def follow_components(trips: DataFrame, folder: str) -> DataFrame:
    """Maintain each station's weakly connected `component` from only stored labels and new trips."""
    labels_table = VersionedTable(
        trips.sparkSession, f"{folder}/labels", "id string, component string", ["id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_network = Network.from_records(batch_df, START_STATION, END_STATION)
        affected_df = labels_table.read(batch_id - 1, matching=batch_network.vertices)
        labels_table.upsert(
            compute_weak_component_updates(
                labels_table.read(batch_id - 1), batch_network, affected_df
            ),
            batch_id,
        )

    station_pairs_df = trips.select(START_STATION, END_STATION)
    run_available_now(
        folder, labels=create_foreach_batch_writer(station_pairs_df, process_batch)
    )
    labels_df = store(labels_table.read(), "labels").frame
    component_sizes = store(
        labels_df.groupBy("component").agg(F.count("*").alias("stations")), "sizes"
    )
    return lookup(labels_df, component_sizes, ["component"]).select(
        "id", "component", "stations"
    )


def _build_edges(trips: DataFrame) -> DataFrame:
    return Graph.from_records(trips, START_STATION, END_STATION).edges


def _append_new_trips(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append the batch's trips that are not already in `table`, and return them.

    Unlike streaming `dropDuplicates`, this deduplicates before the shuffle, so a repeatedly
    redelivered trip cannot overload a single task.
    """
    deduplicated_df = store(batch_df.distinct(), "arriving").frame
    existing_df = table.read(as_of=batch_id - 1, near=deduplicated_df)
    table.append(
        deduplicated_df.join(existing_df.hint("merge"), "trip_id", "left_anti"),
        batch_id,
    )
    return table.changes_after(batch_id - 1)
