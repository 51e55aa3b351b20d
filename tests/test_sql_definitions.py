"""Test every query that can be expressed in SQL against its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from wayfold.plans.catalog import get_all_queries
from wayfold.plans.flights import airports_sql, features_sql, history_sql
from wayfold.plans.flights import ingest_sql as flight_ingest_sql
from wayfold.plans.trips import (
    components_sql,
    paths_sql,
    patterns_sql,
    planning_sql,
    ranks_sql,
    traffic_sql,
)
from wayfold.plans.trips import ingest_sql as trip_ingest_sql

DEFINITIONS = {
    "airport_pagerank": airports_sql.AIRPORT_RANKS,
    "airport_connections": airports_sql.AIRPORT_DISTANCES,
    "aircraft_round_trips": airports_sql.AIRCRAFT_ROUND_TRIPS,
    "string_index": features_sql.CATEGORY_CODES,
    "vector_assemble": features_sql.RAW_FEATURE_ROWS,
    "standard_scale": features_sql.SCALED_FEATURE_ROWS,
    "vector_index": features_sql.RECODED_FEATURE_ROWS,
    "delay_labels": features_sql.LABELS,
    "category_drift": features_sql.CATEGORY_DRIFT,
    "feature_correlations": features_sql.CORRELATIONS,
    "late_rates": features_sql.LATE_RATES,
    "scan_text_bz2": flight_ingest_sql.FILE_CONTENTS,
    "split_flight_fields": flight_ingest_sql.FIELDS_WITHOUT_HEADERS,
    "flights_train_test": flight_ingest_sql.TRAIN_AND_TEST_FLIGHTS,
    "flight_cleaning_funnel": flight_ingest_sql.LINES_PER_VERDICT,
    "flight_line_quarantine": flight_ingest_sql.MALFORMED_LINES,
    "flights_table_load": flight_ingest_sql.MONTHLY_TOTALS,
    "stream_clean_flights": flight_ingest_sql.TRAIN_AND_TEST_FLIGHTS,
    "connected_components": components_sql.WEAK_LABELS,
    "strong_components": components_sql.STRONG_LABELS,
    "component_sizes": components_sql.STRONG_SIZES,
    "component_flows": components_sql.FLOWS_BETWEEN_COMPONENTS,
    "sampled_graph_components": components_sql.SAMPLED_LABELS,
    "components_incremental": components_sql.OLD_AND_NEW_LABELS,
    "station_communities": components_sql.COMMUNITIES,
    "stream_components": components_sql.WEAK_LABELS_WITH_SIZES,
    "scan_csv_header": trip_ingest_sql.PARSED_TRIP_FILES,
    "trip_edges": trip_ingest_sql.TIMED_EDGES,
    "trip_faults": trip_ingest_sql.QUALITY_ISSUES_PER_MONTH,
    "station_name_variants": trip_ingest_sql.NAME_VARIANTS,
    "graph_build": trip_ingest_sql.VERTEX_MENTIONS,
    "station_subgraph": trip_ingest_sql.MARKET_SUBGRAPH,
    "sample_edges": trip_ingest_sql.SAMPLED_EDGES,
    "trips_monthly_merge": trip_ingest_sql.ROUTE_GROWTH,
    "bfs_paths": paths_sql.PATHS_TO_ORCHARD,
    "bfs_filtered_edges": paths_sql.SUBSCRIBER_PATHS_TO_ORCHARD,
    "bfs_between_sets": paths_sql.PATHS_FROM_HILL_TO_HARBOUR,
    "bfs_requests": paths_sql.REQUEST_ANSWERS,
    "hop_distances": paths_sql.TERMINAL_DISTANCES,
    "motif_find": patterns_sql.DAILY_TRIANGLES,
    "motif_cycles": patterns_sql.CYCLES,
    "motif_shortcuts": patterns_sql.SHORTCUTS,
    "station_clustering": patterns_sql.CLUSTERING,
    "one_way_routes": patterns_sql.ONE_WAY_ROUTES,
    "round_trips": patterns_sql.QUICKEST_ROUND_TRIPS,
    "sampled_round_trips": patterns_sql.QUICKEST_SAMPLED_ROUND_TRIPS,
    "round_trip_matches": patterns_sql.ALL_ROUND_TRIPS,
    "shortest_round_trip_per_bike": patterns_sql.QUICKEST_ROUND_TRIP_PER_BIKE,
    "approx_round_trip_count": patterns_sql.ROUND_TRIP_ESTIMATE,
    "out_and_back_trips": patterns_sql.FIRST_RETURNS,
    "bike_relocations": patterns_sql.RELOCATIONS,
    "stream_round_trips": patterns_sql.CLOSING_TRIPS,
    "pagerank": ranks_sql.STATION_RANKS,
    "personalized_pagerank": ranks_sql.RANKS_FROM_MARKET,
    "monthly_pagerank": ranks_sql.MONTHLY_RANKS,
    "station_graph_report": ranks_sql.GRAPH_REPORT,
    "station_profile": ranks_sql.STATION_PROFILES,
    "graph_counts": traffic_sql.GRAPH_SIZE,
    "route_counts": traffic_sql.ROUTE_COUNTS,
    "station_top_routes": traffic_sql.MARKET_ROUTES,
    "top_routes_per_station": traffic_sql.BUSIEST_ROUTES_PER_STATION,
    "station_degrees": traffic_sql.DEGREES_BY_DIRECTION,
    "degree_ratio": traffic_sql.DEGREE_RATIOS,
    "degree_ratio_by_hour": traffic_sql.HOURLY_FLOW,
    "approx_busy_routes": traffic_sql.HEAVY_ROUTES,
    "stream_route_counts": traffic_sql.DISTINCT_TRIPS_PER_ROUTE,
    "stream_station_flow": traffic_sql.DAILY_FLOW,
    "delay_history_features": history_sql.ROLLING_LATE_RATES,
    "delay_propagation": history_sql.DELAY_CHAINS,
    "csv_graph_import": trip_ingest_sql.EDGE_FIELDS,
    "clean_trip_graph": trip_ingest_sql.CLEAN_EDGES,
    "station_stock_needs": planning_sql.STOCK_NEEDS,
}

# Session and data directory fixture names for each scenario.
SCENARIOS = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "skewed": ("large_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    queries = get_all_queries()

    def compare(name, spark, data_dir):
        assert_matches_sql(queries[name](spark, data_dir), DEFINITIONS[name], data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for item in selected_tests:
            name, scenario = (
                item.callspec.params["name"],
                item.callspec.params["situation"],
            )
            fixtures = map(request.getfixturevalue, SCENARIOS[scenario])
            futures[name, scenario] = pool.submit(compare, name, *fixtures)
    return futures


@pytest.mark.parametrize("situation", SCENARIOS)
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(comparisons, name, situation):
    comparisons[name, situation].result()
