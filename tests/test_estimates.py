"""Test that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql
from wayfold.plans.flights.features import approx_delay_quantiles
from wayfold.plans.flights.inputs_sql import TYPED_FLIGHTS
from wayfold.plans.trips.components import strong_components_capped
from wayfold.plans.trips.components_sql import STRONG_LABELS
from wayfold.plans.trips.ingest import sample_edges
from wayfold.plans.trips.inputs import TERMINAL
from wayfold.plans.trips.inputs_sql import GRAPH, RECORDS
from wayfold.plans.trips.paths import approx_station_reach
from wayfold.plans.trips.patterns import approx_round_trip_count
from wayfold.plans.trips.patterns_sql import ALL_ROUND_TRIPS
from wayfold.plans.trips.ranks import pagerank_converged
from wayfold.plans.trips.traffic import approx_graph_counts


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def load_graph(data_dir: str) -> tuple[list, list]:
    vertices = [
        name
        for (name,) in fetch_sql_rows(f"WITH {GRAPH} SELECT * FROM vertices", data_dir)
    ]
    return vertices, fetch_sql_rows(
        f"WITH {GRAPH} SELECT src, dst FROM edges", data_dir
    )


def test_approx_graph_counts_are_within_tolerance(spark, data_dir):
    sql = f"WITH {RECORDS} SELECT file_month, src, dst, bike_id FROM records"
    records = fetch_sql_rows(sql, data_dir)
    estimates = approx_graph_counts(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(
        {"all", *(r[0] for r in records)}
    )
    for row in estimates:
        period_records = [
            record for record in records if row.period in ("all", record[0])
        ]
        distinct_values = {
            "stations": {name for record in period_records for name in record[1:3]}
            - {None},
            "routes": {
                record[1:3] for record in period_records if None not in record[1:3]
            },
            "bikes": {record[3] for record in period_records} - {None},
        }
        assert row.trip_rows == len(period_records)
        for name, values in distinct_values.items():
            assert row[name] == pytest.approx(len(values), rel=0.03)


def test_approx_station_reach_is_within_tolerance(spark, data_dir):
    vertices, edges = load_graph(data_dir)
    adjacency = brute_force.build_adjacency(edges)
    rows = approx_station_reach(spark, data_dir).collect()
    estimates = {(row.id, row.hops): row.reach for row in rows}
    assert len(rows) == 5 * len(vertices)
    for vertex in vertices:
        hops = brute_force.bfs_distances(adjacency, vertex).values()
        exact = [sum(h <= max_hops for h in hops) for max_hops in range(1, 6)]
        estimated = [estimates[vertex, max_hops] for max_hops in range(1, 6)]
        assert estimated == sorted(estimated) == pytest.approx(exact, rel=0.1)


def test_approx_delay_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""WITH {TYPED_FLIGHTS}
        SELECT split, unique_carrier, list(arr_delay ORDER BY arr_delay)
        FROM all_flights GROUP BY ALL"""
    delays_by_group = {
        (split, carrier): delays
        for split, carrier, delays in fetch_sql_rows(sql, data_dir)
    }
    estimates = approx_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        delays = delays_by_group[row.split, row.unique_carrier]
        assert row.flights == len(delays)
        for percentile in (50, 75, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(delays)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(delays))
            assert row[f"p{percentile}"] in delays[min_rank - 1 : max_rank]


def test_converged_pagerank_is_within_tolerance(spark, medium_dir):
    vertices, edges = load_graph(medium_dir)
    ranks = dict(pagerank_converged(spark, medium_dir).collect())
    assert ranks == pytest.approx(brute_force.pagerank(edges, 200, vertices), rel=0.001)


def test_three_iterations_resolve_most_strong_components(spark, medium_dir):
    exact_labels = dict(fetch_sql_rows(STRONG_LABELS, medium_dir))
    rows = strong_components_capped(spark, medium_dir).collect()
    assert all(
        row.component == (exact_labels[row.id] if row.resolved else row.id)
        for row in rows
    )
    assert sum(row.resolved for row in rows) > 0.9 * len(exact_labels)


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_sorted_rows(approx_graph_counts(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
    assert approx_station_reach(spark, empty_dir).isEmpty()
    assert approx_delay_quantiles(spark, empty_dir).isEmpty()
    assert pagerank_converged(spark, empty_dir).isEmpty()
    assert strong_components_capped(spark, empty_dir).isEmpty()


def test_sample_rate_is_about_20_percent_per_month_and_for_busiest_station(
    spark, data_dir
):
    sampled_ids = {row.trip_id for row in sample_edges(spark, data_dir).collect()}
    sql = f"""WITH {RECORDS} SELECT list(DISTINCT trip_id) FROM records
        WHERE src IS NOT NULL AND dst IS NOT NULL
        GROUP BY GROUPING SETS ((), (file_month), (src = '{TERMINAL}'))"""
    for (ids,) in fetch_sql_rows(sql, data_dir):
        assert (
            abs(len(sampled_ids.intersection(ids)) - 0.2 * len(ids))
            <= 2 * math.sqrt(len(ids)) + 3
        )


def test_approx_round_trip_count_is_within_error_bound(spark, medium_dir):
    sql = f"SELECT count(*) FROM ({ALL_ROUND_TRIPS}) GROUP BY bike_id"
    counts = [count for (count,) in fetch_sql_rows(sql, medium_dir)]
    estimate = approx_round_trip_count(spark, medium_dir).head().estimated_matches
    assert abs(estimate - sum(counts)) <= 10 * math.hypot(*counts)
