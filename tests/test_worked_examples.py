"""Small test cases with expected results computed by hand, independently of the reference SQL."""

from __future__ import annotations

import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import (
    format_timestamp,
    make_flight_line,
    make_flight_rows,
    make_trip,
    write_tables,
)
from wayfold.plans.catalog import get_all_queries
from wayfold.plans.trips.inputs import MARKET


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[name](spark, write_tables(tmp_path, **tables))
        )

    return run_query


def make_trips(routes: str, **overrides) -> list[dict]:
    return [
        make_trip(trip_id, *route, **overrides)
        for trip_id, route in enumerate(routes.split())
    ]


def test_out_and_back_trips(query):
    legs = [
        ("AB", 0),
        ("BA", 0),
        ("AB", 10),
        ("BC", 20),
        ("BA", 60),
        ("BA", 60),
        ("AA", 70),
    ]
    trips = [
        make_trip(n, *route, start=format_timestamp(seconds))
        for n, (route, seconds) in enumerate(legs)
    ]
    assert query(
        "out_and_back_trips",
        trips=[*trips, make_trip(9, "B", "A", "2", format_timestamp(5))],
    ) == [
        (0, 4, "1", "A", "B", 60),
        (1, 2, "1", "B", "A", 10),
        (2, 4, "1", "A", "B", 50),
    ]


def test_bike_relocations(query):
    first_bike_routes = [("A", "B"), ("C", "B"), ("C", "D"), ("D", None), ("E", "F")]
    trips = [
        make_trip(n, *route, "1", format_timestamp(n))
        for n, route in enumerate(first_bike_routes)
    ]
    trips += [
        make_trip(n, *route, "2", format_timestamp(0))
        for n, route in ((8, "CA"), (7, "AB"), (9, "AB"))
    ]
    assert query("bike_relocations", trips=trips) == [("B", "C", 3, 2)]


def test_motif_shortcuts(query):
    trips = make_trips("AD AB AB AB BD AC AC CD CD DD")
    assert query("motif_shortcuts", trips=trips) == [("A", "D", 1, 2, "C")]


def test_station_clustering(query):
    assert query("station_clustering", trips=make_trips("AB BA BC AC CD DD")) == [
        ("A", 2, 1, 1.0),
        ("B", 2, 1, 1.0),
        ("C", 3, 1, pytest.approx(1 / 3)),
        ("D", 1, 0, None),
    ]


def test_component_flows(query):
    trips = make_trips("AB BA CD DC AC AC BD DE")
    assert query("component_flows", trips=trips) == [("A", "C", 3, 2), ("C", "E", 1, 1)]


def test_monthly_pagerank(query):
    trips = make_trips("AB BA", file_month="2018-01") + make_trips(
        "AC", file_month="2018-03"
    )
    # In March, the unnormalised ranks are A = 0.15 and C = 0.15 + 0.85 * 0.15, a 1:1.85 ratio.
    assert query("monthly_pagerank", trips=trips) == [
        ("2018-01", "A", pytest.approx(1), None),
        ("2018-01", "B", pytest.approx(1), None),
        ("2018-03", "A", pytest.approx(2 / 2.85), pytest.approx(1)),
        ("2018-03", "C", pytest.approx(2 * 1.85 / 2.85), None),
    ]


def test_personalized_pagerank(query):
    trips = [make_trip(n, MARKET, dst) for n, dst in enumerate("AAAB")] + [
        make_trip(9, "C", MARKET)
    ]
    expected_ranks = {
        MARKET: 1 / 1.85,
        "A": 0.85 * 0.75 / 1.85,
        "B": 0.85 * 0.25 / 1.85,
        "C": 0,
    }
    assert dict(query("personalized_pagerank", trips=trips)) == pytest.approx(
        expected_ranks
    )


def test_trip_faults_detects_duplicates_across_months(query):
    valid_trip = make_trip(
        1, "A", "B", start=format_timestamp(0), end=format_timestamp(60)
    )
    march = [
        valid_trip,
        valid_trip,
        make_trip(2, "A", None, None, format_timestamp(60), format_timestamp(0)),
        make_trip(3, "A", "B"),
    ]
    april = [
        valid_trip | {"file_month": "2018-04", "trip_id": trip_id}
        for trip_id in (1, 4, 4)
    ]
    assert query("trip_faults", trips=march + april) == [
        ("2018-03", 4, 1, 0, 1, 1, 1, 1, 0),
        ("2018-04", 3, 2, 1, 0, 0, 0, 0, 3),
    ]


def test_station_name_variants(query):
    trips = [
        make_trip(1, "Mill", "Mill "),
        make_trip(2, "Mill", "Quay b"),
        make_trip(3, "Quay a", "Zoo"),
    ]
    assert query("station_name_variants", trips=trips) == [
        ("Mil", "Mill ", 1, "Mill"),
        ("Qua", "Quay b", 1, "Quay a"),
    ]


def test_aircraft_round_trips(query):
    legs = [
        ("A", "B", 950),
        ("A", "B", 950),
        ("B", "C", 1100),
        ("C", "A", 1310),
        ("C", "A", 1100),
    ]
    lines = [
        make_flight_line(origin=origin, dest=dest, crs_dep_time=dep_time)
        for origin, dest, dep_time in legs
    ]
    lines.append(
        make_flight_line(origin="C", dest="A", crs_dep_time=1400, day_of_month=3)
    )
    rows = make_flight_rows({2007: lines})
    line_ids = (rows[index]["line_id"] for index in (1, 3, 4))
    assert query("aircraft_round_trips", flight_lines=rows) == [
        (*line_ids, "N1", *"ABC", 200)
    ]


def test_category_drift(query):
    origins = {2007: "AAAB", 2008: "AC"}
    lines = {
        year: [make_flight_line(origin=code) for code in codes]
        for year, codes in origins.items()
    }
    drift = query("category_drift", flight_lines=make_flight_rows(lines))
    assert [row[1:] for row in drift if row[0] == "origin"] == [
        ("A", 3, 1, "both", 0.75, 0.5),
        ("B", 1, 0, "gone", 0.25, 0.0),
        ("C", 0, 1, "unseen", 0.0, 0.5),
    ]


def test_feature_correlations(query):
    values = [(1, 1, 30), (2, 3, 20), (3, 2, 10)]
    lines = [
        make_flight_line(arr_delay=arr, dep_delay=dep, distance=dist)
        for arr, dep, dist in values
    ]
    rows = make_flight_rows({2007: lines, 2008: [make_flight_line()]})
    pairs = query("feature_correlations", flight_lines=rows)
    correlations = {col_b: corr for col_a, col_b, corr in pairs if col_a == "arr_delay"}
    assert (correlations["dep_delay"], correlations["distance"]) == pytest.approx(
        (0.5, -1)
    )
    assert correlations["dep_time"] is None
