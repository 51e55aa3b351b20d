"""Test round-trip edge cases: ties, duplicates, long gaps between legs and skewed bike IDs."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import format_timestamp, random_trips, make_trip, write_tables
from wayfold.jobs.station_graph import find_round_trips
from wayfold.operators.journeys.legs import build_bike_legs
from wayfold.operators.journeys.round_trips import (
    closing_legs,
    find_quickest_round_trip_per_vehicle,
    find_quickest_round_trips,
)
from wayfold.plans.trips import patterns, patterns_sql
from wayfold.sources.tables import read_table, table_path


@pytest.fixture
def two_round_trips(tmp_path) -> str:
    trips = [
        make_trip(
            1, "A", "B", "b1", format_timestamp(0, ".9000"), format_timestamp(600)
        ),
        make_trip(2, "B", "C", "b1", format_timestamp(1200), format_timestamp(1800)),
        make_trip(
            3, "C", "A", "b1", format_timestamp(2400, ".1000"), format_timestamp(3300)
        ),
        make_trip(4, "A", "B", "b2", format_timestamp(3600), format_timestamp(3900)),
        make_trip(5, "B", "A", "b2", format_timestamp(4200), format_timestamp(4500)),
        make_trip(6, "A", "A", "b2", format_timestamp(4800), format_timestamp(5100)),
    ]
    return table_path(write_tables(tmp_path, trips=trips), "trips")


def test_duration_uses_start_times_truncated_to_seconds(spark, two_round_trips):
    assert list(map(tuple, find_round_trips(spark, two_round_trips).collect())) == [
        ("A", "B", "A", format_timestamp(3600), format_timestamp(5100), 1200),
        ("A", "B", "C", format_timestamp(0, ".9000"), format_timestamp(3300), 2400),
    ]


def test_distinct_stations_excludes_repeated_stations(spark, two_round_trips):
    result = find_round_trips(spark, two_round_trips, k=1, distinct_stations=True)
    assert collect_sorted_rows(result.select("c_id", "duration")) == [("C", 2400)]


def test_zero_sample_fraction_returns_no_round_trips(spark, two_round_trips):
    assert find_round_trips(spark, two_round_trips, share=0).isEmpty()


def test_multi_day_round_trips_with_tied_start_times(any_spark, tmp_path):
    day_seconds = 86_400
    trips = [
        *(
            make_trip(n, "A", "B", start=format_timestamp(0, f".{n % 6}"))
            for n in range(12)
        ),
        make_trip(20, "B", "C", start=format_timestamp(day_seconds)),
        *[make_trip(21, "B", "C", start=format_timestamp(2 * day_seconds))] * 2,
        make_trip(30, "C", "A", start=format_timestamp(9 * day_seconds), end=None),
        make_trip(
            31, "C", "A", start=format_timestamp(9 * day_seconds), end="unreadable"
        ),
        make_trip(32, "C", "A", start=format_timestamp(9 * day_seconds + 1), end=""),
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    result = patterns.round_trips(any_spark, data_dir)
    assert_matches_sql(result, patterns_sql.QUICKEST_ROUND_TRIPS, data_dir)


@pytest.mark.parametrize("busy_pace", [50, 104, 200])
def test_hot_key_bike_ranks_correctly_when_faster_tied_or_slower(
    spark, tmp_path, busy_pace
):
    leg_intervals = {"busy": busy_pace, **{str(bike): 95 + bike for bike in range(10)}}
    trips = [
        make_trip(0, *route, bike, format_timestamp(1_000 + interval * leg - len(bike)))
        for bike, interval in leg_intervals.items()
        for leg, route in enumerate(["AB", "BC", "CA"])
    ]
    trips += [trips[0]] * 600 + [
        make_trip(0, "A", "D", "busy", format_timestamp(9 * n)) for n in range(600)
    ]
    data_dir = write_tables(
        tmp_path, trips=[row | {"trip_id": n} for n, row in enumerate(trips)]
    )
    result = patterns.round_trips(spark, data_dir)
    assert_matches_sql(result, patterns_sql.QUICKEST_ROUND_TRIPS, data_dir)


def test_closing_legs_match_sql_with_skewed_routes(spark, tmp_path):
    hot_route_trips = [
        make_trip(n, "B", "C", start=format_timestamp(30 * (n % 590)))
        for n in range(1, 700)
    ]
    data_dir = write_tables(
        tmp_path, trips=[*hot_route_trips, *random_trips(120, "ABCDE", ["1"])]
    )
    result = closing_legs(
        build_bike_legs(read_table(spark, data_dir, "trips"), "trip_id")
    )
    result = result.select("trip_id", "bike_id", "n_matches", "duration")
    assert_matches_sql(result, patterns_sql.CLOSING_TRIPS, data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            patterns.round_trips, patterns_sql.QUICKEST_ROUND_TRIPS, id="quickest"
        ),
        pytest.param(
            patterns.round_trip_matches, patterns_sql.ALL_ROUND_TRIPS, id="all"
        ),
        pytest.param(
            patterns.shortest_round_trip_per_bike,
            patterns_sql.QUICKEST_ROUND_TRIP_PER_BIKE,
            id="per bike",
        ),
    ],
)
def test_round_trips_match_sql_with_skewed_bike_ids(spark, tmp_path, query, sql):
    stations = ["Hub"] * 10 + [f"S{number}" for number in range(30)]
    bikes = ["busy"] * 10 + [str(number) for number in range(20)]
    data_dir = write_tables(tmp_path, trips=random_trips(1800, stations, bikes))
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_repeated_cycles_are_handled_without_enumerating_matches(spark):
    # Each of the 100 bikes has 510 legs and 2.5 million round trips.
    legs = spark.range(100 * 510).selectExpr(
        "id div 510 AS bike_id",
        "id % 3 AS src",
        "(id + 1) % 3 AS dst",
        "id % 510 AS at",
    )
    legs = legs.selectExpr(
        "*", "string(at) AS start_time", "'1970-01-02 00:00:00' AS end_time"
    )
    assert [row.duration for row in find_quickest_round_trips(legs).collect()] == [
        2
    ] * 10
    assert {
        row.duration for row in find_quickest_round_trip_per_vehicle(legs).collect()
    } == {85_893}
    last_legs = closing_legs(legs, wanted="at = 509").select("n_matches", "duration")
    assert collect_sorted_rows(last_legs) == [(170 * 171 // 2, 2)] * 100
