"""Test physical plan properties that affect performance at scale but not query results."""

from __future__ import annotations

import re

import pytest

from wayfold.plans.catalog import get_all_queries


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        get_all_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trip_edges", 0),
        ("sample_edges", 0),
        ("delay_labels", 0),
        ("route_counts", 1),
        ("degree_ratio", 1),
        ("station_degrees", 1),
        ("degree_ratio_by_hour", 1),
        ("one_way_routes", 1),
        ("station_top_routes", 1),
        ("late_rates", 1),
    ],
)
def test_plan_has_one_scan_no_joins_and_expected_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert not re.search("Join|Python", plan)


def test_route_counts_prunes_unused_columns(plan_of):
    assert "struct<start_station_name:string,end_station_name:string>" in plan_of(
        "route_counts"
    )


def test_flight_filters_are_pushed_down_and_lines_are_split_once(plan_of):
    plan = plan_of("delay_labels")
    assert re.search(
        r"PushedFilters: .*In\(file_year.*StringContains\(line,,ORD,\)", plan
    )
    assert plan.count("split(line") == 1


def test_top_routes_applies_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_routes_per_station"))


@pytest.mark.parametrize(
    "name",
    [
        "round_trips",
        "round_trip_matches",
        "shortest_round_trip_per_bike",
        "out_and_back_trips",
    ],
)
def test_unskewed_trips_are_shuffled_once_by_bike_id(plan_of, name):
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d", plan_of(name)) == ["bike_id"]
