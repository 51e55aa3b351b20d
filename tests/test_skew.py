"""Test that skew handling distributes hot keys across partitions without changing results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.made_up import make_arrow_table, format_timestamp, make_trip
from wayfold import settings
from wayfold.operators.graph.messaging import sending_along
from wayfold.operators.journeys.sequences import first_returns, relocations
from wayfold.operators.ranking import with_group_row_number
from wayfold.operators.running import with_running_aggregates
from wayfold.operators.skew import (
    join_many_to_many,
    compute_salt_counts,
    lookup,
    split_large_groups,
)
from wayfold.scratch import store
from wayfold.sources.tables import create_literal_table


def make_skewed_df(spark, num_rows: int, value_col: str):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", f"id AS {value_col}"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session that forces shuffle joins with 32 partitions."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "-1")
    session.conf.set(settings.HOT_KEY_ROWS, "20")
    session.conf.set(settings.SMALL_GROUP_ROWS, "20")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    df = make_skewed_df(any_spark, 60, "x").union(any_spark.sql("SELECT NULL, 1"))
    lookup_df = any_spark.range(30).selectExpr("id AS src", "-id AS y")
    expected = collect_sorted_rows(df.join(lookup_df, "src", how))
    assert (
        collect_sorted_rows(lookup(df, store(lookup_df, "table"), ["src"], how))
        == expected
    )


def test_many_to_many_join_matches_plain_join(any_spark):
    left = make_skewed_df(any_spark, 60, "x")
    right = make_skewed_df(any_spark, 45, "y")
    assert collect_sorted_rows(
        join_many_to_many(left, store(right, "table"), ["src"])
    ) == collect_sorted_rows(left.join(right, "src"))


def test_salting_is_skipped_without_hot_keys(spark):
    assert compute_salt_counts(make_skewed_df(spark, 60, "x"), ["src"]) is None


def test_lookup_distributes_hot_key_across_partitions(shuffling):
    df = make_skewed_df(shuffling, 6000, "x")
    lookup_df = shuffling.range(6000).toDF("src")
    assert max_partition_fraction(df.join(lookup_df, "src")) > 0.33
    assert max_partition_fraction(lookup(df, store(lookup_df, "table"), ["src"])) < 0.08


def test_lookup_distributes_duplicate_rows_across_partitions(shuffling):
    df = shuffling.range(0, 6000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS src"
    )
    lookup_table = store(shuffling.range(6000).toDF("src"), "table")
    assert max_partition_fraction(lookup(df, lookup_table, ["src"])) < 0.1


def test_lookup_salts_all_hot_keys_regardless_of_key_count(shuffling):
    df = shuffling.range(1500 * 200).selectExpr("id % 1500 AS src", "id")
    joined = lookup(df, store(shuffling.range(1500).toDF("src"), "table"), ["src"])
    key_partition_counts = joined.groupBy("src", F.spark_partition_id()).count()
    total_rows, max_rows = key_partition_counts.agg(
        F.sum("count"), F.max("count")
    ).head()
    assert total_rows == 1500 * 200 and max_rows < 0.6 * 200


def test_many_to_many_join_balances_output_when_both_sides_are_skewed(shuffling):
    right = store(make_skewed_df(shuffling, 900, "y"), "table")
    joined = join_many_to_many(make_skewed_df(shuffling, 900, "x"), right, ["src"])
    assert max_partition_fraction(joined) < 0.1


def test_hub_vertex_messages_are_distributed_across_partitions(shuffling):
    with sending_along(store(make_skewed_df(shuffling, 6000, "dst"), "links")) as send:
        assert max_partition_fraction(send(shuffling.range(6000).toDF("src"))) < 0.08


def test_row_numbering_distributes_hot_group_with_duplicate_rows(shuffling):
    df = make_skewed_df(shuffling, 3000, "x").selectExpr("src", "x % 2 AS x")
    numbered = with_group_row_number(df, ["src"], ["x"], "number")
    assert max_partition_fraction(numbered) < 0.15
    hot_key_rows = sorted(
        (row.number, row.x) for row in numbered.where("src = 0").collect()
    )
    assert hot_key_rows == [
        (row_number, row_number // 500) for row_number in range(1000)
    ]


def test_split_large_groups_keeps_groups_intact(any_spark):
    df = make_skewed_df(any_spark, 30, "x")
    small_groups, large_groups = split_large_groups(df, ["src"], 9)
    assert collect_sorted_rows(small_groups) == collect_sorted_rows(
        df.where("src != 0")
    )
    assert collect_sorted_rows(large_groups) == collect_sorted_rows(df.where("src = 0"))
    assert split_large_groups(df, ["src"], 10)[1] is None


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("then_by", [None, "id"])
def test_running_aggregates_match_brute_force(large_spark, sliced, then_by):
    rng = random.Random(0)
    # Include many tied timestamps and some before the Unix epoch.
    rows = [
        (
            i,
            rng.choice("ab"),
            900 * rng.randint(-3, 3) + rng.randint(-1, 1),
            value,
            value,
        )
        for i, value in enumerate(rng.choices([None, *range(9)], k=120))
    ]
    rows += [(200 + i, "not hot", 1000 * i, i, i) for i in range(3)]

    def sort_key(row):
        return (row[2], row[0] if then_by else 0)

    expected = []
    for row in rows:
        group_rows = [
            other for other in rows if other[1] == row[1] and other[3] is not None
        ]
        preceding = [
            other[3] for other in group_rows if sort_key(other) < sort_key(row)
        ]
        following = [
            other[3] for other in group_rows if sort_key(other) > sort_key(row)
        ]
        expected.append(
            (
                *row[:3],
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )

    schema = "id int, key string, at bigint, total bigint, least int"
    df = create_literal_table(large_spark, schema, rows)
    aggregates = {"earlier": {"total": F.sum}, "later": {"least": F.min}}
    result = with_running_aggregates(
        df, ["key"], then_by=then_by, sliced=sliced, **aggregates
    )
    assert collect_sorted_rows(result) == sorted(expected, key=repr)


def test_running_aggregates_distribute_group_with_identical_timestamps(shuffling):
    df = shuffling.range(6000).selectExpr(
        "'bike' AS key", "0L AS at", "id", "id AS previous"
    )
    result = with_running_aggregates(
        df, ["key"], earlier={"previous": F.max}, then_by="id", sliced=True
    )
    assert max_partition_fraction(result.where("previous = id - 1")) < 0.2
    assert result.where("previous = id - 1").count() == 5999


@pytest.mark.parametrize("bikes", [200, 1000])
@pytest.mark.parametrize("follow", [first_returns, relocations])
def test_partition_size_stays_bounded_as_bike_count_grows(spark, follow, bikes):
    session = spark.newSession()
    session.conf.set("spark.wayfold.taskRows", "150")
    # Every bike has one return and one relocation.
    routes = ["AB", "BA", "CD"] * bikes
    trips = [
        make_trip(n, *route, str(n // 3), format_timestamp(n))
        for n, route in enumerate(routes)
    ]
    result = follow(session.createDataFrame(make_arrow_table("trips", trips)))
    sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == bikes and max(sizes) < 100
