"""Test the column expression helpers. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wayfold.functions.csv_fields import csv_fields, is_well_quoted
from wayfold.functions.numbers import is_decimal, is_integer, to_double
from wayfold.functions.sampling import in_sample
from wayfold.functions.times import (
    minute_of_day,
    parse_seconds,
    parse_time,
    seconds_to_timestamp,
)
from wayfold.sources.tables import create_literal_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_literal_table(
            spark, f"value {data_type}", [(value,) for value in values]
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_minute_of_day_has_no_range_check_and_truncates_towards_zero(apply):
    hhmm_times = [5, 100, 1232, 2359, 2400, 2530, 1275, -130, 999_999_999]
    expected_minutes = [5, 60, 752, 1439, 1440, 1530, 795, -90, 600_000_039]
    assert apply(minute_of_day, hhmm_times, "int") == expected_minutes


def test_parse_time_truncates_fractional_seconds_and_ignores_suffix(apply):
    values = [
        "2018-01-31 22:52:35.9990",
        "2018-01-31 22:52:35",
        "2018-01-31 22:52:35+05:00",
    ]
    assert apply(parse_time, values) == [datetime(2018, 1, 31, 22, 52, 35)] * 3


def test_parse_time_returns_null_for_unsupported_formats_and_invalid_timestamps(apply):
    values = [
        *[None, "", "2018-01-31", "2018-01-31T22:52:35", " 2018-01-31 22:52:35"],
        *["2018-1-31 22:52:35.1", "2018-02-30 10:00:00", "0000-01-01 00:00:00"],
        *["2018-01-31 24:00:00", "2018-01-31 23:59:60"],
    ]
    assert apply(parse_time, values) == [None] * len(values)


def test_parse_seconds_uses_wall_clock_time_across_dst_gap(apply):
    values = ["2018-03-11 01:30:00", "2018-03-11 02:30:00", "2018-03-11 03:30:00"]
    first, second, third = apply(parse_seconds, values)
    assert second - first == third - second == 3600


def test_timestamps_round_trip_through_seconds(apply):
    values = ["2018-03-11 02:30:00", "1969-12-31 23:59:59", "0001-01-01 00:00:00"]
    assert (
        apply(
            lambda col: seconds_to_timestamp(parse_seconds(col)).cast("string"), values
        )
        == values
    )


def test_number_patterns_are_stricter_than_casts(apply):
    invalid = ["", "NA", " 5", "5\n", "5.", ".5", "1e2", "NaN", "1234567890", "٣"]
    assert (
        apply(is_integer, ["+5", "-007", "5.5", *invalid]) == [True] * 2 + [False] * 11
    )
    assert (
        apply(is_decimal, ["+5", "-007", "5.5", *invalid]) == [True] * 3 + [False] * 10
    )


def test_to_double_normalises_negative_zero(apply):
    assert list(map(str, apply(to_double, ["-0", "-0.0", "-1.5"]))) == [
        "0.0",
        "0.0",
        "-1.5",
    ]


def test_csv_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    lines = buffer.getvalue().splitlines()
    assert all(apply(is_well_quoted, lines))
    assert apply(csv_fields, lines) == records


def test_detects_malformed_quoting_including_in_very_long_lines(apply):
    assert not any(
        apply(is_well_quoted, ['"a', 'a"b', '"a"b', 'a, "b"', '"a",' * 100_000 + '"'])
    )


@pytest.mark.parametrize("share", [0, 0.005, 0.07, 0.2, 1])
def test_sample_size_matches_requested_fraction(spark, share):
    sample_size = spark.range(40_000).where(in_sample(F.col("id"), share)).count()
    assert (
        abs(sample_size - 40_000 * share) <= 4 * (40_000 * share * (1 - share)) ** 0.5
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(df.where(in_sample(F.col("id"), seed=seed)).collect())

    df = spark.range(500)
    assert (
        collect_sample(df, "a")
        == collect_sample(df.repartition(7), "a")
        != collect_sample(df, "b")
    )


def test_sample_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        in_sample(F.col("id"), 20)
