"""Maintain a typed table of flights for all airports, partitioned by year and month."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.flights.cleaning import (
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    clean_flights,
)
from wayfold.operators.flights.labels import with_labels
from wayfold.sources import filesystem
from wayfold.sources.flight_files import read_lines_for_years, read_flight_lines
from wayfold.sources.tables import create_literal_table

_PERIOD_COLUMNS = ("flight_year", "flight_month")
_SCHEMA = f"line_digest binary, {FLIGHT_SCHEMA}, dest string, flight_year int, flight_month int"
_YEAR_MONTH_PATTERN = r"\A([0-9]{4}),(0?[1-9]|1[0-2]),"


def load_flights(
    spark: SparkSession, lines_input: str, table: str, year: int | None = None
) -> None:
    """Append flights that are not yet in `table`, optionally limited to one file year.

    Flights are deduplicated by the SHA-256 of the raw line. Each flight is partitioned by its own
    year and month fields, so late-arriving lines go to earlier partitions, and only the affected
    partitions are read. Appending only missing flights makes the load idempotent: rerunning a
    partial or completed load causes no data loss or duplicates.
    """
    if year is None:
        lines = read_flight_lines(spark, lines_input)
    else:
        lines = read_lines_for_years(spark, lines_input, [year])
    lines = lines.where(F.col("line").rlike(_YEAR_MONTH_PATTERN)).withColumns(
        {
            name: F.regexp_extract("line", _YEAR_MONTH_PATTERN, group).try_cast("int")
            for group, name in enumerate(_PERIOD_COLUMNS, start=1)
        }
    )
    digest = F.unhex(F.sha2("line", 256)).alias("line_digest")
    cleaned_df = clean_flights(lines, destination=None)
    flights = cleaned_df.select(digest, *FLIGHT_COLUMNS, "dest", *_PERIOD_COLUMNS)

    period = F.col("flight_year") * 100 + F.col("flight_month")
    affected_periods = lines.agg(F.collect_set(period)).head()[0]
    existing_df = (
        read_flights(spark, table).where(period.isin(affected_periods)).hint("merge")
    )
    new_df = flights.dropDuplicates(["line_digest"]).join(
        existing_df, "line_digest", "left_anti"
    )
    writer = new_df.hint("rebalance", *_PERIOD_COLUMNS).write.partitionBy(
        *_PERIOD_COLUMNS
    )
    # Use a random attempt ID so the commit does not also publish files left by a failed load.
    writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
    writer.parquet(table, mode="append")


def read_flights(spark: SparkSession, table: str) -> DataFrame:
    """Read the flights table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, table):
        return create_literal_table(spark, _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(table)


def monthly_totals(spark: SparkSession, table: str) -> DataFrame:
    """Return the flight count, late flight count and total distance in miles for each month."""
    return (
        with_labels(read_flights(spark, table))
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("flights"),
            F.sum("binary_label").alias("late_flights"),
            F.sum("distance").alias("total_distance"),
        )
    )
