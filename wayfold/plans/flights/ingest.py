"""Queries that read, clean and load the flight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.jobs.flight_delays import prepare_flights, quarantine_lines
from wayfold.jobs.flight_table import load_flights, monthly_totals
from wayfold.operators.flights.cleaning import (
    FLIGHT_COLUMNS,
    TEST_YEAR,
    TRAIN_YEAR,
    with_verdict,
)
from wayfold.plans.flights.inputs import flight_lines, lines_path
from wayfold.scratch import scratch_path
from wayfold.sources.flight_files import drop_header_lines, split_fields
from wayfold.sources.text_files import describe_files, read_archive, write_archive
from wayfold.streaming.flights import clean_flight_stream
from wayfold.streaming.runner import replay_table


def scan_text_bz2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as bzip2 files, read them back and return per-file statistics."""
    archive_dir = scratch_path(spark, "archive")
    write_archive(flight_lines(spark, data_dir), archive_dir)
    return describe_files(read_archive(spark, archive_dir))


def split_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines and split each remaining line into 29 string fields."""
    lines = drop_header_lines(flight_lines(spark, data_dir), TRAIN_YEAR)
    return split_fields(lines).drop("file_name", "line")


def flights_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed training and test flights for one destination, quarantining malformed lines."""
    path = lines_path(data_dir)
    flights = prepare_flights(
        spark, path, path, quarantine=scratch_path(spark, "quarantine")
    )
    return flights.select("line_id", "split", *FLIGHT_COLUMNS)


def flight_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each cleaning rule and the lines retained, per year."""
    lines = with_verdict(flight_lines(spark, data_dir))
    return lines.groupBy("file_year", "verdict").agg(F.count("*").alias("n_lines"))


def flight_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail strict cleaning and return them with the invalid field."""
    quarantined = quarantine_lines(
        spark, lines_path(data_dir), scratch_path(spark, "quarantine")
    )
    return quarantined.select(
        "line_id", "file_name", "reason", "field_name", "field_text"
    )


def flights_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both years into the flight table, reload the test year and return monthly totals."""
    table_dir = scratch_path(spark, "flights")
    for year in (TRAIN_YEAR, TEST_YEAR, TEST_YEAR):
        load_flights(spark, lines_path(data_dir), table_dir, year)
    return monthly_totals(spark, table_dir)


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines as a stream and return the cleaned, typed flight table."""
    lines = replay_table(spark, data_dir, "flight_lines")
    return clean_flight_stream(lines, scratch_path(spark, "stream"))
