"""Input loaders for the flight queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.delays.training import TrainingSet
from wayfold.operators.flights.cleaning import (
    DESTINATION,
    TEST_YEAR,
    TRAIN_YEAR,
    clean_flights,
    with_split,
)
from wayfold.sources.tables import read_table, table_path


def lines_path(data_dir: str) -> str:
    return table_path(data_dir, "flight_lines")


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def load_train_and_test_flights(
    spark: SparkSession, data_dir: str, destination: str | None = DESTINATION
) -> DataFrame:
    """Load the typed flights for both years, with a train/test `split` column."""
    return clean_flights(with_split(flight_lines(spark, data_dir)), destination)


def load_train_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train_and_test_flights(spark, data_dir).where(
        f"file_year = {TRAIN_YEAR}"
    )


def load_test_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train_and_test_flights(spark, data_dir).where(
        f"file_year = {TEST_YEAR}"
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(load_train_flights(spark, data_dir))
