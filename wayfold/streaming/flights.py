"""Streaming jobs that clean and score raw flight lines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.delays.models import score
from wayfold.operators.flights.cleaning import (
    DESTINATION,
    FLIGHT_COLUMNS,
    TEST_YEAR,
    get_malformed_lines,
    clean_flights,
    with_split,
)
from wayfold.streaming.runner import create_append_writer, run_available_now

PREDICTIONS = "line_id bigint, label int, probability double, prediction int"


def clean_flight_stream(
    lines_df: DataFrame, folder: str, destination: str | None = DESTINATION
) -> DataFrame:
    """Append cleaned rows to the typed `flights` table and malformed lines to `quarantine`."""
    cleaned_df = clean_flights(with_split(lines_df), destination)
    flights_df = cleaned_df.select("line_id", "split", *FLIGHT_COLUMNS)
    run_available_now(
        folder,
        flights=create_append_writer(flights_df, f"{folder}/flights"),
        quarantine=create_append_writer(
            get_malformed_lines(lines_df, destination), f"{folder}/quarantine"
        ),
    )
    return lines_df.sparkSession.read.schema(flights_df.schema).parquet(
        f"{folder}/flights"
    )


def score_flight_stream(
    lines_df: DataFrame,
    folder: str,
    model_path: str,
    destination: str | None = DESTINATION,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Score incoming flights for `year` with a saved model and append to `predictions`."""
    flights_df = clean_flights(lines_df.where(F.col("file_year") == year), destination)
    predictions_df = score(PipelineModel.load(model_path), flights_df).selectExpr(
        "line_id",
        "binary_label AS label",
        "probability",
        "binary_prediction AS prediction",
    )
    run_available_now(
        folder,
        predictions=create_append_writer(predictions_df, f"{folder}/predictions"),
    )
    return lines_df.sparkSession.read.schema(PREDICTIONS).parquet(
        f"{folder}/predictions"
    )
