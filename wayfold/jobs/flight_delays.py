"""Train the delay models on one year of flight files and score another.

Inputs are plain or bzip2-compressed text files, or a Parquet table of raw lines. Every file in an
input is assigned the year specified for that input. The year is inferred from file names only when
both years share the same input.

The training jobs share these parameters:

    late_minutes      delay threshold above which a flight is labelled late
    strength          regularisation strength for logistic regression
    l1_share          elastic net mixing parameter (L1 ratio) for logistic regression
    max_iterations    iteration limit for logistic regression
    components        number of principal components for the decision tree
    category_values   maximum distinct values for the tree to treat a feature as categorical
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.delays import models
from wayfold.operators.delays.features import COMPONENTS, MAX_CATEGORIES
from wayfold.operators.delays.training import TrainingSet
from wayfold.operators.flights.cleaning import (
    DESTINATION,
    TEST_YEAR,
    TRAIN_YEAR,
    get_malformed_lines,
    clean_flights,
    filter_valid_or_malformed_lines,
    with_split,
)
from wayfold.operators.flights.labels import LATE_MINUTES
from wayfold.scratch import store
from wayfold.sources.flight_files import read_flight_lines, read_yearly_lines
from wayfold.sources.tables import column_names, create_literal_table, write_table
from wayfold.sources.text_files import is_parquet_path

PREDICTIONS_SCHEMA = (
    "line_id bigint, arr_delay double, binary_label int, binary_prediction int, "
    "class_label int, class_prediction int"
)
SCORES_SCHEMA = "line_id bigint, dest string, probability double, binary_prediction int, class_prediction int"


def prepare_flights(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    destination: str | None = DESTINATION,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse and clean both years into typed flights with a `split` column of "train" or "test".

    Lines with too few fields or invalid numbers are written to a new `quarantine` directory, if
    given. In `strict` mode they fail the job instead.
    """
    if train_year == test_year:
        raise ValueError("the test year must differ from the training year")
    paths_by_year = {train_year: train_input, test_year: test_input}
    lines = with_split(read_yearly_lines(spark, paths_by_year), train_year, test_year)
    if not all(is_parquet_path(spark, path) for path in paths_by_year.values()):
        # bzip2 decompression dominates the runtime, so materialise all needed lines in one pass.
        lines = store(
            filter_valid_or_malformed_lines(lines, destination), "lines"
        ).frame
    if quarantine and not strict:
        write_table(get_malformed_lines(lines, destination), quarantine)
    return clean_flights(lines, destination, strict)


def predict_delays(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    destination: str | None = DESTINATION,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
    quarantine: str | None = None,
    strict: bool = False,
    late_minutes: float = LATE_MINUTES,
    strength: float = models.REG_PARAM,
    l1_share: float = models.ELASTIC_NET_PARAM,
    max_iterations: int = models.MAX_ITERATIONS,
    components: int = len(COMPONENTS),
    category_values: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit both models on the training year and return labels and predictions for the test year.

    The result is empty if the training year has fewer than two flights.
    """
    flights = prepare_flights(
        spark,
        train_input,
        test_input,
        destination,
        train_year,
        test_year,
        quarantine,
        strict,
    )
    training_set = TrainingSet.of(
        flights.where(flights.file_year == train_year), late_minutes
    )
    if not training_set.can_fit:
        return create_literal_table(spark, PREDICTIONS_SCHEMA)
    model = models.fit_classifiers(
        training_set,
        models.build_logistic_stages(
            strength=strength, l1_share=l1_share, max_iterations=max_iterations
        ),
        models.build_tree_stages(components, category_values),
    )
    test_df = flights.where(flights.file_year == test_year)
    return models.score(model, test_df).select(*column_names(PREDICTIONS_SCHEMA))


def quarantine_lines(
    spark: SparkSession,
    lines_input: str,
    quarantine: str,
    destination: str | None = DESTINATION,
) -> DataFrame:
    """Write raw lines that fail strict validation to a new directory, with rejection reasons."""
    return write_table(
        get_malformed_lines(read_flight_lines(spark, lines_input), destination),
        quarantine,
    )


def train_models(
    spark: SparkSession,
    train_input: str,
    model_folder: str,
    destination: str | None = DESTINATION,
    year: int = TRAIN_YEAR,
    late_minutes: float = LATE_MINUTES,
    strength: float = models.REG_PARAM,
    l1_share: float = models.ELASTIC_NET_PARAM,
    max_iterations: int = models.MAX_ITERATIONS,
    components: int = len(COMPONENTS),
    category_values: int = MAX_CATEGORIES,
) -> None:
    """Fit both models and save them to a new directory with their threshold and feature stages."""
    flights = clean_flights(read_flight_lines(spark, train_input, year), destination)
    training_set = TrainingSet.of(flights, late_minutes)
    model = models.fit_classifiers(
        training_set,
        models.build_logistic_stages(
            strength=strength, l1_share=l1_share, max_iterations=max_iterations
        ),
        models.build_tree_stages(components, category_values),
    )
    model.save(model_folder)


def score_flights(
    spark: SparkSession,
    lines_input: str,
    model_folder: str,
    table: str,
    destination: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Score a year's flights (all airports by default) with saved models and write a new table."""
    flights = clean_flights(read_flight_lines(spark, lines_input, year), destination)
    scored_df = models.score(PipelineModel.load(model_folder), flights)
    return write_table(scored_df.select(*column_names(SCORES_SCHEMA)), table)
