"""Run the flight delay pipeline with several configurations and save each run for comparison.

Each run directory contains `models`, `settings` and `predictions`. Inputs are read as in
`flight_delays` and cleaned once for all runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.jobs.flight_delays import prepare_flights
from wayfold.operators.delays import models
from wayfold.operators.delays.features import COMPONENTS, MAX_CATEGORIES
from wayfold.operators.delays.training import TrainingSet
from wayfold.operators.flights.cleaning import (
    DESTINATION,
    FLIGHT_COLUMNS,
    TEST_YEAR,
    TRAIN_YEAR,
)
from wayfold.operators.flights.labels import LATE_MINUTES
from wayfold.parallel import run_concurrently
from wayfold.scratch import store, temporary_results
from wayfold.sources.tables import column_names, create_literal_table, write_table

PREDICTIONS_SCHEMA = (
    "run int, line_id bigint, binary_label int, probability double, binary_prediction int, "
    "class_label int, class_prediction int"
)
_SETTINGS_SCHEMA = (
    "late_minutes double, strength double, l1_share double, max_iterations int, "
    "category_values int, components int"
)
_MAX_CONCURRENT_RUNS = 4


class Experiment(NamedTuple):
    """Delay threshold and hyperparameters for one run. See `flight_delays` for details."""

    late_minutes: float = LATE_MINUTES
    strength: float = models.REG_PARAM
    l1_share: float = models.ELASTIC_NET_PARAM
    max_iterations: int = models.MAX_ITERATIONS
    category_values: int = MAX_CATEGORIES
    components: int = len(COMPONENTS)


def run_experiments(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    folder: str,
    experiments: Sequence[Experiment] = (Experiment(),),
    destination: str | None = DESTINATION,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Run each experiment, save it as `run-<n>` in a new directory, and return all predictions.

    Lines with too few fields or invalid numbers go to the `quarantine` subdirectory. All runs are
    skipped if the training year has fewer than two flights.
    """
    predictions = [create_literal_table(spark, PREDICTIONS_SCHEMA)]
    with temporary_results(spark):
        quarantine_path = f"{folder}/quarantine"
        cleaned_df = prepare_flights(
            spark,
            train_input,
            test_input,
            destination,
            train_year,
            test_year,
            quarantine_path,
        )
        flights = store(
            cleaned_df.select("line_id", "split", *FLIGHT_COLUMNS), "flights"
        ).frame
        runs = [
            partial(
                _run_experiment, flights, run_id, experiment, f"{folder}/run-{run_id}"
            )
            for run_id, experiment in enumerate(experiments, start=1)
        ]
        for offset in range(0, len(runs), _MAX_CONCURRENT_RUNS):
            predictions += run_concurrently(
                spark, *runs[offset : offset + _MAX_CONCURRENT_RUNS]
            )
    return reduce(DataFrame.union, predictions)


def _run_experiment(
    flights: DataFrame, number: int, experiment: Experiment, folder: str
) -> DataFrame:
    spark = flights.sparkSession
    training_set = TrainingSet.of(
        flights.where("split = 'train'"), experiment.late_minutes
    )
    if not training_set.can_fit:
        return create_literal_table(spark, PREDICTIONS_SCHEMA)
    logistic_stages = models.build_logistic_stages(
        strength=experiment.strength,
        l1_share=experiment.l1_share,
        max_iterations=experiment.max_iterations,
    )
    tree_stages = models.build_tree_stages(
        experiment.components, experiment.category_values
    )
    models.fit_classifiers(training_set, logistic_stages, tree_stages).save(
        f"{folder}/models"
    )
    write_table(
        create_literal_table(spark, _SETTINGS_SCHEMA, [experiment]),
        f"{folder}/settings",
    )
    scored_df = models.score(
        PipelineModel.load(f"{folder}/models"), flights.where("split = 'test'")
    )
    predictions = scored_df.withColumn("run", F.lit(number)).select(
        *column_names(PREDICTIONS_SCHEMA)
    )
    return write_table(predictions, f"{folder}/predictions")
