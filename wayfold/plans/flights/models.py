"""Delay model training, scoring and evaluation. Insufficient training data yields no rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfold.jobs import flight_delays
from wayfold.jobs.delay_experiments import Experiment, run_experiments
from wayfold.operators.delays import evaluation, grouped, inspection
from wayfold.operators.delays.features import (
    COMPONENTS,
    SCALED_FEATURES,
    vector_to_columns,
)
from wayfold.operators.delays.forecast import fit_schedule_forecast
from wayfold.operators.delays.models import (
    InsufficientTrainingDataError,
    fit_classifiers,
    build_logistic_stages,
    score,
    build_tree_stages,
)
from wayfold.plans.flights.inputs import (
    load_train_and_test_flights,
    load_test_flights,
    lines_path,
    load_training_set,
    load_train_flights,
)
from wayfold.scratch import scratch_path
from wayfold.sources.tables import create_literal_table
from wayfold.streaming import flights as flight_streams
from wayfold.streaming.runner import replay_table


def flight_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both years, fit both models on the training year and score the test year."""
    path = lines_path(data_dir)
    return flight_delays.predict_delays(
        spark, path, path, quarantine=scratch_path(spark, "quarantine")
    )


def delay_binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each test flight is late, with its probability and scaled features."""
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return _build_empty_predictions(spark, ["probability", *SCALED_FEATURES])
    scored = score(
        fit_classifiers(train, build_logistic_stages()),
        load_test_flights(spark, data_dir),
    )
    scored = scored.withColumnsRenamed(
        {"binary_label": "label", "binary_prediction": "prediction"}
    )
    passthrough_columns = "line_id", "label", "prediction", "probability"
    return vector_to_columns(
        scored, "scaled_features", SCALED_FEATURES, *passthrough_columns
    )


def delay_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test flight as early, on time or late, and include its principal components."""
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return _build_empty_predictions(spark, COMPONENTS)
    scored = score(
        fit_classifiers(train, build_tree_stages()), load_test_flights(spark, data_dir)
    )
    scored = scored.withColumnsRenamed(
        {"class_label": "label", "class_prediction": "prediction"}
    )
    return vector_to_columns(
        scored, "components", COMPONENTS, "line_id", "label", "prediction"
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's weights, showing which features regularization retains."""
    return inspection.compute_logistic_weights(load_training_set(spark, data_dir))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the three-class decision tree."""
    return inspection.extract_tree_nodes(load_training_set(spark, data_dir))


def delay_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for both models on the full test year."""
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        empty_predictions = create_literal_table(
            spark, flight_delays.PREDICTIONS_SCHEMA
        )
        return evaluation.precision_and_recall(empty_predictions).limit(0)
    scored = score(fit_classifiers(train), load_test_flights(spark, data_dir))
    return evaluation.precision_and_recall(scored)


def delay_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the logistic model's true and false positives at each decision threshold."""
    return _evaluate_logistic_model(spark, data_dir, evaluation.threshold_curve)


def delay_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed late rates to show the shrinkage caused by regularization."""
    return _evaluate_logistic_model(spark, data_dir, evaluation.calibration)


def delay_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six regularization settings for the logistic model on the training year."""
    return grouped.cross_validate(load_train_flights(spark, data_dir))


def delay_schedule_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's probability of being late using only schedule features."""
    train = load_training_set(spark, data_dir)
    if not train.has_both_labels:
        return create_literal_table(
            spark, "line_id bigint, label int, probability double"
        )
    scored = score(fit_schedule_forecast(train), load_test_flights(spark, data_dir))
    return scored.selectExpr("line_id", "binary_label AS label", "probability")


def delay_models_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate one logistic model per destination in a single run."""
    return grouped.fit_models_per_group(
        load_train_and_test_flights(spark, data_dir, destination=None), "dest"
    )


def delay_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then load them to score the test year for all airports."""
    path = lines_path(data_dir)
    model_dir = scratch_path(spark, "model")
    try:
        flight_delays.train_models(spark, path, model_dir)
    except InsufficientTrainingDataError:
        return create_literal_table(spark, flight_delays.SCORES_SCHEMA)
    return flight_delays.score_flights(
        spark, path, model_dir, scratch_path(spark, "scores")
    )


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test year as a stream using a saved logistic model."""
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return create_literal_table(spark, flight_streams.PREDICTIONS)
    model_dir = scratch_path(spark, "model")
    fit_classifiers(train, build_logistic_stages()).save(model_dir)
    lines = replay_table(spark, data_dir, "flight_lines")
    return flight_streams.score_flight_stream(
        lines, scratch_path(spark, "stream"), model_dir
    )


def delay_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with defaults, then for delays over an hour with weak regularization."""
    long_delay_experiment = Experiment(
        late_minutes=60.0,
        strength=0.01,
        l1_share=0.5,
        max_iterations=100,
        category_values=31,
        components=5,
    )
    path = lines_path(data_dir)
    output_dir = scratch_path(spark, "experiments")
    return run_experiments(
        spark, path, path, output_dir, [Experiment(), long_delay_experiment]
    )


def _evaluate_logistic_model(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return measure(
            create_literal_table(spark, "binary_label int, probability double")
        ).limit(0)
    return measure(
        score(
            fit_classifiers(train, build_logistic_stages()),
            load_test_flights(spark, data_dir),
        )
    )


def _build_empty_predictions(spark: SparkSession, doubles: Sequence[str]) -> DataFrame:
    columns = ", ".join(f"{name} double" for name in doubles)
    return create_literal_table(
        spark, f"line_id bigint, label int, prediction int, {columns}"
    )
