"""Feature engineering steps, labels and summary statistics for the delay models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.delays import features, inspection
from wayfold.operators.delays.categories import CATEGORY_COLUMNS, category_codes
from wayfold.operators.flights import statistics
from wayfold.operators.flights.labels import with_labels
from wayfold.plans.flights.inputs import (
    load_train_and_test_flights,
    load_training_set,
    load_train_flights,
)

_KEYS = ("line_id", "split")


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of each category in the training set, assigned by descending frequency."""
    return category_codes(load_train_flights(spark, data_dir))


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each flight's 14 raw features, using category indices from the training set."""
    model = load_training_set(spark, data_dir).fit(features.encoding_stages())
    encoded = model.transform(load_train_and_test_flights(spark, data_dir))
    return features.vector_to_columns(
        encoded, "raw_features", features.RAW_FEATURES, *_KEYS
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide ten of the raw features by their standard deviations in the training set."""
    flights = load_train_and_test_flights(spark, data_dir)
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return _build_zero_features(flights, features.SCALED_FEATURES)
    scaled = train.fit(
        [*features.encoding_stages(), *features.scaling_stages()]
    ).transform(flights)
    return features.vector_to_columns(
        scaled, "scaled_features", features.SCALED_FEATURES, *_KEYS
    )


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four numeric features, indexing those with low cardinality in the training set."""
    feature_cols = {
        "month": F.col("month").try_cast("int"),
        "day_of_week": F.col("day_of_week").try_cast("int"),
        "dep_delay_sign": F.signum("dep_delay"),
        "distance": F.col("distance"),
    }
    digits_pattern = r"\A[0-9]{1,2}\z"
    flights = load_train_and_test_flights(spark, data_dir)
    flights = flights.where(
        F.col("month").rlike(digits_pattern)
        & F.col("day_of_week").rlike(digits_pattern)
    )
    assembled = features.DenseAssembler(feature_cols, "numbers").transform(
        flights.withColumns(feature_cols)
    )
    train = assembled.where("split = 'train'")
    if train.isEmpty():
        return _build_zero_features(flights, list(feature_cols))
    indexed = (
        features.build_vector_indexer("numbers", "recoded")
        .fit(train)
        .transform(assembled)
    )
    return features.vector_to_columns(indexed, "recoded", list(feature_cols), *_KEYS)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the ten principal components of the training features."""
    return inspection.compute_pca_loadings(load_training_set(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each flight onto the principal components fitted on the training set."""
    flights = load_train_and_test_flights(spark, data_dir)
    train = load_training_set(spark, data_dir)
    if not train.can_fit:
        return _build_zero_features(flights, features.COMPONENTS).limit(0)
    model = train.fit([*features.encoding_stages(), *features.projection_stages()])
    return features.vector_to_columns(
        model.transform(flights), "components", features.COMPONENTS, *_KEYS
    )


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's binary and three-class delay labels."""
    labelled = with_labels(load_train_and_test_flights(spark, data_dir))
    return labelled.select(*_KEYS, "arr_delay", "binary_label", "class_label")


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and test category distributions, flagging categories unseen in training."""
    return statistics.category_drift(
        load_train_and_test_flights(spark, data_dir), CATEGORY_COLUMNS
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to detect redundant features and target leakage."""
    return inspection.compute_correlations(load_training_set(spark, data_dir))


def late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, on-time and late flights per year, carrier and route, across all airports."""
    flights = load_train_and_test_flights(spark, data_dir, destination=None)
    return statistics.late_rates(flights, ["split", "unique_carrier", "origin", "dest"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per year and carrier, across all airports."""
    flights = load_train_and_test_flights(spark, data_dir, destination=None)
    return statistics.estimate_delay_quantiles(flights, ["split", "unique_carrier"])


def _build_zero_features(flights: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return all-zero features, treating each as constant when training data is insufficient."""
    return flights.select(*_KEYS, *(F.lit(0.0).alias(name) for name in names))
