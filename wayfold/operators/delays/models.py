"""Delay classifiers: a binary logistic regression and a three-class decision tree."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.delays.features import (
    COMPONENTS,
    MAX_CATEGORIES,
    SCALED_FEATURES,
    Stages,
    encoding_stages,
    projection_stages,
    scaling_stages,
)
from wayfold.operators.delays.training import TrainingSet
from wayfold.operators.flights.cleaning import FLIGHT_COLUMNS
from wayfold.operators.flights.labels import with_labels
from wayfold.parallel import run_concurrently

# Elastic-net regularisation parameters and iteration limit for the logistic regression.
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
MAX_ITERATIONS = 10


class InsufficientTrainingDataError(ValueError):
    """Raised when there are not enough training flights to fit a model."""


class DeterministicDecisionTree(DecisionTreeClassifier):
    """A decision tree classifier that is independent of input order and partitioning.

    Bin boundaries come from a position-based sample, so rows are first sorted by content hash.
    Line ids from text files are unsuitable because they vary with the input split size. Duplicate
    flights are shuffled in bundles of bounded size to prevent partition skew.
    """

    def _fit(self, dataset: DataFrame) -> DecisionTreeClassificationModel:
        spark = dataset.sparkSession
        columns = (self.getFeaturesCol(), self.getLabelCol())
        bundle_size = settings.hot_key_rows(spark)
        return super()._fit(
            dataset.groupBy(F.xxhash64(*FLIGHT_COLUMNS).alias("content"), *columns)
            .count()
            .withColumn("bundle", F.expr(f"explode(sequence(1, count, {bundle_size}))"))
            .repartition(settings.get_shuffle_partitions(spark), "content", "bundle")
            .sortWithinPartitions("content", "bundle")
            .withColumn(
                "copy",
                F.expr(
                    f"explode(sequence(1, least(count - bundle + 1, {bundle_size})))"
                ),
            )
        )


def build_logistic_stages(
    features: Sequence[str] = SCALED_FEATURES,
    strength: float = REG_PARAM,
    l1_share: float = ELASTIC_NET_PARAM,
    max_iterations: int = MAX_ITERATIONS,
) -> Stages:
    """Build scaling and regularised logistic regression stages that output `binary_prediction`."""
    classifier = LogisticRegression(
        featuresCol="scaled_features",
        labelCol="binary_label",
        predictionCol="binary_prediction",
        probabilityCol="binary_probabilities",
        rawPredictionCol="binary_margins",
        regParam=strength,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
    )
    return [*scaling_stages(features), classifier]


def build_tree_stages(
    num_components: int = len(COMPONENTS),
    max_categories: int = MAX_CATEGORIES,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> Stages:
    """Build PCA and decision tree (Gini impurity) stages that output `class_prediction`."""
    classifier = DeterministicDecisionTree(
        featuresCol="components",
        labelCol="class_label",
        predictionCol="class_prediction",
        probabilityCol="",
        rawPredictionCol="",
        maxDepth=max_depth,
        maxBins=max_bins,
        # Avoid treating floating-point error as information gain.
        minInfoGain=1e-12,
        seed=seed,
    )
    return [*projection_stages(num_components, max_categories), classifier]


def fit_classifiers(
    train: TrainingSet, *classifiers: Stages, encoding: Stages | None = None
) -> PipelineModel:
    """Fit the given classifiers (both by default) as one model with shared `encoding` stages."""
    if not train.can_fit:
        raise InsufficientTrainingDataError(
            f"a model needs at least two training flights, not {train.rows}"
        )
    encoder = train.fit(encoding or encoding_stages())
    encoded = encoder.transform(train.frame)
    fit_tasks = [
        partial(Pipeline(stages=stages).fit, encoded)
        for stages in classifiers or (build_logistic_stages(), build_tree_stages())
    ]
    fitted_stages = [
        stage
        for model in run_concurrently(encoded.sparkSession, *fit_tasks)
        for stage in model.stages
    ]
    return PipelineModel([*encoder.stages, train.labeller, *fitted_stages])


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add labels, features and model predictions to a batch or streaming DataFrame of flights.

    If the model includes the logistic classifier, also add the `probability` of being late.
    """
    scored = model.transform(with_labels(flights))
    columns = {
        name: scored[name].cast("int")
        for name in scored.columns
        if name.endswith("_prediction")
    }
    if "binary_probabilities" in scored.columns:
        columns["probability"] = vector_to_array("binary_probabilities")[1]
    return scored.withColumns(columns)
