"""Summary tables for inspecting and auditing the features and fitted delay models."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.delays.categories import CategoryIndexer
from wayfold.operators.delays.evaluation import log_loss
from wayfold.operators.delays.features import (
    COMPONENTS,
    RAW_FEATURES,
    SCALED_FEATURES,
    DenseAssembler,
    encoding_stages,
    projection_stages,
)
from wayfold.operators.delays.models import (
    fit_classifiers,
    build_logistic_stages,
    build_tree_stages,
)
from wayfold.operators.delays.training import TrainingSet
from wayfold.scratch import scratch_path
from wayfold.sources.tables import create_literal_table


def compute_pca_loadings(train: TrainingSet) -> DataFrame:
    """Return the feature loadings and explained variance ratio of each principal component."""
    schema = "component int, feature string, loading double, explained_share double"
    rows = []
    if train.can_fit:
        pca, sign_correction = (
            train.fit([*encoding_stages(), *projection_stages()]).stages[-1].stages
        )
        loadings = pca.pc.toArray() * sign_correction.getScalingVec().toArray()
        variance_ratios = pca.explainedVariance.toArray()
        rows = [
            (
                column + 1,
                RAW_FEATURES[row],
                float(loading),
                _nan_to_none(variance_ratios[column]),
            )
            for (row, column), loading in np.ndenumerate(loadings)
        ]
    return create_literal_table(train.frame.sparkSession, schema, rows)


def compute_correlations(train: TrainingSet) -> DataFrame:
    """Return pairwise Pearson correlations of the features and the arrival delay.

    The correlation is null if either column is constant.
    """
    columns = sorted((*RAW_FEATURES, "arr_delay"))
    matrix = np.full((len(columns), len(columns)), np.nan)
    if train.can_fit:
        model = train.fit([CategoryIndexer(), DenseAssembler(columns, "variables")])
        matrix = (
            Correlation.corr(model.transform(train.frame), "variables")
            .head()[0]
            .toArray()
        )
    rows = [
        (columns[i], columns[j], _nan_to_none(matrix[i, j].clip(-1, 1)))
        for i, j in combinations(range(len(columns)), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_literal_table(train.frame.sparkSession, schema, rows)


def compute_logistic_weights(train: TrainingSet) -> DataFrame:
    """Return the logistic regression weights on the scaled features and the objective value."""
    spark = train.frame.sparkSession
    schema = "term string, weight double, objective double"
    if not train.has_both_labels:
        return create_literal_table(spark, schema)
    model = fit_classifiers(train, build_logistic_stages())
    classifier = model.stages[-1]
    weights = classifier.coefficients.toArray()
    l1_share = classifier.getElasticNetParam()
    penalty = l1_share * np.abs(weights).sum() + (1 - l1_share) / 2 * (
        weights @ weights
    )

    margins = model.transform(train.frame).select(
        "binary_label", vector_to_array("binary_margins")[1].alias("margin")
    )
    loss = margins.agg(F.avg(log_loss(F.col("margin"), F.col("binary_label")))).head()[
        0
    ]
    objective = float(loss + classifier.getRegParam() * penalty)
    terms = [
        *zip(SCALED_FEATURES, weights.tolist()),
        ("intercept", classifier.intercept),
    ]
    return create_literal_table(
        spark, schema, [(term, weight, objective) for term, weight in terms]
    )


def extract_tree_nodes(train: TrainingSet) -> DataFrame:
    """Return the decision tree's nodes with their training flight counts per class.

    The root is node 1. Node n sends a flight to 2n if its `feature` is at most `threshold`, and
    otherwise to 2n + 1.
    """
    spark = train.frame.sparkSession
    schema = (
        "node_id int, feature string, threshold double, "
        "n_early bigint, n_on_time bigint, n_late bigint, prediction int"
    )
    if not train.can_fit:
        return create_literal_table(spark, schema)

    # PySpark does not expose tree nodes, so save the model and read them from its Parquet data.
    model_path = scratch_path(spark, "tree")
    tree = fit_classifiers(train, build_tree_stages()).stages[-1]
    tree.save(model_path)
    nodes_by_id = {
        node.id: node
        for node in spark.read.parquet(f"{model_path}/data").take(tree.numNodes)
    }

    rows, stack = [], [(1, nodes_by_id[0])]
    while stack:
        node_id, node = stack.pop()
        split = None, None
        if node.leftChild >= 0:
            split = (
                COMPONENTS[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold[0],
            )
            stack.append((2 * node_id, nodes_by_id[node.leftChild]))
            stack.append((2 * node_id + 1, nodes_by_id[node.rightChild]))
        rows.append(
            (node_id, *split, *map(round, node.impurityStats), int(node.prediction))
        )
    return create_literal_table(spark, schema, sorted(rows))


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)
