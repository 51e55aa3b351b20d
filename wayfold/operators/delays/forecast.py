"""Forecast late arrivals using only schedule data, which is known before departure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer

from wayfold.operators.delays.categories import CATEGORY_COLUMNS
from wayfold.operators.delays.training import TrainingSet

# Maximum plausible values for a scheduled flight, in minutes or miles.
UPPER_LIMITS = {
    "crs_dep_time": 1440,
    "crs_arr_time": 1440,
    "crs_elapsed_time": 720,
    "distance": 5000,
}
# The total L2 penalty is independent of the row count. At this value, the effect of a category with
# about 200 flights is shrunk by half, which keeps rare airports close to the average.
TOTAL_PENALTY = 40.0


def fit_schedule_forecast(
    training_set: TrainingSet,
    upper_limits: Mapping[str, float] = UPPER_LIMITS,
    n_hash_buckets: int = 2**14,
    total_penalty: float = TOTAL_PENALTY,
    max_iterations: int = 20,
) -> PipelineModel:
    """Fit a ridge logistic regression on numeric schedule features and hashed category indicators.

    Numeric features are clipped between 0 and their entry in `upper_limits`, so that one outlier
    cannot push a weight towards zero. Features are hashed into `n_hash_buckets` weights, so the
    model size is fixed regardless of cardinality. Apply the model with `models.score`.
    """
    if not training_set.has_both_labels:
        raise ValueError("a forecast needs both late and other training flights")
    scaled_exprs = {
        f"{name}_level": f"8D * least(greatest({name}, 0), {limit}) / {limit} - 4"
        for name, limit in upper_limits.items()
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in scaled_exprs.items())
    return training_set.fit(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            FeatureHasher(
                inputCols=[*CATEGORY_COLUMNS, *scaled_exprs],
                outputCol="timetable",
                numFeatures=n_hash_buckets,
            ),
            LogisticRegression(
                featuresCol="timetable",
                labelCol="binary_label",
                predictionCol="binary_prediction",
                probabilityCol="binary_probabilities",
                regParam=total_penalty / training_set.rows,
                standardization=False,
                maxIter=max_iterations,
            ),
        ]
    )
