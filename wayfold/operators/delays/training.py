"""Training data, parsed and materialised once for reuse across fitting passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasThreshold
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.flights.cleaning import FLIGHT_COLUMNS
from wayfold.operators.flights.labels import CLASS_NAMES, LATE_MINUTES, with_labels
from wayfold.scratch import store


class Labeller(Transformer, HasThreshold, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that labels flights, so the delay threshold is saved with the model."""

    def __init__(self, late_minutes: float = LATE_MINUTES):
        super().__init__()
        self._set(threshold=late_minutes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_labels(dataset, self.getThreshold())


@dataclass(frozen=True)
class TrainingSet:
    """Materialised, labelled flights with the total (`rows`) and `late` flight counts."""

    frame: DataFrame
    rows: int
    late: int
    labeller: Labeller

    @classmethod
    def of(cls, flights: DataFrame, late_minutes: float = LATE_MINUTES) -> TrainingSet:
        labeller = Labeller(late_minutes)
        labelled = labeller.transform(flights.select("line_id", *FLIGHT_COLUMNS))
        materialised = store(
            labelled, "training", late=F.count_if(F.col("binary_label") == 1)
        )
        # Declaring the class count saves the tree a scan and keeps classes absent from the data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASS_NAMES)}}
        df = materialised.frame.withMetadata("class_label", label_metadata)
        return cls(df, materialised.rows, materialised.metrics["late"], labeller)

    @property
    def can_fit(self) -> bool:
        """Whether there are at least two rows, as standard deviation and covariance require."""
        return self.rows >= 2

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.late < self.rows

    def fit(self, stages: Sequence[Estimator | Transformer]) -> PipelineModel:
        return Pipeline(stages=list(stages)).fit(self.frame)
