"""Encode categorical flight columns as zero-based codes, by descending frequency and then by value.

Real files have a few hundred categories, which fit in a model sent to every task. Malformed input
can make the cardinality unbounded, so it is estimated first; above a limit, a lookup table is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param.shared import HasHandleInvalid
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.ranking import with_group_row_number
from wayfold.operators.skew import lookup
from wayfold.scratch import store

CATEGORY_COLUMNS = ("month", "day_of_month", "day_of_week", "unique_carrier", "origin")
CODE_COLUMNS = tuple(f"{name}_cat" for name in CATEGORY_COLUMNS)


def category_codes(
    flights: DataFrame,
    feature_cols: Sequence[str] = CATEGORY_COLUMNS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a `feature, category, train_flights, code` lookup table, optionally per `group_cols`."""
    counts = (
        flights.unpivot(list(group_cols), list(feature_cols), "feature", "category")
        .groupBy(*group_cols, "feature", "category")
        .agg(F.count("*").alias("train_flights"))
    )
    order_by = [F.desc("train_flights"), "category"]
    ranked = with_group_row_number(counts, [*group_cols, "feature"], order_by, "code")
    return ranked.withColumn("code", F.col("code").cast("int"))


class CategoryIndexer(Estimator):
    """Fits the category encoding that produces `CODE_COLUMNS`.

    An unseen category gets the next unused code, or raises an error if `strict` is set.
    """

    def __init__(self, strict: bool = False):
        super().__init__()
        self._on_unseen = "error" if strict else "keep"

    def _fit(self, dataset: DataFrame) -> Model:
        cardinality_expr = " + ".join(
            f"hll_sketch_estimate(hll_sketch_agg({name}))" for name in CATEGORY_COLUMNS
        )
        if dataset.selectExpr(cardinality_expr).head()[
            0
        ] > settings.get_max_model_categories(dataset.sparkSession):
            return CodeTable(category_codes(dataset), self._on_unseen)
        return StringIndexer(
            inputCols=list(CATEGORY_COLUMNS),
            outputCols=list(CODE_COLUMNS),
            handleInvalid=self._on_unseen,
        ).fit(dataset)


class CodeTable(Model, HasHandleInvalid, MLReadable, MLWritable):
    """Produces the same codes as `StringIndexer` by joining against a lookup table."""

    def __init__(self, codes: DataFrame, handle_invalid: str):
        super().__init__()
        self._set(handleInvalid=handle_invalid)
        cardinalities = {
            name: F.count_if(F.col("feature") == name) for name in CATEGORY_COLUMNS
        }
        self.codes = store(codes, "codes", **cardinalities)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = dataset
        for category_col, code_col in zip(CATEGORY_COLUMNS, CODE_COLUMNS):
            feature_codes = self.codes.where(
                F.col("feature") == category_col
            ).select_expr(f"category AS {category_col}", f"double(code) AS {code_col}")
            if self.getHandleInvalid() == "keep":
                fallback = F.lit(self.codes.metrics[category_col])
            else:
                fallback = F.raise_error(
                    F.concat(F.lit("Unseen label: "), category_col)
                )
            encoded = lookup(
                encoded, feature_codes, [category_col], "left", origin=dataset
            )
            encoded = encoded.withColumn(code_col, F.coalesce(code_col, fallback))
        return encoded.select(*dataset.columns, *CODE_COLUMNS)

    def write(self) -> DefaultParamsWriter:
        return _CodeTableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CodeTableReader(cls)


class _CodeTableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.frame.write.parquet(f"{path}/codes")


class _CodeTableReader(DefaultParamsReader):
    def load(self, path: str) -> CodeTable:
        handle_invalid = self.loadMetadata(path, self.sparkSession)["paramMap"][
            "handleInvalid"
        ]
        return CodeTable(
            self.sparkSession.read.parquet(f"{path}/codes"), handle_invalid
        )
