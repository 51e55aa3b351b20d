"""Feature engineering pipeline stages, which add these vector columns to typed flights:

    raw_features     the 14 `RAW_FEATURES`, with named attributes  (`encoding_stages`)
    scaled_features  the 10 `SCALED_FEATURES`, at unit variance    (`scaling_stages`)
    components       the 10 `COMPONENTS` of the raw features       (`projection_stages`)

Several features are known only after landing, so models trained on them explain delays rather than
forecast them. See `forecast` for a model that uses only schedule data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import (
    PCA,
    ElementwiseProduct,
    StandardScaler,
    VectorIndexer,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.delays.categories import CODE_COLUMNS, CategoryIndexer

Stages = list[Estimator | Transformer]

RAW_FEATURES = (
    *CODE_COLUMNS,
    "dep_time",
    "crs_dep_time",
    "arr_time",
    "crs_arr_time",
    "actual_elapsed_time",
    "crs_elapsed_time",
    "air_time",
    "dep_delay",
    "distance",
)
# The logistic model excludes the origin and the scheduled times.
SCALED_FEATURES = tuple(
    name
    for name in RAW_FEATURES
    if name != "origin_cat" and not name.startswith("crs_")
)
COMPONENTS = tuple(f"pc{i}" for i in range(1, 11))

# A numeric feature with at most this many distinct values is treated as categorical.
MAX_CATEGORIES = 10


class DenseAssembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Assembles numeric columns into a dense vector with named attributes.

    `VectorAssembler` makes a row sparse if it has many zeros, and `VectorIndexer` skips the zeros
    of a sparse row. A zero unseen in training would then be indexed in some rows and not in others.
    """

    def __init__(self, columns: Sequence[str] = (), output: str = "features"):
        super().__init__()
        self._set(inputCols=list(columns), outputCol=output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        attributes = [
            {"idx": index, "name": name} for index, name in enumerate(input_cols)
        ]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(input_cols)}
        }
        vector = array_to_vector(F.array(*input_cols).cast("array<double>"))
        return dataset.select("*", vector.alias(self.getOutputCol(), metadata=metadata))


class OrientedPCA(Estimator):
    """PCA with signs chosen so that each component's largest-magnitude loading is positive.

    An eigenvector's sign is arbitrary; fixing it keeps scores comparable between runs.
    """

    def __init__(self, k: int, input_col: str, output: str):
        super().__init__()
        self._pca = PCA(k=k, inputCol=input_col, outputCol=f"unoriented_{output}")
        self._output = output

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        model = self._pca.fit(dataset)
        loadings = model.pc.toArray()
        largest_loadings = loadings[
            np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])
        ]
        sign_correction = ElementwiseProduct(
            scalingVec=np.sign(largest_loadings),
            inputCol=model.getOutputCol(),
            outputCol=self._output,
        )
        return PipelineModel([model, sign_correction])


def build_vector_indexer(
    input_col: str, output: str, max_categories: int = MAX_CATEGORIES
) -> VectorIndexer:
    """Build an indexer for low-cardinality features: zero first, then ascending, unseen last."""
    return VectorIndexer(
        maxCategories=max_categories,
        inputCol=input_col,
        outputCol=output,
        handleInvalid="keep",
    )


def encoding_stages(
    feature_names: Sequence[str] = RAW_FEATURES, strict: bool = False
) -> Stages:
    """Encode the categories and assemble `raw_features`. All other stages depend on these."""
    return [CategoryIndexer(strict), DenseAssembler(feature_names, "raw_features")]


def scaling_stages(feature_names: Sequence[str] = SCALED_FEATURES) -> Stages:
    """Select raw features by name and scale them to unit variance, without centring."""
    return [
        VectorSlicer(
            inputCol="raw_features",
            outputCol="picked_features",
            names=list(feature_names),
        ),
        StandardScaler(inputCol="picked_features", outputCol="scaled_features"),
    ]


def projection_stages(
    n_components: int = len(COMPONENTS), max_categories: int = MAX_CATEGORIES
) -> Stages:
    """Index the low-cardinality raw features, then project onto the principal components."""
    return [
        build_vector_indexer("raw_features", "recoded_features", max_categories),
        OrientedPCA(n_components, "recoded_features", "components"),
    ]


def vector_to_columns(
    df: DataFrame,
    vector_col: str,
    output_cols: Sequence[str],
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Select `passthrough_cols`, followed by the elements of `vector_col` as `output_cols`."""
    return (
        df.select(*passthrough_cols, vector_to_array(vector_col).alias("_slots"))
        .selectExpr(
            "*",
            *(f"_slots[{index}] AS {name}" for index, name in enumerate(output_cols)),
        )
        .drop("_slots")
    )
