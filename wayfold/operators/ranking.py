"""Ranking and top-k. Callers end the ordering with unique columns to break ties deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.skew import lookup
from wayfold.scratch import store


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. Each task keeps only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `place`.

    Spark also applies the row number filter before the shuffle, so each task shuffles at most `k`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group as `output_col`.

    A plain window would put a whole group in one task, so large inputs are range-partitioned. A
    row's number is then its position within its partition plus the group's row count in earlier
    partitions. Ties are broken arbitrarily, so even identical rows spread across partitions.
    """
    materialised = store(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
    order_by = [*order_by, "_row"]
    if materialised.rows <= settings.hot_key_rows(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return materialised.frame.select(
            *df.columns, (row_number.cast("long") - 1).alias(output_col)
        )

    range_keys = [*keys, "_range"]
    sorted_df = materialised.frame.orderBy(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = store(sorted_df, "ranges").frame
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "count"
    )
    offsets = (
        ranges.groupBy(*range_keys).count().select(*range_keys, offset.alias("_before"))
    )
    row_number = F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by))
    numbered = lookup(
        ranges.withColumn("_place", row_number), store(offsets, "offsets"), range_keys
    )
    return numbered.select(
        *df.columns, F.expr("_before + _place - 1").alias(output_col)
    )
