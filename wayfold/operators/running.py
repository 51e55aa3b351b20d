"""Running aggregates over a group's earlier or later rows, even for groups too large for one task.

These are the basis of as-of lookups, such as the latest previous departure, the next return or the
cumulative trip count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.operators.skew import compute_salt_counts
from wayfold.scratch import store

Aggregates = Mapping[str, Callable[[str], Column]]

_UNBOUNDED_SECONDS = 2**62


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    earlier: Aggregates | None = None,
    later: Aggregates | None = None,
    then_by: str | None = None,
    sliced: bool = False,
) -> DataFrame:
    """Replace columns with their aggregate over the group's strictly earlier or later rows.

    Rows are ordered by `at`, in seconds. Rows with the same timestamp are excluded from each other's
    window unless `then_by` breaks the tie. `earlier` and `later` map column names to `F.min`,
    `F.max` or `F.sum`.

    With `sliced`, no task receives all rows of a hot key, however skewed its timestamps are. Rows
    are range-partitioned into equal-sized slices, and each group gets a boundary row on either side
    of each slice that holds the aggregate of all slices on that side. In this mode, `rows` is read
    more than once.
    """
    earlier, later = earlier or {}, later or {}
    if not sliced or compute_salt_counts(rows, keys) is None:
        return _aggregate_over_window(rows, keys, earlier, later, then_by)

    sort_cols = [*keys, "at", then_by] if then_by else [*keys, "at"]
    partitioned = rows.repartitionByRange(
        settings.get_shuffle_partitions(rows.sparkSession), *sort_cols
    )
    rows = store(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    ).frame
    totals = rows.groupBy(*keys, "_slice").agg(
        *(agg_func(name).alias(name) for name, agg_func in {**earlier, **later}.items())
    )
    running_totals = _aggregate_over_window(
        totals.withColumn("at", F.col("_slice")), keys, earlier, later, None
    )
    boundary_dfs = [
        running_totals.dropna("all", subset=list(aggregates)).select(
            *keys,
            "_slice",
            F.lit(at).alias("at"),
            *aggregates,
            F.lit(True).alias("_border"),
        )
        for aggregates, at in (
            (earlier, -_UNBOUNDED_SECONDS),
            (later, _UNBOUNDED_SECONDS),
        )
        if aggregates
    ]
    with_boundaries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        boundary_dfs,
        rows,
    )
    return (
        _aggregate_over_window(
            with_boundaries, [*keys, "_slice"], earlier, later, then_by
        )
        .where(F.col("_border").isNull())
        .drop("_slice", "_border")
    )


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    earlier: Aggregates,
    later: Aggregates,
    then_by: str | None,
) -> DataFrame:
    columns = {}
    # Sort descending to aggregate later rows: Spark recomputes an UNBOUNDED FOLLOWING frame for
    # every row, but evaluates an UNBOUNDED PRECEDING frame in a single pass.
    for aggregates, direction in ((earlier, F.asc), (later, F.desc)):
        group_window = Window.partitionBy(*keys)
        if then_by is None:
            window = group_window.orderBy(direction("at")).rangeBetween(
                Window.unboundedPreceding, -1
            )
        else:
            ordered_window = group_window.orderBy(direction("at"), direction(then_by))
            window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        columns |= {
            name: agg_func(name).over(window) for name, agg_func in aggregates.items()
        }
    return rows.withColumns(columns)
