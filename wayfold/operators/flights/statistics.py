"""Descriptive statistics of cleaned flights, used as baselines for the delay models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.flights.labels import CLASS_NAMES, with_labels
from wayfold.scratch import store

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def late_rates(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the flight count, per-class counts and fraction labelled late for each group."""
    class_counts = (
        F.count_if(F.col("class_label") == label).alias(name)
        for label, name in enumerate(CLASS_NAMES)
    )
    return (
        with_labels(flights)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flights"),
            *class_counts,
            F.avg("binary_label").alias("over_15_share"),
        )
    )


def estimate_delay_quantiles(
    flights: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 75, 90, 99),
) -> DataFrame:
    """Return the flight count and approximate arrival delay percentiles (e.g. `p50`) per group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("arr_delay", probabilities, _QUANTILE_ACCURACY)
    return (
        flights.groupBy(*keys)
        .agg(F.count("*").alias("flights"), quantiles.alias("quantiles"))
        .selectExpr(
            *keys,
            "flights",
            *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def count_categories(flights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return `feature, category, train_flights, test_flights` for the categorical `features`."""
    return (
        flights.unpivot("split", list(features), "feature", "category")
        .groupBy("feature", "category")
        .agg(
            F.expr("count_if(split = 'train') AS train_flights"),
            F.expr("count_if(split = 'test') AS test_flights"),
        )
    )


def category_drift(flights: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each category's count and share per split, with a drift `status`.

    The status is "unseen" (test only), "gone" (train only) or "both".
    """
    splits = ("train", "test")
    totals = {split: F.sum(f"{split}_flights") / len(features) for split in splits}
    counts = store(count_categories(flights, features), "categories", **totals)
    status = (
        F.when(F.col("train_flights") == 0, "unseen")
        .when(F.col("test_flights") == 0, "gone")
        .otherwise("both")
    )
    shares = {
        f"{split}_share": F.try_divide(
            f"{split}_flights", F.lit(counts.metrics[split] or 0.0)
        )
        for split in splits
    }
    return counts.frame.withColumns({"status": status, **shares})
