"""Evaluation metrics. Each makes a single pass over its input, so flights are scored only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.flights.labels import CLASS_NAMES
from wayfold.operators.running import with_running_aggregates
from wayfold.scratch import store
from wayfold.sources.tables import create_literal_table

# Name of each model in reports, prefix of its label and prediction columns, number of classes.
_MODELS = (("binary", "binary", 2), ("multiclass", "class", len(CLASS_NAMES)))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the overflow-safe log loss, in nats, of a 0/1 label given the log-odds `margin`."""
    return (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )


def precision_and_recall(scored: DataFrame) -> DataFrame:
    """Return `actual, predicted, correct` counts, `precision` and `recall` per model and label."""
    count_structs = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(label).alias("label"),
            F.count_if(F.col(f"{prefix}_label") == label).alias("actual"),
            F.count_if(F.col(f"{prefix}_prediction") == label).alias("predicted"),
            F.count_if(
                (F.col(f"{prefix}_label") == label)
                & (F.col(f"{prefix}_prediction") == label)
            ).alias("correct"),
        )
        for model, prefix, n_classes in _MODELS
        for label in range(n_classes)
    ]
    return (
        scored.agg(F.array(*count_structs).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("precision", F.try_divide("correct", "predicted"))
        .withColumn("recall", F.try_divide("correct", "actual"))
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Count true positives (`caught`) and false positives (`false_alarms`) per percent cutoff.

    A flight is predicted late when its probability is strictly above the cutoff.
    """
    probability = F.col("probability")
    nearest_percent = F.rint(probability * 100).cast("int")
    last_cutoff = F.when(
        probability > nearest_percent / 100, nearest_percent
    ).otherwise(nearest_percent - 1)
    histogram = scored.groupBy(last_cutoff.alias("last_cutoff"), "binary_label").count()
    # An empty bin keeps all cutoffs in the result even when the input is empty.
    empty_bin = create_literal_table(
        scored.sparkSession,
        "last_cutoff int, binary_label int, count bigint",
        [(0, 0, 0)],
    )

    def count_flights(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0))").alias(alias)

    return (
        histogram.union(empty_bin)
        .withColumn("cutoff", F.expr("explode(sequence(0, 100))"))
        .groupBy("cutoff")
        .agg(
            count_flights("binary_label = 1", "late_flights"),
            count_flights("binary_label = 0", "other_flights"),
            count_flights("binary_label = 1 AND cutoff <= last_cutoff", "caught"),
            count_flights("binary_label = 0 AND cutoff <= last_cutoff", "false_alarms"),
        )
    )


def calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Return the `flights` count, `mean_probability` and `late_share` per probability `band`.

    For a well-calibrated model, `mean_probability` matches `late_share`.
    """
    band = F.least((F.col("probability") * bands).cast("int"), F.lit(bands - 1))
    return scored.groupBy(band.alias("band")).agg(
        F.count("*").alias("flights"),
        F.avg("probability").alias("mean_probability"),
        F.avg("binary_label").alias("late_share"),
    )


def area_under_curve(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact ROC `auc` per group from `probability` and a 0/1 `label`.

    AUC is the fraction of (positive, negative) pairs in which the positive has the higher
    probability. Ties count as half, and a group missing either class gets null.
    """
    label_counts = scored.groupBy(group_col, "probability").agg(
        F.expr("double(sum(label)) AS late"), F.expr("double(sum(1 - label)) AS other")
    )
    histogram = store(label_counts, "levels").frame.selectExpr(
        "*", "probability AS at", "other AS lower"
    )
    cumulative = with_running_aggregates(
        histogram,
        [group_col],
        earlier={"lower": F.sum},
        then_by="probability",
        sliced=True,
    )
    u_statistic = "sum(late * (coalesce(lower, 0) + other / 2))"
    return cumulative.groupBy(group_col).agg(
        F.expr(f"try_divide({u_statistic}, sum(late) * sum(other)) AS auc")
    )
