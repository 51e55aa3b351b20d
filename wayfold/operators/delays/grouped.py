"""Fit many logistic regressions at once: one per destination, per month, or per fold and penalty.

Fitting them sequentially would take thousands of jobs, and fitting one per task would suffer from
skew at the busiest airports. Instead, all models are updated together. Each iteration is a single
aggregation over all flights, with partial sums before the shuffle, so groups can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold import settings
from wayfold.functions.times import parse_date_parts
from wayfold.operators.delays import newton
from wayfold.operators.delays.categories import CATEGORY_COLUMNS, category_codes
from wayfold.operators.delays.evaluation import area_under_curve, log_loss
from wayfold.operators.delays.features import SCALED_FEATURES
from wayfold.operators.delays.models import ELASTIC_NET_PARAM, REG_PARAM
from wayfold.operators.flights.labels import LATE_MINUTES, with_labels
from wayfold.operators.ranking import top_k
from wayfold.operators.skew import lookup
from wayfold.scratch import MaterialisedFrame, store

_CATEGORICAL_FEATURES = [
    name for name in CATEGORY_COLUMNS if f"{name}_cat" in SCALED_FEATURES
]
_NUMERIC_FEATURES = [name for name in SCALED_FEATURES if not name.endswith("_cat")]
_TERMS = ("1D", *SCALED_FEATURES)


class IterationLimits(NamedTuple):
    """Maximum Newton steps per model and sweeps per step. Exceeding either raises an error."""

    iterations: int = 100
    sweeps: int = newton.MAX_SWEEPS


def fit_models_per_group(
    flights: DataFrame,
    group: str,
    strength: float = REG_PARAM,
    l1_ratio: float = ELASTIC_NET_PARAM,
    late_minutes: float = LATE_MINUTES,
    budget: IterationLimits = IterationLimits(),
) -> DataFrame:
    """Fit and evaluate a model for each group whose training `split` contains both classes."""
    flights = flights.withColumn("is_train", F.col("split") == "train")
    examples, groups = _standardise(flights, group, late_minutes)
    models = _fit(examples, groups, group, [(strength, l1_ratio)], budget)
    return (
        lookup(examples, models, [group])
        .withColumn("flagged", _compute_margin("weights") > 0)
        .groupBy(group)
        .agg(
            F.expr("count_if(is_train) AS train_flights"),
            F.expr("count_if(NOT is_train) AS test_flights"),
            F.expr("count_if(NOT is_train AND label = 1) AS test_late"),
            F.expr("max(objective) AS objective"),
            F.expr("count_if(NOT is_train AND flagged) AS test_flagged"),
            F.expr("count_if(NOT is_train AND flagged = (label = 1)) AS test_correct"),
        )
    )


def cross_validate(
    flights: DataFrame,
    strengths: Sequence[float] = (0.003, 0.03, 0.3),
    l1_ratios: Sequence[float] = (0.0, 0.8),
    n_folds: int = 3,
    late_minutes: float = LATE_MINUTES,
    budget: IterationLimits = IterationLimits(),
) -> DataFrame:
    """Return the held-out `log_loss` for each regularisation setting and flag the `best` one.

    Flights are assigned to folds by `line_id`. Encoding, scaling and the model are all fitted
    without the held-out fold. The result is empty unless every fold contains both classes.
    """
    per_fold = flights.withColumn(
        "fold", F.explode(F.lit(list(range(n_folds))))
    ).withColumn("is_train", F.pmod("line_id", F.lit(n_folds)) != F.col("fold"))
    examples, groups = _standardise(per_fold, "fold", late_minutes)
    held_out = examples.where("NOT is_train")
    if held_out.select("fold", "label").distinct().count() < 2 * n_folds:
        groups = groups.limit(0)
    param_grid = list(product(sorted(strengths), sorted(l1_ratios)))
    losses = (
        lookup(held_out, _fit(examples, groups, "fold", param_grid, budget), ["fold"])
        .withColumn("margin", _compute_margin("weights"))
        .groupBy("setting", "strength", "l1_share")
        .agg(
            F.count("*").alias("flights"),
            F.avg(log_loss(F.col("margin"), F.col("label"))).alias("log_loss"),
        )
    )
    ranked = top_k(losses, ["log_loss", "setting"], len(param_grid))
    return ranked.withColumn("best", F.col("place") == 1).drop("place")


def monthly_backtest(
    flights: DataFrame,
    year: int,
    lookback_months: int = 12,
    strength: float = REG_PARAM,
    l1_ratio: float = ELASTIC_NET_PARAM,
    late_minutes: float = LATE_MINUTES,
    budget: IterationLimits = IterationLimits(),
) -> DataFrame:
    """Score each month of `year`, fitting encoding, scaling and model on the prior `lookback_months`.

    Returns `line_id, flight_month, train_flights, label, probability, month_auc`. Flights are dated
    by their `year` and `month` columns and dropped if those cannot be parsed. A month is omitted
    unless its training data contains both classes.
    """
    group = "flight_month"
    month_start = parse_date_parts("year", "month", F.lit("1"))
    target_months_expr = f"explode(sequence(greatest(own_month, 1), least(own_month + {lookback_months}, 12)))"
    per_month = (
        flights.withColumn(
            "own_month", (F.year(month_start) - year) * 12 + F.month(month_start)
        )
        .where(F.col("own_month").between(1 - lookback_months, 12))
        .withColumn(group, F.expr(target_months_expr))
        .withColumn("is_train", F.col("own_month") < F.col(group))
    )
    examples, groups = _standardise(per_month, group, late_minutes, beside=["line_id"])
    models = _fit(examples, groups, group, [(strength, l1_ratio)], budget)
    probability = (1 / (1 + F.exp(-_compute_margin("weights")))).alias("probability")
    held_out = lookup(examples.where("NOT is_train"), models, [group])
    scored = store(
        held_out.select("line_id", group, "label", probability), "scores"
    ).frame
    train_counts = examples.where("is_train").groupBy(group).count()
    monthly_metrics = store(
        train_counts.join(area_under_curve(scored, group), group), "months"
    )
    return lookup(scored, monthly_metrics, [group]).selectExpr(
        "line_id",
        group,
        "count AS train_flights",
        "label",
        "probability",
        "auc AS month_auc",
    )


def _standardise(
    flights: DataFrame, group: str, late_minutes: float, beside: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Encode and standardise features using statistics from each group's `is_train` rows.

    Returns the examples and each group's `late_share`, for groups whose training rows contain both
    classes. Features are also centred, which affects only the intercept.
    """
    label = F.col("binary_label").alias("label")
    repartitioned = flights.repartition(
        settings.get_shuffle_partitions(flights.sparkSession), "line_id"
    )
    passthrough_cols = group, "is_train", *beside
    df = with_labels(repartitioned, late_minutes).select(
        *passthrough_cols, label, *_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES
    )
    df = unencoded = store(df, "flights").frame
    codes = store(
        category_codes(df.where("is_train"), _CATEGORICAL_FEATURES, [group]), "codes"
    )
    for name in _CATEGORICAL_FEATURES:
        feature_codes = codes.where(F.col("feature") == name).select(
            group, F.col("category").alias(name), F.col("code").alias(f"{name}_cat")
        )
        df = lookup(df, feature_codes, [group, name], "left", origin=unencoded)

    feature_stats = (
        F.expr(
            f"struct(avg({x}) AS mean, if(min({x}) < max({x}), stddev({x}), NULL) AS deviation, "
            f"max({x}) + 1 AS unseen) AS {x}_of"
        )
        for x in SCALED_FEATURES
    )
    late_share = F.avg("label").alias("late_share")
    group_stats = df.where("is_train").groupBy(group).agg(late_share, *feature_stats)
    group_stats = store(
        group_stats.where("late_share > 0 AND late_share < 1"), "groups"
    )
    scaled_exprs = (
        f"coalesce((coalesce({x}, {x}_of.unseen) - {x}_of.mean) / {x}_of.deviation, 0) AS {x}"
        for x in SCALED_FEATURES
    )
    examples = lookup(df, group_stats, [group]).selectExpr(
        *passthrough_cols, "label", *scaled_exprs
    )
    return store(examples, "examples").frame, group_stats.frame.select(
        group, "late_share"
    )


def _fit(
    examples: DataFrame,
    groups: DataFrame,
    group: str,
    param_grid: Sequence[tuple[float, float]],
    budget: IterationLimits,
) -> MaterialisedFrame:
    """Fit a model per group and `(strength, l1_ratio)`, returning `weights` and `objective`."""
    stack_args = ", ".join(
        f"{i}, {strength}D, {l1_ratio}D"
        for i, (strength, l1_ratio) in enumerate(param_grid, start=1)
    )
    intercept_only = (
        f"array(ln(late_share / (1 - late_share)){', 0D' * len(SCALED_FEATURES)})"
    )
    initial_models = groups.selectExpr(
        group,
        f"stack({len(param_grid)}, {stack_args}) AS (setting, strength, l1_share)",
        f"{intercept_only} AS weights",
        "double('Infinity') AS objective",
        f"{intercept_only} AS trial",
    )
    step = _NewtonStep(examples.where("is_train"), group, budget.sweeps)
    active = store(initial_models, "models")
    converged = []
    for _ in range(budget.iterations):
        models = store(step(active), "models", done=F.count_if("done"))
        converged.append(models.frame.where("done").drop("trial", "done"))
        if models.metrics["done"] == models.rows:
            return store(reduce(DataFrame.union, converged), "models")
        active = models.where("NOT done")
    raise RuntimeError(f"some models have not converged within {budget}")


class _NewtonStep:
    """One iteration for all active models: average the gradient and Hessian, then update weights."""

    def __init__(self, examples: DataFrame, group: str, max_sweeps: int):
        self._examples = examples
        self._group = group
        gradient = ", ".join(f"avg(residual * {x})" for x in _TERMS)
        term_pairs = combinations_with_replacement(_TERMS, 2)
        hessian = ", ".join(
            f"sum(curvature * {x} * {y}) / count(*)" for x, y in term_pairs
        )
        self._averages = [
            F.avg(log_loss(F.col("margin"), F.col("label"))).alias("loss"),
            F.expr(f"array({gradient}) AS gradient"),
            F.expr(f"array({hessian}) AS hessian"),
        ]
        update_udf = F.pandas_udf(
            newton.advance_models,
            "weights array<double>, objective double, trial array<double>, done boolean",
        )
        self._next_state = update_udf(
            F.expr(
                "struct(strength * l1_share AS l1, strength * (1 - l1_share) AS l2, "
                f"weights, objective, trial, loss, gradient, hessian, {max_sweeps} AS max_sweeps)"
            )
        )

    def __call__(self, models: MaterialisedFrame) -> DataFrame:
        model_keys = [self._group, "setting"]
        return (
            lookup(self._examples, models.select(*model_keys, "trial"), [self._group])
            .withColumn("margin", _compute_margin("trial"))
            .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
            .selectExpr(
                "*", "chance - label AS residual", "chance * (1 - chance) AS curvature"
            )
            .groupBy(*model_keys)
            .agg(*self._averages)
            .join(models.frame, model_keys)
            .withColumn("state", self._next_state)
            .select(*model_keys, "strength", "l1_share", "state.*")
        )


def _compute_margin(weights_col: str) -> Column:
    return F.expr(
        " + ".join(f"{weights_col}[{i}] * {term}" for i, term in enumerate(_TERMS))
    )
