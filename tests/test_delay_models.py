"""Test the delay models against NumPy reference implementations and on held-out flights."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import (
    make_flight_line,
    make_flight_rows,
    random_flights,
    write_tables,
)
from wayfold.jobs.flight_delays import prepare_flights
from wayfold.operators.delays.categories import CodeTable
from wayfold.operators.delays.features import (
    COMPONENTS,
    RAW_FEATURES,
    SCALED_FEATURES,
    encoding_stages,
)
from wayfold.operators.delays.grouped import IterationLimits, fit_models_per_group
from wayfold.operators.delays.models import (
    fit_classifiers,
    build_logistic_stages,
    score,
)
from wayfold.operators.delays.newton import minimise_lasso
from wayfold.parallel import run_concurrently
from wayfold.plans.flights import features, features_sql, inputs, models
from wayfold.plans.flights.inputs_sql import TYPED_FLIGHTS
from wayfold.sources.tables import table_path
from wayfold.streaming.flights import score_flight_stream
from wayfold.streaming.runner import replay_table


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_queries(spark, data_dir: str, *queries) -> list[pd.DataFrame]:
    """Run the queries concurrently and return each result sorted by its first column."""

    def run_query(query) -> pd.DataFrame:
        result = query(spark, data_dir).toArrow().to_pandas()
        return result.sort_values(result.columns[0], ignore_index=True)

    return run_concurrently(spark, *(partial(run_query, query) for query in queries))


def load_train_test_flights(
    data_dir: str, dest: str | None = "ORD"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    sql = f"WITH {TYPED_FLIGHTS} SELECT * FROM all_flights ORDER BY line_id"
    flights = run_sql(sql, data_dir).to_pandas()
    flights["late"] = (flights.arr_delay > 15).astype(int)
    flights["kind"] = np.digitize(flights.arr_delay, [0, 15])
    flights = flights if dest is None else flights[flights.dest == dest]
    return flights[flights.split == "train"], flights[flights.split == "test"]


def encode(train: pd.DataFrame, flights: pd.DataFrame, feature_names) -> np.ndarray:
    def encode_column(name: str):
        if not name.endswith("_cat"):
            return flights[name]
        counts = train[name[:-4]].value_counts().to_dict()
        codes = {
            category: i
            for i, category in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))
        }
        return [codes.get(category, len(codes)) for category in flights[name[:-4]]]

    return np.array([encode_column(name) for name in feature_names], dtype=float).T


def scale_features(train: pd.DataFrame, flights: pd.DataFrame) -> np.ndarray:
    stddev = encode(train, train, SCALED_FEATURES).std(axis=0, ddof=1)
    return encode(train, flights, SCALED_FEATURES) / np.where(
        stddev > 0, stddev, np.inf
    )


def compute_log_losses(margins: np.ndarray, flights: pd.DataFrame) -> np.ndarray:
    return np.logaddexp(0, margins) - flights.late.to_numpy() * margins


def objective(train: pd.DataFrame, weights: np.ndarray, intercept: float) -> float:
    penalty = 0.3 * (0.8 * np.abs(weights).sum() + 0.1 * weights @ weights)
    return (
        compute_log_losses(
            scale_features(train, train) @ weights + intercept, train
        ).mean()
        + penalty
    )


def fit_by_gradient_descent(
    train, reg_param=0.3, l1_ratio=0.8
) -> tuple[np.ndarray, float]:
    x = scale_features(train, train)
    centred = np.c_[x - x.mean(axis=0), np.ones(len(x))]
    penalties = np.r_[np.full(x.shape[1], reg_param), 0]
    labels = train.late.to_numpy()
    step_size = 1 / (np.linalg.norm(centred, 2) ** 2 / len(x) / 4 + reg_param)
    w = lookahead = np.zeros(len(penalties))
    for _ in range(3000):
        gradient = (
            centred.T @ (1 / (1 + np.exp(-centred @ lookahead)) - labels) / len(x)
        )
        w_step = lookahead - step_size * (
            gradient + penalties * (1 - l1_ratio) * lookahead
        )
        w_next = np.sign(w_step) * np.maximum(
            np.abs(w_step) - step_size * penalties * l1_ratio, 0
        )
        w, lookahead = w_next, w_next + 0.95 * (w_next - w)
    return w[:-1], w[-1] - x.mean(axis=0) @ w[:-1]


def index_categorical_features(
    train: pd.DataFrame, flights: pd.DataFrame, most_values: int = 10
) -> np.ndarray:
    x_train = encode(train, train, RAW_FEATURES)
    x = encode(train, flights, RAW_FEATURES)
    for feature_idx in range(x.shape[1]):
        values = sorted(
            set(x_train[:, feature_idx]), key=lambda value: (value != 0, value)
        )
        if len(values) <= most_values:
            x[:, feature_idx] = [
                values.index(v) if v in values else len(values)
                for v in x[:, feature_idx]
            ]
    return x


def weighted_gini_impurity(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity weighted by the number of flights."""
    return counts.sum(axis=-1) - (counts**2).sum(axis=-1) / counts.sum(axis=-1)


def exact_tree_predictions(x_train, labels, x_test, max_depth=5) -> np.ndarray:
    predictions = np.full(len(x_test), np.bincount(labels).argmax())
    if max_depth == 0 or len(set(labels)) == 1:
        return predictions
    order = x_train.argsort(axis=0)
    values = np.take_along_axis(x_train, order, axis=0)
    left_counts = np.eye(3)[labels[order]].cumsum(axis=0)
    costs = weighted_gini_impurity(left_counts[:-1]) + weighted_gini_impurity(
        left_counts[-1] - left_counts[:-1]
    )
    costs[values[:-1] == values[1:]] = np.inf
    split_idx, feature_idx = np.unravel_index(costs.argmin(), costs.shape)
    threshold = values[split_idx : split_idx + 2, feature_idx].mean()
    for compare in (np.less_equal, np.greater):
        train_mask = compare(x_train[:, feature_idx], threshold)
        test_mask = compare(x_test[:, feature_idx], threshold)
        predictions[test_mask] = exact_tree_predictions(
            x_train[train_mask], labels[train_mask], x_test[test_mask], max_depth - 1
        )
    return predictions


def area_under_curve(scores: pd.Series, labels: np.ndarray) -> float:
    positives = labels.sum()
    u_statistic = (
        scores.rank().to_numpy()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * (len(labels) - positives))


def test_pca_components_match_sign_normalised_covariance_eigenvectors(spark, data_dir):
    train, test = load_train_test_flights(data_dir)
    variances, eigenvectors = np.linalg.eigh(
        np.cov(index_categorical_features(train, train).T)
    )
    eigenvectors = eigenvectors[:, ::-1][:, :10]
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(10)]
    )

    components, scores = run_queries(
        spark, data_dir, features.pca_components, features.pca_project
    )
    loadings = components.pivot(index="feature", columns="component", values="loading")
    np.testing.assert_allclose(
        loadings.loc[list(RAW_FEATURES)], eigenvectors, atol=1e-7
    )
    np.testing.assert_allclose(
        components.explained_share[::14], variances[::-1][:10] / variances.sum()
    )

    expected = (
        index_categorical_features(train, pd.concat([train, test])) @ eigenvectors
    )
    np.testing.assert_allclose(scores[list(COMPONENTS)], expected, atol=1e-4)


def test_logistic_model_is_near_optimal_and_scores_match_weights(spark, data_dir):
    train, test = load_train_test_flights(data_dir)
    terms, scored, curve, calibration = run_queries(
        spark,
        data_dir,
        models.logistic_regression,
        models.delay_binary_classifier,
        models.delay_threshold_curve,
        models.delay_model_calibration,
    )
    terms = terms.set_index("term")
    weights = terms.weight[list(SCALED_FEATURES)].to_numpy()
    intercept = terms.weight["intercept"]
    np.testing.assert_allclose(terms.objective, objective(train, weights, intercept))
    assert terms.objective.max() < 1.005 * objective(
        train, *fit_by_gradient_descent(train)
    )

    margins = scale_features(train, test) @ weights + intercept
    np.testing.assert_allclose(
        scored[list(SCALED_FEATURES)], scale_features(train, test)
    )
    np.testing.assert_allclose(scored.probability, 1 / (1 + np.exp(-margins)))
    assert list(scored.label) == list(test.late)
    assert list(scored.prediction) == list(margins > 0)

    predicted_late = scored.probability.to_numpy() > np.arange(101)[:, None] / 100
    assert list(curve.caught) == list(predicted_late @ scored.label.to_numpy())
    assert list(curve.false_alarms) == list(
        predicted_late @ (1 - scored.label.to_numpy())
    )
    assert set(curve.late_flights + curve.other_flights) == {len(test)}

    probability_bins = scored.groupby((scored.probability * 10).astype(int))
    expected = probability_bins.agg(
        {"line_id": "size", "probability": "mean", "label": "mean"}
    )
    np.testing.assert_allclose(calibration, np.c_[expected.index, expected])


def test_tree_accuracy_is_close_to_unbinned_reference(spark, medium_dir):
    train, test = load_train_test_flights(medium_dir)
    queries = features.pca_project, models.delay_multiclass_classifier
    pca_scores, scored = run_queries(spark, medium_dir, *queries)
    x_train, x_test = (
        pca_scores[pca_scores.split == s][list(COMPONENTS)].to_numpy()
        for s in ("train", "test")
    )
    reference_predictions = exact_tree_predictions(
        x_train, train.kind.to_numpy(), x_test
    )
    assert list(scored.label) == list(test.kind)
    assert (scored.prediction == scored.label).mean() > (
        reference_predictions == test.kind
    ).mean() - 0.04


def test_tree_node_counts_match_split_rules(spark, odd_dir):
    train, _ = load_train_test_flights(odd_dir)
    pca_scores, nodes = run_queries(
        spark, odd_dir, features.pca_project, models.decision_tree
    )
    pca_scores = pca_scores[pca_scores.split == "train"]
    nodes = nodes.set_index("node_id")
    counts = nodes[["n_early", "n_on_time", "n_late"]]
    node_masks = {1: np.full(len(train), True)}
    for node_id, node in nodes.iterrows():
        mask = node_masks.pop(node_id)
        assert list(counts.loc[node_id]) == list(
            np.bincount(train.kind[mask], minlength=3)
        )
        assert counts.loc[node_id].iloc[node.prediction] == counts.loc[node_id].max()
        if node.feature:
            left_mask = pca_scores[node.feature].to_numpy() <= node.threshold
            node_masks |= {
                2 * node_id: mask & left_mask,
                2 * node_id + 1: mask & ~left_mask,
            }
            split_counts = counts.loc[[node_id, 2 * node_id, 2 * node_id + 1]]
            parent_impurity, *child_impurities = weighted_gini_impurity(
                split_counts.to_numpy()
            )
            assert sum(child_impurities) < parent_impurity
    assert not node_masks and 1 < nodes.index.max() < 64


def test_job_evaluation_and_saved_models_agree(spark, odd_dir):
    job_output, report, saved_model_output = run_queries(
        spark,
        odd_dir,
        models.flight_delay_job,
        models.delay_model_evaluation,
        models.delay_saved_model_scoring,
    )
    assert (job_output.class_prediction == job_output.class_label).mean() > 0.6

    assert len(report) == 5
    for row in report.itertuples():
        prefix = "binary" if row.model == "binary" else "class"
        actual, predicted = (
            job_output[f"{prefix}_{x}"] == row.label for x in ("label", "prediction")
        )
        correct = (actual & predicted).sum()
        assert (row.actual, row.predicted, row.correct) == (
            actual.sum(),
            predicted.sum(),
            correct,
        )
        assert row.recall == correct / row.actual

    assert list(saved_model_output.line_id) == list(
        load_train_test_flights(odd_dir, dest=None)[1].line_id
    )
    columns = ["line_id", "binary_prediction", "class_prediction"]
    np.testing.assert_array_equal(
        saved_model_output[saved_model_output.dest == "ORD"][columns],
        job_output[columns],
    )


def test_predictions_are_independent_of_other_test_flights_row_order_and_line_ids(
    spark, tmp_path
):
    # Decision tree training only samples rows when there are more than 10,000.
    train = random_flights(25_000, 2007)
    test = random_flights(3000, 2008)
    subset_dir = write_tables(
        tmp_path / "few",
        flight_lines=make_flight_rows({2007: train, 2008: test[:2000]}),
    )
    all_rows = make_flight_rows({2007: train, 2008: test})
    for row in all_rows[: len(train)]:
        row["line_id"] *= -3
    full_dir = write_tables(tmp_path / "many", flight_lines=all_rows[::-1])
    expected = collect_sorted_rows(models.flight_delay_job(spark, subset_dir))
    assert (
        collect_sorted_rows(models.flight_delay_job(spark, full_dir))[:2000] == expected
    )


def test_cross_validation_matches_fitting_each_fold_separately(spark, odd_dir):
    flights, _ = load_train_test_flights(odd_dir)
    (tuning,) = run_queries(spark, odd_dir, models.delay_model_tuning)
    assert list(zip(tuning.strength, tuning.l1_share)) == [
        (reg_param, l1_ratio)
        for reg_param in (0.003, 0.03, 0.3)
        for l1_ratio in (0, 0.8)
    ]
    for row in tuning.itertuples():
        total_loss = 0
        for fold in range(3):
            in_fold = flights.line_id % 3 == fold
            held_out = flights[in_fold]
            train = flights[~in_fold]
            weights, intercept = fit_by_gradient_descent(
                train, row.strength, row.l1_share
            )
            total_loss += compute_log_losses(
                scale_features(train, held_out) @ weights + intercept, held_out
            ).sum()
        assert row.flights == len(flights)
        assert row.log_loss == pytest.approx(total_loss / len(flights), rel=1e-6)
    assert list(tuning.index[tuning.best]) == [tuning.log_loss.idxmin()]


def test_models_per_destination_match_fitting_each_separately(any_spark, odd_dir):
    all_train, all_test = load_train_test_flights(odd_dir, dest=None)
    (result,) = run_queries(any_spark, odd_dir, models.delay_models_per_destination)
    assert list(result.dest) == ["DEN", "ORD", "SFO"]
    for row in result.itertuples():
        train = all_train[all_train.dest == row.dest]
        test = all_test[all_test.dest == row.dest]
        weights, intercept = fit_by_gradient_descent(train)
        predicted_late = scale_features(train, test) @ weights + intercept > 0
        assert row.objective == pytest.approx(
            objective(train, weights, intercept), rel=1e-6
        )
        assert (row.train_flights, row.test_flights) == (len(train), len(test))
        assert (row.test_late, row.test_flagged) == (
            test.late.sum(),
            predicted_late.sum(),
        )
        assert row.test_correct == (predicted_late == test.late).sum()


def test_lasso_step_is_optimal_with_nearly_collinear_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 1)) + 0.02 * rng.normal(size=(200, 8))
    a = x.T @ x / 200
    b = x.T @ (x @ rng.normal(size=8)) / 200
    l1 = np.full(8, 2e-4)
    w = minimise_lasso(a, b, l1, np.zeros(8))
    neg_gradient = b - a @ w
    assert 0 < np.count_nonzero(w) < 8
    assert (np.abs(neg_gradient) <= l1 + 1e-10).all()
    np.testing.assert_allclose(
        neg_gradient[w != 0], (l1 * np.sign(w))[w != 0], atol=1e-10
    )


def test_schedule_forecast_auc_exceeds_departure_time_baseline(spark, large_dir):
    _, test = load_train_test_flights(large_dir)
    (forecast,) = run_queries(spark, large_dir, models.delay_schedule_forecast)
    labels = test.late.to_numpy()
    assert list(forecast.label) == list(labels)
    assert area_under_curve(forecast.probability, labels) > area_under_curve(
        test.crs_dep_time, labels
    )


def test_schedule_forecast_ignores_post_departure_features(spark, tmp_path):
    test = [
        make_flight_line(),
        make_flight_line(dep_time=1200, dep_delay=180, arr_delay=200, air_time=1),
    ]
    train = [
        *random_flights(100, 2007),
        make_flight_line(crs_dep_time=999_999_999, origin=""),
    ]
    data_dir = write_tables(
        tmp_path, flight_lines=make_flight_rows({2007: train, 2008: test})
    )
    first, second = models.delay_schedule_forecast(spark, data_dir).collect()
    assert 0 < first.probability == second.probability < 1


@pytest.mark.parametrize(
    ("delay", "binary", "kind"), [(-5, 0, 0), (15, 0, 2), (99, 1, 2)]
)
def test_models_trained_on_two_identical_flights_predict_training_labels(
    spark, tmp_path, delay, binary, kind
):
    lines_by_year = {
        2007: [make_flight_line(arr_delay=delay)] * 2,
        2008: random_flights(5, 2008),
    }
    data_dir = write_tables(tmp_path, flight_lines=make_flight_rows(lines_by_year))
    queries = models.flight_delay_job, models.delay_saved_model_scoring
    for scored in run_queries(spark, data_dir, *queries):
        assert (
            list(zip(scored.binary_prediction, scored.class_prediction))
            == [(binary, kind)] * 5
        )


def test_constant_features_have_zero_weight_and_undefined_explained_variance(
    spark, tmp_path
):
    lines_by_year = {
        2007: [make_flight_line(arr_delay=delay) for delay in (0, 0, 0, 30, 30, 30, 30)]
    }
    data_dir = write_tables(tmp_path, flight_lines=make_flight_rows(lines_by_year))
    terms, loadings, curve, tuning = run_queries(
        spark,
        data_dir,
        models.logistic_regression,
        features.pca_components,
        models.delay_threshold_curve,
        models.delay_model_tuning,
    )
    expected = dict.fromkeys(SCALED_FEATURES, 0) | {"intercept": np.log(4 / 3)}
    assert dict(zip(terms.term, terms.weight)) == pytest.approx(expected)
    assert len(loadings) == 140 and loadings.explained_share.isna().all()
    assert curve.to_numpy().tolist() == [[cutoff, 0, 0, 0, 0] for cutoff in range(101)]
    assert list(tuning.setting[tuning.best]) == [1]


@pytest.fixture(scope="module")
def one_training_flight(tmp_path_factory) -> str:
    lines_by_year = {2007: [make_flight_line()], 2008: random_flights(5, 2008)}
    return write_tables(
        tmp_path_factory.mktemp("one"), flight_lines=make_flight_rows(lines_by_year)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.pca_components,
        features.pca_project,
        models.flight_delay_job,
        models.delay_binary_classifier,
        models.delay_multiclass_classifier,
        models.logistic_regression,
        models.decision_tree,
        models.delay_model_evaluation,
        models.delay_threshold_curve,
        models.delay_model_tuning,
        models.delay_model_calibration,
        models.delay_schedule_forecast,
        models.delay_models_per_destination,
        models.delay_saved_model_scoring,
        models.stream_delay_scoring,
    ],
)
def test_model_queries_are_empty_with_one_training_flight(
    spark, one_training_flight, query
):
    assert query(spark, one_training_flight).isEmpty()


def test_feature_queries_match_sql_with_one_training_flight(spark, one_training_flight):
    for query, sql in [
        (features.standard_scale, features_sql.SCALED_FEATURE_ROWS),
        (features.vector_index, features_sql.RECODED_FEATURE_ROWS),
    ]:
        assert_matches_sql(query(spark, one_training_flight), sql, one_training_flight)


def test_strict_encoding_sets_feature_names_and_raises_on_unseen_category(
    any_spark, odd_dir
):
    model = inputs.load_training_set(any_spark, odd_dir).fit(
        encoding_stages(strict=True)
    )
    encoded_df = model.transform(inputs.load_test_flights(any_spark, odd_dir))
    attributes = encoded_df.schema["raw_features"].metadata["ml_attr"]["attrs"][
        "numeric"
    ]
    assert tuple(attribute["name"] for attribute in attributes) == RAW_FEATURES
    with pytest.raises((Py4JJavaError, PySparkException), match="Unseen label"):
        encoded_df.collect()


def test_code_table_model_can_be_saved_and_applied_to_stream(
    large_spark, odd_dir, tmp_path
):
    model = fit_classifiers(
        inputs.load_training_set(large_spark, odd_dir), build_logistic_stages()
    )
    assert isinstance(model.stages[0], CodeTable)
    model.save(str(tmp_path / "model"))
    lines = replay_table(large_spark, odd_dir, "flight_lines", batches=2)
    streamed_df = score_flight_stream(
        lines, str(tmp_path / "job"), str(tmp_path / "model")
    )
    batch_df = score(model, inputs.load_test_flights(large_spark, odd_dir))
    columns = "line_id", "probability"
    assert collect_sorted_rows(streamed_df.select(*columns)) == collect_sorted_rows(
        batch_df.select(*columns)
    )


def test_fit_raises_when_not_converged_within_sweep_limit(spark, odd_dir):
    lines_path = table_path(odd_dir, "flight_lines")
    flights = prepare_flights(spark, lines_path, lines_path)
    with pytest.raises(RuntimeError, match="not converged"):
        fit_models_per_group(
            flights,
            "dest",
            strength=0.01,
            budget=IterationLimits(iterations=2, sweeps=0),
        )
