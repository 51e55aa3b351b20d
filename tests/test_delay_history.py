"""Tests for delay rates, propagation, backtesting and experiments on synthetic and sample data."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.made_up import make_flight_line, write_tables
from tests.test_delay_models import (
    area_under_curve,
    exact_tree_predictions,
    fit_by_gradient_descent,
    load_train_test_flights,
    index_categorical_features,
    scale_features,
)
from wayfold.jobs.delay_experiments import Experiment, run_experiments
from wayfold.operators.delays import evaluation
from wayfold.plans.flights import history, models
from wayfold.plans.flights.inputs import lines_path
from wayfold.plans.flights.inputs_sql import TYPED_FLIGHTS
from wayfold.sources.tables import create_literal_table


def write_train_test_data(tmp_path, train_lines, test_lines=()) -> str:
    year_line_pairs = [(2007, line) for line in train_lines] + [
        (2008, line) for line in test_lines
    ]
    rows = [
        {
            "line_id": line_id,
            "file_name": f"{year}.csv",
            "file_year": year,
            "line": line,
        }
        for line_id, (year, line) in enumerate(year_line_pairs)
    ]
    return write_tables(tmp_path / "data", flight_lines=rows)


def predict_probabilities(train, flights, *reg_params) -> np.ndarray:
    weights, intercept = fit_by_gradient_descent(train, *reg_params)
    return np.exp(
        -np.logaddexp(0, -(scale_features(train, flights) @ weights + intercept))
    )


def test_history_window_covers_previous_28_days_excluding_current_day(spark, tmp_path):
    flight_delays = [
        (1, 1, 30),
        (1, 1, 30),
        (1, 1, 0),
        (1, 29, 20),
        (1, 30, 0),
        (2, 30, 0),
    ]
    lines = [
        make_flight_line(year=2007, month=month, day_of_month=day, arr_delay=delay)
        for month, day, delay in flight_delays
    ]
    features_df = history.delay_history_features(
        spark, write_train_test_data(tmp_path, lines)
    )
    assert collect_sorted_rows(features_df.drop("flight_date")) == [
        (0, 1, *(0, None) * 3),
        (2, 0, *(0, None) * 3),
        (3, 1, *(2, 0.5) * 3),
        (4, 0, *(1, 1.0) * 3),
    ]


def test_delay_chain_ends_at_on_time_arrival_or_departure_or_airport_mismatch(
    any_spark, tmp_path
):
    legs = [
        "AB 5 20",
        "BC 9 30",
        "CA 9 40",
        "AB 0 50",
        "CD 9 60",
        "DA 9 15",
        "AB 9 70",
        "BA 9 16",
    ]
    lines = [
        make_flight_line(
            tail_num="N1",
            crs_dep_time=600 + i,
            origin=src,
            dest=dst,
            dep_delay=dep_delay,
            arr_delay=arr_delay,
        )
        for i, ((src, dst), dep_delay, arr_delay) in enumerate(map(str.split, legs))
    ]
    assert collect_sorted_rows(
        history.delay_propagation(
            any_spark, write_train_test_data(tmp_path, lines, lines)
        )
    ) == [
        (0, "N1", "A", 20.0, 3, 70.0),
        (3, "N1", "A", 50.0, 1, 0.0),
        (4, "N1", "C", 60.0, 1, 0.0),
        (6, "N1", "A", 70.0, 2, 16.0),
    ]


def test_auc_counts_ties_as_half(any_spark):
    rows = [(1, p / 10, 0) for p in (1, 2, 3, 5)] + [
        (1, p / 10, 1) for p in (3, 4, 6, 7)
    ]
    scored_df = create_literal_table(
        any_spark, "g int, probability double, label int", [*rows, (2, 0.5, 1)]
    )
    assert collect_sorted_rows(evaluation.area_under_curve(scored_df, "g")) == [
        (1, 13.5 / 16),
        (2, None),
    ]


def test_backtest_trains_on_previous_12_months(spark, medium_dir):
    sql = f"""
        WITH {TYPED_FLIGHTS}
        SELECT f.*, (f.arr_delay > 15)::INT AS late,
            (try_cast(year AS INT) - 2008) * 12 + try_cast(f.month AS INT) AS period
        FROM flights f JOIN valid USING (line_id)
        WHERE regexp_full_match(year || '-' || f.month, '[0-9]{{4}}-(0?[1-9]|1[0-2])')
        ORDER BY line_id
    """
    flights = run_sql(sql, medium_dir).to_pandas()
    backtest_pdf = (
        history.delay_model_backtest(spark, medium_dir)
        .toPandas()
        .sort_values("line_id")
    )
    assert set(backtest_pdf.flight_month) == set(range(1, 13))
    for month, month_pdf in backtest_pdf.groupby("flight_month"):
        train = flights[flights.period.between(month - 12, month - 1)]
        test = flights[flights.period == month]
        assert month_pdf.line_id.tolist() == test.line_id.tolist()
        assert set(month_pdf.train_flights) == {len(train)}
        np.testing.assert_allclose(
            month_pdf.probability, predict_probabilities(train, test), atol=1e-3
        )
        auc = area_under_curve(month_pdf.probability, test.late.to_numpy())
        np.testing.assert_allclose(month_pdf.month_auc, auc)


def test_each_experiment_is_fitted_and_saved_with_its_own_settings(
    spark, medium_dir, tmp_path
):
    experiments = [Experiment(), Experiment(60, 0.01, 0.5, 100, 31, 5)]
    input_path = lines_path(medium_dir)
    output_dir = str(tmp_path / "runs")
    results_df = run_experiments(spark, input_path, input_path, output_dir, experiments)
    baseline_df = models.flight_delay_job(spark, medium_dir).drop("arr_delay")
    assert collect_sorted_rows(
        results_df.where("run = 1").select(*baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)

    train, test = (
        split.assign(late=1 * (split.arr_delay > 60))
        for split in load_train_test_flights(medium_dir)
    )
    run2_pdf = results_df.where("run = 2").toPandas().sort_values("line_id")
    assert run2_pdf.binary_label.tolist() == test.late.tolist()
    assert (
        run2_pdf.class_label.tolist() == np.digitize(test.arr_delay, [0, 60]).tolist()
    )
    np.testing.assert_allclose(
        run2_pdf.probability, predict_probabilities(train, test, 0.01, 0.5), atol=1e-2
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/run-2/settings")) == [
        experiments[1]
    ]

    x_train, x_test = (
        index_categorical_features(train, split, most_values=31)
        for split in (train, test)
    )
    pca_components = np.linalg.eigh(np.cov(x_train.T)).eigenvectors[:, -5:]
    reference_predictions = exact_tree_predictions(
        x_train @ pca_components,
        np.digitize(train.arr_delay, [0, 60]),
        x_test @ pca_components,
    )
    accuracy = (run2_pdf.class_prediction == run2_pdf.class_label).mean()
    assert accuracy > (reference_predictions == run2_pdf.class_label).mean() - 0.04


def test_experiment_without_positive_training_labels_predicts_on_time(spark, tmp_path):
    train_lines = [
        make_flight_line(arr_delay=delay, dep_delay=delay) for delay in (-5, 0, 20, 30)
    ]
    data_dir = write_train_test_data(
        tmp_path, train_lines, [make_flight_line(arr_delay=90, dep_delay=90)]
    )
    (row,) = models.delay_experiments(spark, data_dir).where("run = 2").collect()
    assert (row.binary_label, row.probability, row.binary_prediction) == (1, 0.0, 0)


@pytest.mark.parametrize(
    "query", [history.delay_model_backtest, models.delay_experiments]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
