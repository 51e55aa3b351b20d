"""Time-series flight queries: rolling late rates, delay propagation and a monthly backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.delays.grouped import monthly_backtest
from wayfold.operators.flights.cleaning import (
    TEST_YEAR,
    clean_flights,
    deduplicate_lines,
    with_split,
)
from wayfold.operators.flights.history import (
    find_delay_chains,
    compute_rolling_late_rates,
)
from wayfold.plans.flights.inputs import flight_lines


def delay_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rates for each flight's origin, carrier and route over the prior four weeks."""
    return compute_rolling_late_rates(_load_distinct_flights(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of late legs per aircraft and day, with the delay propagated from the first leg."""
    return find_delay_chains(_load_distinct_flights(spark, data_dir))


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test-year month with a logistic regression trained on the prior twelve months."""
    flights = clean_flights(
        with_split(flight_lines(spark, data_dir)), text_fields=["year"]
    )
    return monthly_backtest(flights, TEST_YEAR)


def _load_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = deduplicate_lines(with_split(flight_lines(spark, data_dir)))
    return clean_flights(lines, destination=None, text_fields=["year", "tail_num"])
