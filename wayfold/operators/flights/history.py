"""Flight history features: rolling late rates and delay propagation chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.times import parse_date_parts
from wayfold.operators.flights.cleaning import is_present
from wayfold.operators.flights.labels import LATE_MINUTES, with_labels
from wayfold.operators.running import with_running_aggregates
from wayfold.operators.skew import lookup
from wayfold.scratch import store

HISTORY_DAYS = 28

_HISTORY_GROUP_KEYS = {
    "origin": ["origin"],
    "carrier": ["unique_carrier"],
    "route": ["origin", "dest"],
}
_AIRCRAFT_DAY_KEYS = ["tail_num", "year", "month", "day_of_month"]


def compute_rolling_late_rates(
    flights: DataFrame,
    lookback_days: int = HISTORY_DAYS,
    late_minutes: float = LATE_MINUTES,
) -> DataFrame:
    """Return `line_id, flight_date, label` with rolling statistics by origin, carrier and route.

    Each grouping adds a `_flights` count and a `_late_share` (null if the count is zero) over the
    preceding `lookback_days`. The flight's own day is excluded to prevent label leakage. The input
    requires a `year` column, and flights with invalid dates are dropped. The windows run over
    daily totals rather than individual flights.
    """
    flight_date = parse_date_parts("year", "month", "day_of_month").alias("flight_date")
    labelled = with_labels(flights, late_minutes).select(
        "line_id",
        flight_date,
        F.expr("binary_label AS label"),
        "origin",
        "dest",
        "unique_carrier",
    )
    valid_flights = result = store(labelled, "flights").frame.where(
        "flight_date IS NOT NULL"
    )
    grouped = valid_flights.groupBy("flight_date", "origin", "dest", "unique_carrier")
    daily_totals = store(
        grouped.agg(F.count("*").alias("n"), F.sum("label").alias("late")), "days"
    ).frame
    columns = ["line_id", "flight_date", "label"]
    for prefix, keys in _HISTORY_GROUP_KEYS.items():
        window = Window.partitionBy(*keys).orderBy(F.unix_date("flight_date"))
        n_flights, n_late = (
            F.sum(F.sum(x)).over(window.rangeBetween(-lookback_days, -1))
            for x in ("n", "late")
        )
        history = daily_totals.groupBy(*keys, "flight_date").agg(
            F.coalesce(n_flights, F.lit(0)).alias(f"{prefix}_flights"),
            (n_late / n_flights).alias(f"{prefix}_late_share"),
        )
        result = lookup(
            result,
            store(history, "history"),
            [*keys, "flight_date"],
            origin=valid_flights,
        )
        columns += history.columns[-2:]
    return result.select(*columns)


def find_delay_chains(
    flights: DataFrame, late_minutes: float = LATE_MINUTES
) -> DataFrame:
    """Return one row per chain of consecutive late legs flown by an aircraft in one day.

    A late leg continues a chain if it departed late from the airport where the previous scheduled
    leg arrived late. `line_id, tail_num, origin, first_delay` describe the first leg, `legs` is the
    chain length, and `knock_on_delay` sums the delays after the first. The input requires `year`
    and `tail_num` columns; flights without a tail number are dropped.
    """
    legs = with_labels(flights.where(is_present("tail_num")), late_minutes).selectExpr(
        *_AIRCRAFT_DAY_KEYS,
        *("line_id", "origin", "dest", "arr_delay"),
        "bigint(crs_dep_time) AS at",
        "binary_label = 1 AS late",
        "dep_delay > 0 AS left_late",
    )
    is_chain_start = (
        "NOT coalesce(previous.late AND previous.dest = origin AND left_late, false)"
    )
    late_legs = (
        _with_preceding_max(legs, "previous", "struct(at, line_id, late, dest)")
        .where("late")
        .withColumn("is_first", F.expr(is_chain_start))
        .drop("previous", "late", "left_late", "dest")
    )
    return (
        _with_preceding_max(
            late_legs, "head", "if(is_first, struct(at, line_id), NULL)"
        )
        .groupBy(
            F.expr("if(is_first, line_id, head.line_id) AS line_id"),
            *_AIRCRAFT_DAY_KEYS,
        )
        .agg(
            F.expr("max(if(is_first, origin, NULL)) AS origin"),
            F.expr("max(if(is_first, arr_delay, NULL)) AS first_delay"),
            F.expr("count(*) AS legs"),
            F.expr("sum(if(is_first, 0D, arr_delay)) AS knock_on_delay"),
        )
        .drop("year", "month", "day_of_month")
    )


def _with_preceding_max(
    legs: DataFrame, output_column: str, value_expr: str
) -> DataFrame:
    """Add `output_column`: the maximum `value_expr` over the aircraft's earlier legs that day."""
    df = store(legs, "legs").frame.withColumn(output_column, F.expr(value_expr))
    return with_running_aggregates(
        df,
        _AIRCRAFT_DAY_KEYS,
        earlier={output_column: F.max},
        then_by="line_id",
        sliced=True,
    )
