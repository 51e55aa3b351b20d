"""The bikes and free docks that a station needs to operate for a day without restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.times import parse_time


def compute_daily_stock_needs(trips: DataFrame) -> DataFrame:
    """Return `id, flow_date, bikes_needed, docks_needed, net_change, lowest_at` per station and day.

    A station's running balance starts each day at 0, rises with arrivals and falls with departures.
    Its minimum, first reached at `lowest_at`, gives the bikes needed, and its maximum the docks.
    Trips are deduplicated, and endpoints with a missing station or unparseable time are dropped.
    Events are pre-aggregated per second, so a window partition has at most 86,400 rows.
    """
    time_cols = parse_time("start_time").alias("started"), parse_time("end_time").alias(
        "ended"
    )
    daily_window = Window.partitionBy("id", "flow_date").orderBy("at")
    return (
        trips.select("trip_id", "src", "dst", *time_cols)
        .distinct()
        .selectExpr("stack(2, src, started, -1, dst, ended, 1) AS (id, at, change)")
        .dropna()
        .groupBy("id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("flow_date", F.col("at").cast("date"))
        .withColumn("balance", F.sum("change").over(daily_window))
        .groupBy("id", "flow_date")
        .agg(
            F.expr("greatest(-min(balance), 0) AS bikes_needed"),
            F.expr("greatest(max(balance), 0) AS docks_needed"),
            F.expr("sum(change) AS net_change"),
            F.expr("min(if(balance < 0, struct(balance, at), NULL)).at AS lowest_at"),
        )
    )
