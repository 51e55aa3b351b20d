"""Round-trip queries for vehicles with very many legs, without enumerating every match.

Each vehicle's station cycles are found first, ignoring time. The legs of a route form a timeline,
so for a given middle leg, the best preceding first leg and the best following third leg are as-of
lookups on the two adjacent timelines. Timelines hold one row per second and are range-partitioned,
so neither a vehicle nor a route ever has to fit in one task.

The optional `opening` and `closing` columns score a leg as the first and as the third leg of a round
trip. Lower is better, null means ineligible, and a later start gives a better `opening` score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.route_motifs import match_routes
from wayfold.operators.journeys.legs import round_trip_pattern
from wayfold.operators.ranking import top_k_per_group
from wayfold.operators.running import Aggregates, with_running_aggregates
from wayfold.operators.skew import join_many_to_many, lookup
from wayfold.scratch import MaterialisedFrame, store

_STATION_COLUMNS = ("a", "b", "c")
# A middle timeline is long if it has more than this many times the rows of the other two combined.
_LONG_MIDDLE_THRESHOLD = 8


def tightest_matches(legs: DataFrame, vehicle_keys: Sequence[str]) -> DataFrame:
    """Return candidate round trips (`a, b, c, opening, closing`) that include each cycle's best."""
    timelines = _Timelines(legs, vehicle_keys, "opening", "closing")
    return timelines.tighten(timelines.promising_middles()).drop("at")


def top_candidates(
    legs: DataFrame,
    vehicle_keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return at most k ** 4 round trips (`a, b, c, opening, closing`) that include the top `k`.

    The search narrows to the top `k` cycles, then to their top `k` middle-leg timestamps, and then
    to the top `k` first and third legs for each of those timestamps.
    """
    timelines = _Timelines(legs, vehicle_keys, "opening", "closing")
    cycle_keys = [*vehicle_keys, *_STATION_COLUMNS]

    def select_top_matches(middles: DataFrame) -> DataFrame:
        return store(
            timelines.tighten(middles).orderBy(*order_by).limit(k), "best"
        ).frame

    cycles = (
        select_top_matches(timelines.promising_middles()).select(*cycle_keys).distinct()
    )
    departures = timelines.along("b", "c", "n").frame
    middles = select_top_matches(
        departures.join(F.broadcast(cycles), [*vehicle_keys, "b", "c"])
    )
    middles = middles.select(*cycle_keys, F.col("at").alias("middle"), "n")

    def select_top_legs(
        src_col: str, dst_col: str, time_filter: str, score_col: str
    ) -> DataFrame:
        candidates = legs.selectExpr(
            *vehicle_keys, f"src AS {src_col}", f"dst AS {dst_col}", "at", score_col
        )
        candidates = candidates.where(f"{score_col} IS NOT NULL")
        candidates = candidates.join(
            F.broadcast(middles), [*vehicle_keys, src_col, dst_col]
        ).where(time_filter)
        return top_k_per_group(candidates, middles.columns, [score_col], k).drop(
            "at", "place"
        )

    first_legs = select_top_legs("a", "b", "at < middle", "opening")
    third_legs = select_top_legs("c", "a", "at > middle", "closing")
    return (
        first_legs.join(third_legs, middles.columns)
        .withColumn(
            "middle_leg", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k))))
        )
        .select(*_STATION_COLUMNS, "opening", "closing")
    )


def closing_legs(legs: DataFrame, vehicle_keys: Sequence[str]) -> DataFrame:
    """Return the legs that end a round trip, with `n_matches` and the latest start, `started`."""
    timelines = _Timelines(legs, vehicle_keys)
    departure_keys = [*vehicle_keys, "src", "dst", "at"]
    with_first_legs = timelines.as_of(
        timelines.counted_middles(),
        timelines.along("a", "b", "n AS n_before", "at AS started"),
        earlier={"n_before": F.sum, "started": F.max},
    )
    partial_matches = (
        with_first_legs.where("n_before > 0")
        .groupBy(*vehicle_keys, F.expr("c AS src"), F.expr("a AS dst"), "at")
        .agg(
            F.expr("sum(n * n_before) AS n_matches"), F.expr("max(started) AS started")
        )
    )
    third_legs = timelines.along("src", "dst", "true AS closes").frame
    completed = with_running_aggregates(
        store(partial_matches, "awaiting").frame.unionByName(
            third_legs, allowMissingColumns=True
        ),
        [*vehicle_keys, "src", "dst"],
        earlier={"n_matches": F.sum, "started": F.max},
        sliced=True,
    )
    completed = completed.where("closes AND n_matches > 0").drop("closes")
    return lookup(legs, store(completed, "closed"), departure_keys)


class _Timelines:
    """Departure timestamps per vehicle and route, with the leg count `n` for each second."""

    def __init__(self, legs: DataFrame, vehicle_keys: Sequence[str], *score_cols: str):
        self._vehicle = list(vehicle_keys)
        departures = legs.groupBy(*vehicle_keys, "src", "dst", "at").agg(
            F.count("*").alias("n"), *(F.min(name).alias(name) for name in score_cols)
        )
        self._moments = store(departures, "moments")

    def along(self, src_col: str, dst_col: str, *columns: str) -> MaterialisedFrame:
        """Return the timelines with `src` and `dst` aliased to the given column names."""
        endpoint_exprs = f"src AS {src_col}", f"dst AS {dst_col}"
        return self._moments.select_expr(
            *self._vehicle, *endpoint_exprs, "at", *columns
        )

    def cycles(self) -> DataFrame:
        """Return each vehicle's cycles `a, b, c` with their timeline lengths `ab, bc, ca`."""
        routes = self._moments.frame.groupBy(*self._vehicle, "src", "dst")
        lengths = store(routes.agg(F.count("*").alias("n_trips")), "routes")
        return match_routes(lengths, round_trip_pattern(self._vehicle))

    def as_of(
        self,
        probes: DataFrame,
        timelines: MaterialisedFrame,
        earlier: Aggregates | None = None,
        later: Aggregates | None = None,
    ) -> DataFrame:
        """Add as-of aggregates over one of each cycle's timelines to `probes` (`a, b, c, at`)."""
        route_keys = [
            name for name in _STATION_COLUMNS if name in timelines.frame.columns
        ]
        df = store(probes, "probes").frame.unionByName(
            timelines.frame, allowMissingColumns=True
        )
        merged = with_running_aggregates(
            df, [*self._vehicle, *route_keys], earlier=earlier, later=later, sliced=True
        )
        return merged.dropna(subset=list(_STATION_COLUMNS))

    def promising_middles(self) -> DataFrame:
        """Return candidate middle-leg timestamps per cycle, including that of its best round trip.

        A busy route belongs to many cycles, so the search is anchored on each cycle's shortest
        timeline. If that is the middle timeline, its timestamps are used directly. Otherwise, the
        nearest middle-leg timestamps are used.
        """
        anchored = self.cycles().selectExpr(
            *self._vehicle,
            *_STATION_COLUMNS,
            "CASE least(ab, bc, ca) WHEN bc THEN 1 WHEN ab THEN 0 ELSE 2 END AS leg",
        )
        endpoint_exprs = "array(a, b, c)[leg] AS src", "array(b, c, a)[leg] AS dst"
        anchored = anchored.selectExpr("*", *endpoint_exprs)
        anchors = join_many_to_many(
            anchored, self.along("src", "dst"), [*self._vehicle, "src", "dst"]
        )
        nearest = self.as_of(
            anchors.drop("src", "dst"),
            self.along("b", "c", "at AS previous", "at AS following"),
            earlier={"previous": F.max},
            later={"following": F.min},
        )
        middle_time_expr = "array(following, at, previous)[leg] AS at"
        return (
            nearest.selectExpr(*self._vehicle, *_STATION_COLUMNS, middle_time_expr)
            .dropna()
            .distinct()
        )

    def counted_middles(self) -> DataFrame:
        """Return each cycle's middle-leg count `n` per timestamp `at`.

        Replicating a busy route's timeline to each of its cycles would be quadratic. Middle legs
        with no first or third leg between them are equivalent, so on long timelines they are
        aggregated into a single row.
        """
        cycle_keys = [*self._vehicle, *_STATION_COLUMNS]
        is_long = F.col("bc") > _LONG_MIDDLE_THRESHOLD * (F.col("ab") + F.col("ca"))
        cycles = store(self.cycles(), "cycles", long=F.count_if(is_long))

        def join_timeline(condition: Column, src_col: str, dst_col: str) -> DataFrame:
            join_keys = [*self._vehicle, src_col, dst_col]
            return join_many_to_many(
                cycles.where(condition), self.along(src_col, dst_col, "n"), join_keys
            )

        middles = join_timeline(~is_long, "b", "c").select(*cycle_keys, "at", "n")
        if not cycles.metrics["long"]:
            return middles
        first_leg_bounds = join_timeline(is_long, "a", "b").selectExpr(
            *cycle_keys, "at + 1 AS at"
        )
        bounds = first_leg_bounds.union(
            join_timeline(is_long, "c", "a").select(*cycle_keys, "at")
        ).distinct()
        bounds = self.as_of(
            bounds, self.along("b", "c", "n AS passed"), earlier={"passed": F.sum}
        )
        bounds = store(bounds.fillna({"passed": 0}), "cuts").frame.selectExpr(
            "*", "passed AS by_next"
        )
        intervals = with_running_aggregates(
            bounds, cycle_keys, later={"by_next": F.min}, sliced=True
        )
        interval_counts = intervals.selectExpr(
            *cycle_keys, "at", "by_next - passed AS n"
        ).where("n > 0")
        return middles.union(interval_counts)

    def tighten(self, middles: DataFrame) -> DataFrame:
        """Add the best `opening` before and the best `closing` after each middle-leg timestamp."""
        with_opening = self.as_of(
            middles, self.along("a", "b", "opening"), earlier={"opening": F.min}
        )
        with_opening = with_opening.where("opening IS NOT NULL")
        with_closing = self.as_of(
            with_opening, self.along("c", "a", "closing"), later={"closing": F.min}
        )
        return with_closing.where("closing IS NOT NULL")
