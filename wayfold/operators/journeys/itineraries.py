"""Round trips of vehicles whose legs fit in one task, without listing the matches.

A vehicle's legs are gathered by route, and the cycles are matched among its routes. Each middle leg
of a cycle then looks at the first legs before it and the third legs after it. The work is thus at
most quadratic in a vehicle's legs, while the matches can be cubic.

The functions are those of `timelines`, which does the same for larger vehicles and explains the
columns `opening` and `closing`. Legs that are partitioned by vehicle are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.motifs import match_small_groups
from wayfold.operators.journeys.legs import round_trip_pattern

_OPENING_LEGS_SQL = (
    "filter(ab, leg -> leg.at < middle AND leg.opening IS NOT NULL).opening"
)
_CLOSING_LEGS_SQL = (
    "filter(ca, leg -> leg.at > middle AND leg.closing IS NOT NULL).closing"
)
_QUICKEST_MATCHES_SQL = f"""filter(
    transform(bc.at, middle ->
        struct(array_min({_OPENING_LEGS_SQL}) AS opening, array_min({_CLOSING_LEGS_SQL}) AS closing, middle AS at)),
    best -> best.opening IS NOT NULL AND best.closing IS NOT NULL)"""


def find_quickest_matches(legs: DataFrame, vehicle: Sequence[str]) -> DataFrame:
    """`a, b, c, opening, closing` of the best round trip through every middle leg of a cycle."""
    cycles = _find_candidate_cycles(legs, vehicle)
    return cycles.selectExpr(
        *vehicle, "a", "b", "c", f"inline({_QUICKEST_MATCHES_SQL})"
    ).drop("at")


def find_top_candidates(
    legs: DataFrame, vehicle: Sequence[str], order: str, k: int
) -> DataFrame:
    """`a, b, c, opening, closing` of some round trips, among which are every cycle's `k` best.

    `order` is SQL that ranks the round trips of one cycle, each given as a struct `best`.
    """
    ranked = f"sort_array(transform({_QUICKEST_MATCHES_SQL}, best -> struct({order}, best.at AS at))).at"
    # A match ranks behind the best of each better middle, and behind its own with better legs.
    thirds_that_matter = f"int(({k} - better_middles) div (better_firsts + 1))"
    return (
        _find_candidate_cycles(legs, vehicle)
        .selectExpr(
            "*", f"posexplode(slice({ranked}, 1, {k})) AS (better_middles, middle)"
        )
        .selectExpr(
            "a",
            "b",
            "c",
            "better_middles",
            f"slice(sort_array({_CLOSING_LEGS_SQL}), 1, {k}) AS closings",
            f"posexplode(slice(sort_array({_OPENING_LEGS_SQL}), 1, {k})) AS (better_firsts, opening)",
        )
        .withColumn(
            "closing", F.expr(f"explode(slice(closings, 1, {thirds_that_matter}))")
        )
        .select("a", "b", "c", "opening", "closing")
    )


def find_closing_legs(
    legs: DataFrame, vehicle: Sequence[str], wanted: str
) -> DataFrame:
    """The `wanted` legs that end a round trip, with `n_matches` and the latest start, `started`."""
    firsts = "filter(ab.at, at -> at < middle)"
    opened = (
        f"struct(middle AS at, size({firsts}) AS n, array_max({firsts}) AS started)"
    )
    own_columns = [
        name for name in legs.columns if name not in (*vehicle, "src", "dst")
    ]
    return (
        _find_candidate_cycles(legs.withColumn("_wanted", F.expr(wanted)), vehicle)
        .where("array_contains(ca._wanted, true)")
        # The one-row generator keeps the middle legs from being worked out for every third leg.
        .withColumn(
            "middles", F.expr(f"explode(array(transform(bc.at, middle -> {opened})))")
        )
        .withColumn("third", F.expr("explode(filter(ca, leg -> leg._wanted))"))
        .withColumn(
            "middles", F.expr("filter(middles, middle -> middle.at < third.at)")
        )
        .groupBy(
            *vehicle,
            F.expr("c AS src"),
            F.expr("a AS dst"),
            *(F.col("third")[name].alias(name) for name in own_columns),
        )
        .agg(
            F.expr(
                "sum(aggregate(middles.n, 0L, (total, n) -> total + n)) AS n_matches"
            ),
            F.expr("max(array_max(middles.started)) AS started"),
        )
        .where("n_matches > 0")
    )


def _find_candidate_cycles(legs: DataFrame, vehicle: Sequence[str]) -> DataFrame:
    """`a, b, c` of the cycles whose times may be in order, with their legs as `ab, bc, ca`."""
    route = [*vehicle, "src", "dst"]
    leg = F.struct(*(name for name in legs.columns if name not in route))
    routes = legs.groupBy(*route).agg(
        F.collect_list(leg).alias("legs"),
        F.min("at").alias("since"),
        F.max("at").alias("until"),
    )
    return (
        match_small_groups(routes, replace(round_trip_pattern(vehicle), rising=None))
        .where("ab.since < bc.until AND bc.since < ca.until")
        .withColumns({name: F.col(name)["legs"] for name in ("ab", "bc", "ca")})
    )
