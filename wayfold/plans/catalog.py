"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wayfold.plans.flights import airports, features, history, models
from wayfold.plans.flights import ingest as flight_ingest
from wayfold.plans.trips import components, paths, patterns, planning, ranks, traffic
from wayfold.plans.trips import ingest as trip_ingest

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(flight_ingest, features, models, airports, history),
    *(trip_ingest, traffic, ranks, paths, components, patterns, planning),
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
