"""Graph patterns of named vertices and edges, and helpers shared by the pattern matchers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = tuple[str, str, str]
Pair = tuple[str, str]


@dataclass(frozen=True)
class Pattern:
    """A graph pattern and the constraints that its matches must satisfy.

    steps:     `(source, edge, target)` names. Each step shares a vertex name with an earlier one.
    absent:    `(source, target)` names between which there must be no edge.
    different: pairs of names that must bind to distinct vertices. Any other names may bind to the
               same vertex or edge, so a single self-loop matches a cycle of any length.
    same:      edge attributes, such as the bike, that must be equal and non-null across a match.
    rising:    an edge attribute, such as the start time, that must strictly increase at each step.
    """

    steps: Sequence[Step]
    absent: Sequence[Pair] = ()
    different: Sequence[Pair] = ()
    same: Sequence[str] = ()
    rising: str | None = None

    def __post_init__(self):
        known = set()
        for source, edge, target in self.steps:
            if known and not known & {source, target}:
                raise ValueError(
                    f"edge {edge!r} shares no vertex with the steps before it"
                )
            known |= {source, target}
        names = [*known, *self.edge_names, *self.same]
        if not known or len(set(names)) < len(names):
            raise ValueError(
                "a pattern needs at least one step, and every edge a name of its own"
            )
        if (
            unknown := {
                name for pair in (*self.absent, *self.different) for name in pair
            }
            - known
        ):
            raise ValueError(f"no step has the vertices {sorted(unknown)}")

    @property
    def vertex_names(self) -> list[str]:
        return list(dict.fromkeys(name for step in self.steps for name in step[::2]))

    @property
    def edge_names(self) -> list[str]:
        return [edge for _, edge, _ in self.steps]

    @property
    def vertex_condition(self) -> str:
        return " AND ".join(["true", *(f"`{a}` != `{b}`" for a, b in self.different)])

    @property
    def edge_condition(self) -> str:
        order_columns = [
            f"`{edge}`.`{self.rising}`" for edge in self.edge_names if self.rising
        ]
        return " AND ".join(
            ["true", *(f"{a} < {b}" for a, b in pairwise(order_columns))]
        )


CYCLE = Pattern([("a", "ab", "b"), ("b", "bc", "c"), ("c", "ca", "a")])
SHORTCUT = Pattern([("a", "ab", "b"), ("b", "bc", "c"), ("a", "ac", "c")])


def self_loop_condition(source: str, target: str) -> str:
    """Return a SQL predicate matching only self-loops if the names are equal, or else any edge."""
    return "src = dst" if source == target else "true"


def alias_endpoints(source: str, target: str) -> list[Column]:
    """Alias `src` and `dst` to their pattern names, returning one column if the names are equal."""
    return [
        F.col(endpoint).alias(name)
        for name, endpoint in {source: "src", target: "dst"}.items()
    ]


def get_common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in right.columns if name in left.columns]
