"""Graph representations: a multigraph with edge attributes, and a network of weighted routes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.sampling import DEFAULT_SEED, DEFAULT_FRACTION, in_sample
from wayfold.scratch import MaterialisedFrame, store

HAS_BOTH_ENDS = "src IS NOT NULL AND dst IS NOT NULL"


def explode_endpoints(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-null `src` or `dst` value, as `id`, along with the given columns."""
    endpoints = records.select(F.explode(F.array("src", "dst")).alias("id"), *columns)
    return endpoints.where(F.col("id").isNotNull())


def _degree_contributions(edges: DataFrame, weight: str) -> DataFrame:
    return edges.selectExpr(
        f"inline(array(named_struct('id', dst, 'in_degree', {weight}, 'out_degree', 0L), "
        f"named_struct('id', src, 'in_degree', 0L, 'out_degree', {weight})))"
    )


def _sum_degrees(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("id").agg(
        F.sum("in_degree").alias("in_degree"), F.sum("out_degree").alias("out_degree")
    )


def with_degree_ratio(degrees: DataFrame) -> DataFrame:
    """Add `degree_ratio`: in-degree divided by out-degree, or null if either is zero."""
    ratio = F.try_divide("in_degree", "out_degree")
    return degrees.withColumn("degree_ratio", F.when(F.col("in_degree") > 0, ratio))


@dataclass(frozen=True)
class Graph:
    """A directed multigraph of `vertices` (`id`) and `edges` (`src`, `dst`), with attributes.

    Parallel edges and self-loops are preserved. Every edge endpoint must exist in `vertices`.
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_records(
        cls, records: DataFrame, src: str = "src", dst: str = "dst"
    ) -> Graph:
        """Build a graph with a vertex per distinct id and an edge per record with both endpoints."""
        records = records.withColumnsRenamed({src: "src", dst: "dst"})
        return cls(explode_endpoints(records).distinct(), records.where(HAS_BOTH_ENDS))

    def where_edges(self, condition: Column | str) -> Graph:
        """Filter the edges by `condition`, keeping all vertices."""
        return Graph(self.vertices, self.edges.where(condition))

    def touching(self, vertex: str) -> Graph:
        """Return the subgraph of edges incident to `vertex`."""
        return self.where_edges((F.col("src") == vertex) | (F.col("dst") == vertex))

    def sample(
        self, key: str, fraction: float = DEFAULT_FRACTION, seed: str = DEFAULT_SEED
    ) -> Graph:
        """Return a subgraph with a deterministic sample of the edges, based on the `key` column."""
        return self.where_edges(in_sample(F.col(key), fraction, seed))

    def routes(self) -> DataFrame:
        """Return `src, dst, n_trips`: the edge count for each ordered pair of adjacent vertices."""
        return self.edges.groupBy("src", "dst").agg(F.count("*").alias("n_trips"))

    def degrees(self) -> DataFrame:
        """Compute `id, in_degree, out_degree` in a single pass, omitting isolated vertices."""
        return _sum_degrees(_degree_contributions(self.edges, "1L"))

    def network(self) -> Network:
        """Aggregate parallel edges into weighted routes for the iterative algorithms."""
        return Network(self.vertices, store(self.routes(), "routes"))


@dataclass(frozen=True)
class Network:
    """A graph with parallel edges aggregated into materialised `routes` (`src, dst, n_trips`).

    Iterative algorithms use this representation so their cost scales with routes, not trips.
    """

    vertices: DataFrame
    routes: MaterialisedFrame

    @classmethod
    def from_records(
        cls,
        records: DataFrame,
        src: str = "src",
        dst: str = "dst",
        usable: Column | None = None,
    ) -> Network:
        """Build a network like `Graph.from_records`, deriving vertices and routes in one scan.

        Records that fail the `usable` condition contribute vertices but no edge.
        """
        n_trips = F.count("*") if usable is None else F.count_if(usable)
        endpoints = F.col(src).alias("src"), F.col(dst).alias("dst")
        counts = store(
            records.groupBy(*endpoints).agg(n_trips.alias("n_trips")), "routes"
        )
        routes = counts.where(f"{HAS_BOTH_ENDS} AND n_trips > 0")
        return cls(explode_endpoints(counts.frame).distinct(), routes)

    def degrees(self) -> DataFrame:
        """Compute `id, in_degree, out_degree` for all vertices, counting parallel edges."""
        zeros = self.vertices.selectExpr("id", "0L AS in_degree", "0L AS out_degree")
        return _sum_degrees(
            _degree_contributions(self.routes.frame, "n_trips").unionByName(zeros)
        )
