"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from crewbalance.kernels import find_local_roots
from crewbalance.operators.joins import join_lookup
from crewbalance.sources.storage import materialize, materialize_as_table

MAX_LOCAL_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each `node` that has an edge to another node, with its component's representative as `component`.

    `edges` has the long columns `a` and `b`. Each iteration assigns new pseudorandom priorities and merges
    every node into the lowest-priority node reachable within one task's edges. This covers at least its
    direct neighbours, so the graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    components = edges.selectExpr("a AS node", "a AS component").filter("false")
    graph = _normalize_edges(edges)
    iteration = 0
    while not graph.isEmpty():
        iteration += 1
        leaders = materialize(
            graph.withColumns(
                {
                    f"{endpoint}_priority": xxhash64(lit(iteration), endpoint)
                    for endpoint in "ab"
                }
            )
            .mapInArrow(
                lambda batches: find_local_roots(batches, local_edges),
                "node long, leader long, priority long",
            )
            .groupBy("node")
            .agg(expr("min_by(leader, priority) AS leader"))
        )
        graph = _normalize_edges(
            _relabel_nodes(_relabel_nodes(graph, "a", leaders), "b", leaders)
        )
        if iteration == 1:
            components = leaders.withColumnRenamed("leader", "component")
        else:
            components = materialize(_relabel_nodes(components, "component", leaders))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_table(undirected.distinct())


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    joined = join_lookup(df, leaders.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")
