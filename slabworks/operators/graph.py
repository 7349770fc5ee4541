"""Connected components and nearest-source search over nodes linked by group membership.

Both take ``memberships``, distinct rows of ``node`` and ``group``, and avoid generating all node
pairs within a group. Each iteration is materialized to shared storage, so losing an executor
requires recomputing at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize_as_table, save_with_metrics

_CHECKPOINT_INTERVAL = 8


def connected_components(memberships: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths shrink geometrically and the edge count never grows.
    """
    memberships = memberships.selectExpr("group AS hub", "node")
    group_roots = memberships.groupBy("hub").agg(F.min("node").alias("root"))
    edges = _link_to_roots(memberships, group_roots)
    while True:
        edges = materialize_as_table(edges.distinct())
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _link_to_roots(hub_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Create an edge from each ``node`` to the ``root`` of its ``hub``, excluding self-loops."""
    joined = skew_aware_join(hub_edges, roots, "hub", spread_by=["node"])
    return joined.filter("node != root").select("node", "root")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("hub")).agg(F.min("root").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    hub_edges = edges.selectExpr("root AS hub", "node")
    joined = skew_aware_join(
        hub_edges, _min_root_per_node(edges), "hub", "left", spread_by=["node"]
    )
    return materialize_as_table(
        joined.selectExpr("node", "coalesce(root, hub) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges)
    return _link_to_roots(
        edges.selectExpr("node AS hub", "root AS node"), min_roots
    ).union(min_roots)


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("points").alias("points")
    )
    return degrees.filter("points AND n > 1").isEmpty()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search with one job per level, breaking ties by the smallest
    source. Visited nodes are pruned every few levels, so late iterations process only the
    remaining paths.
    """
    frontier = sources.selectExpr("node", "node AS source", "0 AS hops")
    checkpointed = recently_visited = previous_frontier = frontier.limit(0)
    for hops in count(1):
        # The graph is undirected, so a hop can only revisit the current or previous frontier.
        next_frontier = _expand_frontier(memberships, frontier).join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        recently_visited = recently_visited.union(frontier)
        previous_frontier = frontier
        frontier, metrics = save_with_metrics(
            materialize_as_table, next_frontier, nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return checkpointed.union(recently_visited)
        if hops % _CHECKPOINT_INTERVAL == 0:
            visited = materialize_as_table(recently_visited)
            remaining = skew_aware_join(
                memberships, visited, "node", "left_anti", spread_by=["group"]
            )
            memberships = materialize_as_table(remaining)
            checkpointed = checkpointed.union(visited)
            recently_visited = frontier.limit(0)


def _expand_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    group_sources = (
        skew_aware_join(memberships, frontier, "node", spread_by=["group"])
        .groupBy("group")
        .agg(F.min("source").alias("source"), F.min("hops").alias("hops"))
    )
    return (
        skew_aware_join(memberships, group_sources, "group", spread_by=["node"])
        .groupBy("node")
        .agg(F.min("source").alias("source"), (F.min("hops") + 1).alias("hops"))
    )
