"""Compute link counts and connected components from links between groups of exact duplicates.

A tile of a similarity join never emits its pairs. It aggregates them to one row per duplicate
group, holding the tile's link count and a spanning forest, so a large cluster of near-duplicates
produces no more output rows than its tiles have input rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, monotonically_increasing_id

from slabworks.llm.frames import settle
from slabworks.operators.graph import connected_components

TILE_LINKS_SCHEMA = "node long, n_links long, root long"


class TileLinks:
    """Link counts and union-find state for a tile's ``nodes``, each representing ``copies`` rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._n_links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the rows ``left[i]`` and ``right[i]``. Each pair must be added at most once."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        self._unite(left, right)

    def add_matrix(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Link ``left[i]`` and ``right[j]`` wherever ``adjacency[i, j]``, materialising few pairs."""
        if not adjacency.any():
            return
        self._n_links[left] += (
            left_counts := np.einsum("ij,j->i", adjacency, self._copies[right])
        )
        self._n_links[right] += (
            right_counts := np.einsum("ij,i->j", adjacency, self._copies[left])
        )
        # Union one link per node first. This merges most components and leaves few pairs to list.
        self._unite(
            left[left_counts > 0], right[adjacency.argmax(axis=1)[left_counts > 0]]
        )
        self._unite(
            left[adjacency.argmax(axis=0)[right_counts > 0]], right[right_counts > 0]
        )
        i, j = np.nonzero(
            adjacency & (self._roots[left][:, None] != self._roots[right])
        )
        self._unite(left[i], right[j])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (
            roots_differ := (left := self._roots[left]) != (right := self._roots[right])
        ).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def table(self) -> pa.Table:
        """Return one row per node, with the minimum node of its tile-local component as ``root``."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        return pa.table(
            {
                "node": self._nodes,
                "n_links": self._n_links,
                "root": min_nodes[self._roots],
            }
        )


def per_tile(
    tiles: GroupedData,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str = TILE_LINKS_SCHEMA,
) -> DataFrame:
    """Apply ``kernel`` to each tile's rows and materialise the result."""

    def apply_kernel(tile: pa.Table) -> pa.Table:
        return kernel(tile)

    return settle(tiles.applyInArrow(apply_kernel, schema))


def group_duplicates(
    df: DataFrame, group_col: str, id_col: str, **extra_cols: str
) -> DataFrame:
    """Deduplicate by ``group_col`` and materialise one row per group.

    Each row has a unique ``node``, the row count as ``copies``, the minimum ``id_col`` as
    ``first_id``, and the minimum of each column in ``extra_cols``.
    """
    min_exprs = [
        F.min(column).alias(name)
        for name, column in {"first_id": id_col, **extra_cols}.items()
    ]
    grouped = df.groupBy(group_col).agg(count("*").alias("copies"), *min_exprs)
    return settle(grouped.withColumn("node", monotonically_increasing_id()))


def with_components(duplicate_groups: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Add ``n_links`` (links per copy) and ``component_id`` (the component's minimum ``first_id``)."""
    roots = connected_components(
        tile_links.selectExpr("node", "root AS group").distinct()
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = settle(
        duplicate_groups.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    )
    component_ids = settle(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root").drop("root")
