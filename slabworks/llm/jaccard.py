"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, the intersection sizes are the entries of A times
its transpose. Bounds derived from the set sizes prune most of that product:

1. Identical sets are deduplicated into one row of A.
2. A row is dropped if it has too many unshared shingles to reach the threshold. For most rows,
   checking the shingles with the lowest hashes is enough to show this.
3. Prefix filtering: two linked rows share one of their rarest shingles (Chaudhuri, Ganti and
   Kaushik, 2006). Rows are blocked by these prefixes, and a row is compared only with the blocks
   that share a prefix shingle with it.
4. Rows close enough to the centre of a large group form a clique and need no pairwise comparison.
5. When only components are needed, rows already known to be connected are not compared.

Each candidate pair of blocks is a tile, and one task computes its full product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from slabworks.llm.arrays import Words, lengths_to_offsets, concat_ranges, hash_windows
from slabworks.llm.frames import annotate, document_key, settle
from slabworks.llm.links import TileLinks, group_duplicates, per_tile, with_components
from slabworks.operators.graph import connected_components
from slabworks.operators.sieve import bloom_semi_join, bloom_anti_join
from slabworks.runtime import save_with_metrics

# Extra entries charged per row when sizing blocks. This also limits the rows per block.
_ROW_OVERHEAD = 256
# Columns with more pairs than this are multiplied as dense matrices.
_DENSE_PAIRS_THRESHOLD = 2048
_PAIRS_PER_STEP = 1 << 21
_COLUMNS_PER_STEP = 1024
# The blocks of a large group hold up to this many times the usual number of entries.
_MAX_GROWTH = 8
_NO_DENSE_GROUP = -1


@dataclass(frozen=True)
class _JaccardBounds:
    """Pruning bounds for a Jaccard threshold in percent. Sizes may be numbers or columns."""

    percent: int

    def spare(self, size):
        """Return the maximum number of a set's shingles that a matching set may lack."""
        scaled_slack = (100 - self.percent) * size
        return (scaled_slack - scaled_slack % 100) / 100

    def may_link(self, probe_size, size, n_unshared):
        """Check whether enough of a set's probe occurs in other probes to allow a match.

        A probe is the ``2 * spare + 1`` shingles with the lowest hashes, so it contains at least
        the first ``spare + 1`` shingles shared with a matching set. So does that set's probe.
        """
        min_match_size = size - self.spare(size)
        return probe_size - n_unshared >= self.spare(min_match_size) + 1

    def is_central(self, size, distance):
        """Check whether a set is close enough to a centre to link with all other central sets.

        ``distance`` is the size of the symmetric difference. Two sets link if this inequality holds
        for their summed sizes and the distance between them, which by the triangle inequality is
        at most the sum of their distances from the centre.
        """
        return (100 - self.percent) * size >= (100 + self.percent) * distance


def cluster_by_jaccard(
    documents: DataFrame,
    n: int = 5,
    percent: int = 80,
    block_entries: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those with a Jaccard similarity of at least ``percent``.

    Shingles are ``n`` consecutive words of ASCII-lowercased ``text``, compared by 64-bit hashes.
    A shorter text is one shingle. Returns for every row its ``doc_id``, ``n_shingles``, ``n_links``
    (the number of directly linked rows), ``component_id`` (the minimum id in its connected
    component) and ``key`` (see ``frames.document_key``).

    A null text, or one without words, has no links. Duplicate rows link with each other, and rows
    that share an id are distinguished by their texts. ``component_id`` is null only if all ids in
    the component are null.

    Exact duplicates add no comparisons, and a group of lightly edited copies has roughly linear
    cost. Counting the links of heavily edited copies requires comparing them with their whole
    group, spread over tiles of 2 to 16 times ``block_entries`` shingles. If ``count_links`` is
    false, ``n_links`` is omitted and any densely linked group has roughly linear cost.
    """
    if not 50 < percent <= 100 or n < 1:
        raise ValueError(
            "the threshold must be over 50 and at most 100, and n positive"
        )
    bounds = _JaccardBounds(percent)
    texts = documents.select(document_key().alias("key"), "text")
    compute_signatures = partial(_compute_signatures, n)
    signatures = settle(
        annotate(
            texts, compute_signatures, "signature binary, size long", drop=["text"]
        )
    )
    duplicate_groups = group_duplicates(
        signatures.filter("size > 0"), "signature", "key.id", key="key", size="size"
    )
    candidates = _find_candidates(texts, duplicate_groups, n, bounds)
    product = _TiledProduct(candidates, percent, block_entries)
    find_links = product.all_links if count_links else product.spanning_links
    components = with_components(
        duplicate_groups.drop("key", "size"),
        find_links(_build_prefixes(candidates, bounds)),
    )
    result = signatures.join(settle(components), "signature", "left").selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "coalesce(component_id, key.id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "key",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each component of :func:`cluster_by_jaccard`.

    Duplicate rows are reduced to one. A row with a null id is kept only if all ids in its component
    are null. Only a few of the retained documents are shuffled.
    """
    duplicate_keys = settle(
        cluster_by_jaccard(documents, n, percent, count_links=False)
        .groupBy("key", expr("doc_id <=> component_id").alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_rows = documents.select(document_key().alias("key"), struct("*").alias("row"))
    candidates = bloom_semi_join(keyed_rows, duplicate_keys, "key").dropDuplicates(
        ["key"]
    )
    retained = candidates.join(duplicate_keys.filter("NOT stays"), "key", "left_anti")
    return (
        bloom_anti_join(keyed_rows, duplicate_keys, "key")
        .union(retained)
        .select("row.*")
    )


def build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, n), counts)
    hashes = hash_windows(
        words.hashes(), concat_ranges(words.first[:-1], counts), widths
    ).view(np.int64)
    shingle_sets = []
    for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
        shingles.sort()
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets([*map(len, arrays)]), np.concatenate(arrays)
    )


def _compute_signatures(n: int, batch: pa.RecordBatch) -> list:
    shingle_sets = build_shingle_sets(batch["text"], n)
    return [[*map(xxh3_128_digest, shingle_sets)], [*map(len, shingle_sets)]]


def _find_candidates(
    texts: DataFrame, duplicate_groups: DataFrame, n: int, bounds: _JaccardBounds
) -> DataFrame:
    """Prune duplicate groups with too many unshared shingles and add ``shingles`` to the rest."""

    def compute_probes(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], n)
        probes = [
            shingles[: 2 * int(bounds.spare(len(shingles))) + 1]
            for shingles in shingle_sets
        ]
        return [[*map(xxh3_128_digest, shingle_sets)], _to_list_array(probes)]

    def compute_shingles(batch: pa.RecordBatch) -> list:
        return [_to_list_array(build_shingle_sets(batch["text"], n))]

    unshared_counts = (
        annotate(
            texts.drop("key"),
            compute_probes,
            "signature binary, probe array<long>",
            drop=["text"],
        )
        .select(xxhash64("signature").alias("holder"), "probe")
        .select("holder", explode("probe").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter("holder = last_holder")
        .groupBy("holder")
        .agg(count("*").alias("n_private"))
    )
    size = col("size")
    n_unshared = coalesce("n_private", lit(0))
    candidates = settle(
        duplicate_groups.join(
            unshared_counts, xxhash64("signature") == col("holder"), "left"
        )
        .filter(bounds.may_link(2 * bounds.spare(size) + 1, size, n_unshared))
        .select("key", "node", "copies", "size")
    )
    candidate_texts = (
        bloom_semi_join(texts, candidates, "key")
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .drop("key")
    )
    return settle(
        annotate(
            candidate_texts, compute_shingles, "shingles array<long>", drop=["text"]
        )
    )


def _build_prefixes(candidates: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Build each row's ``prefix``: the shared shingles among its ``spare + 1`` rarest.

    Also adds ``label``, the blocking key. It is the minimum node that contains any of the prefix
    shingles, and is usually the same for near-duplicates.
    """
    entries = candidates.select("node", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("first")
    )
    rarest_first = sort_array(collect_list(struct("n", "shingle", "first")))
    n_unshared = col("size") - F.size("shared")
    prefix_length = (bounds.spare(col("size")) + 1 - n_unshared).cast("int")
    return (
        entries.join(settle(shingle_stats.filter("n > 1")), "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(candidates.select("node", "size"), "node")
        .filter(prefix_length > 0)
        .select("node", "size", F.slice("shared", 1, prefix_length).alias("rarest"))
        .selectExpr(
            "node",
            "size",
            "rarest.shingle AS prefix",
            "array_min(rarest.first) AS label",
        )
    )


@dataclass(frozen=True)
class _TiledProduct:
    """The product of ``rows`` with their transpose, limited to tiles that pass the prefix filter."""

    rows: DataFrame
    percent: int
    block_entries: int

    def all_links(self, prefixes: DataFrame) -> DataFrame:
        """Return tile links that count every link once, deriving clique links from clique size."""
        prefixes = settle(prefixes)
        cliques = self._cliques(prefixes)
        aggregations = F.sum("copies").alias("n"), F.min("node").alias("root")
        clique_links = cliques.join(
            settle(cliques.groupBy("crowd").agg(*aggregations)), "crowd"
        )
        relabelled = _relabel_dense_groups(
            prefixes.join(cliques.drop("copies"), "node", "left")
        )
        other_links = self._multiply(self._meetings(self._in_blocks(relabelled)))
        return other_links.union(
            clique_links.selectExpr("node", "n - copies AS n_links", "root")
        )

    def spanning_links(self, prefixes: DataFrame) -> DataFrame:
        """Return tile links with the same components as :meth:`all_links`, but inexact counts.

        Rows whose label overflows a block are partitioned into blocks by two different keys. The
        links within those blocks already connect most of a large group into one dense group
        (``crowd``), so only pairs that are not in the same dense group remain to be compared.
        """
        prefixes = settle(prefixes)
        oversized = prefixes.join(self._overflowing(prefixes, "label"), "label")
        replicated = oversized.selectExpr(
            "node", "size", "explode(array(label, prefix[0])) AS label"
        )
        diagonal_tiles = self._in_blocks(replicated, most_growth=1).selectExpr(
            "node",
            "block",
            f"{_NO_DENSE_GROUP} AS crowd",
            "block AS low",
            "block AS high",
        )
        initial_links = self._multiply(diagonal_tiles.distinct())

        roots = connected_components(
            initial_links.selectExpr("node", "root AS group").distinct()
        )
        with_roots = prefixes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        with_roots = settle(with_roots)
        dense_groups = self._overflowing(with_roots, "root").withColumn(
            "crowd", col("root")
        )
        relabelled = _relabel_dense_groups(
            with_roots.join(dense_groups, "root", "left")
        )
        return initial_links.union(
            self._multiply(self._meetings(self._in_blocks(relabelled)))
        )

    def _cliques(self, prefixes: DataFrame) -> DataFrame:
        """Return the central rows of each label that overflows a block, with the label as ``crowd``.

        A label's centre is the set of shingles that occur in more than half of its rows.
        """
        oversized = prefixes.join(self._overflowing(prefixes, "label"), "label")
        members = settle(
            oversized.selectExpr("node", "label AS crowd").join(self.rows, "node")
        )
        centres = settle(
            members.select("crowd", explode("shingles").alias("shingle"))
            .groupBy("crowd", "shingle")
            .agg(count("*").alias("n"))
            .join(members.groupBy("crowd").count(), "crowd")
            .filter("2 * n > count")
            .groupBy("crowd")
            .agg(collect_list("shingle").alias("centre"))
        )
        distance = expr(
            "size + size(centre) - 2 * size(array_intersect(shingles, centre))"
        )
        is_central = _JaccardBounds(self.percent).is_central(col("size"), distance)
        central_members = members.join(centres, "crowd").filter(is_central)
        return settle(central_members.select("node", "copies", "crowd"))

    def _overflowing(self, prefixes: DataFrame, group_col: str) -> DataFrame:
        """Return the values of ``group_col`` whose rows do not fit in one block."""
        weights = prefixes.groupBy(group_col).agg(_total_weight().alias("weight"))
        return settle(
            weights.filter(col("weight") > self.block_entries).select(group_col)
        )

    def _in_blocks(
        self, prefixes: DataFrame, most_growth: int = _MAX_GROWTH
    ) -> DataFrame:
        """Replace ``label`` with ``block``, hashing each label's rows into as few blocks as needed.

        A row may be replicated to every block of its label, so larger labels get larger blocks.
        """
        prefixes, metrics = save_with_metrics(settle, prefixes, weight=_total_weight())
        n_blocks = (metrics["weight"] or 0) // self.block_entries + 1
        load_factor = _total_weight() / self.block_entries
        n_parts = ceil(greatest(sqrt(load_factor), load_factor / most_growth)).alias(
            "n_parts"
        )
        part_counts = settle(prefixes.groupBy("label").agg(n_parts))
        salt = pmod(xxhash64("node", "label"), "n_parts")
        block = pmod(pmod(xxhash64("label"), n_blocks) + salt, n_blocks)
        return (
            prefixes.join(part_counts, "label")
            .withColumn("block", block)
            .drop("label", "n_parts")
        )

    def _meetings(self, blocked_prefixes: DataFrame) -> DataFrame:
        """Assign each ``node``, with its ``block``, to every tile (``low``, ``high``) that needs it."""
        entries = settle(blocked_prefixes).selectExpr(
            "node", "size", "block", "crowd", "explode(prefix) AS shingle"
        )
        location_cols = col("crowd").alias("other_crowd"), col("block").alias("other")
        inverted_index = settle(
            entries.groupBy("shingle", *location_cols).agg(
                count("*").alias("n"),
                F.min("size").alias("least"),
                F.max("size").alias("most"),
            )
        )
        ungrouped_matches = entries.filter(col("crowd") == _NO_DENSE_GROUP).join(
            inverted_index, "shingle"
        )
        # Join in two steps so a row is never paired with the many blocks of its own dense group.
        cross_group_matches = (
            entries.filter(col("crowd") != _NO_DENSE_GROUP)
            .join(
                settle(inverted_index.select("shingle", "other_crowd").distinct()),
                "shingle",
            )
            .filter("crowd != other_crowd")
            .join(inverted_index, ["shingle", "other_crowd"])
        )
        tile_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
        return settle(
            ungrouped_matches.unionByName(cross_group_matches)
            .filter("other != block OR other_crowd != crowd OR n > 1")
            .filter(
                f"100 * most >= {self.percent} * size AND 100 * size >= {self.percent} * least"
            )
            .selectExpr("node", "block", "crowd", *tile_exprs)
            .distinct()
        )

    def _multiply(self, tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(self.rows, "node").groupBy("low", "high")
        return per_tile(tiles, partial(_link_tile, self.percent))


def _relabel_dense_groups(prefixes: DataFrame) -> DataFrame:
    """Give each dense group (``crowd``) its own label, so the remaining rows fit in few blocks."""
    return prefixes.withColumns(
        {
            "label": coalesce(bitwise_not("crowd"), "label"),
            "crowd": coalesce("crowd", lit(_NO_DENSE_GROUP)),
        }
    )


def _total_weight() -> Column:
    return F.sum(col("size") + _ROW_OVERHEAD)


def _link_tile(percent: int, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("block")
    sizes, blocks, dense_groups = (
        tile[name].to_numpy() for name in ("size", "block", "crowd")
    )
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingles = tile["shingles"].combine_chunks()
    links = TileLinks(tile["node"].to_numpy(), tile["copies"].to_numpy())
    right = _to_column_major(shingles.take(high_rows))
    for chunk in np.array_split(
        low_rows, len(low_rows) * len(high_rows) // _PAIRS_PER_STEP + 1
    ):
        overlaps = _count_block_overlaps(
            _to_column_major(shingles.take(chunk)), right, len(chunk), len(high_rows)
        )
        margins = overlaps * np.int64(100 + percent)
        margins -= percent * sizes[high_rows]
        adjacency = (margins >= percent * sizes[chunk, None]) & (
            chunk[:, None] < high_rows
        )
        adjacency &= (dense_groups[chunk, None] != dense_groups[high_rows]) | (
            dense_groups[high_rows] == _NO_DENSE_GROUP
        )
        links.add_matrix(chunk, high_rows, adjacency)
    return links.table().filter(pc.field("n_links") > 0)


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return pairwise intersection sizes: one incidence matrix times the transpose of another.

    The product is accumulated by column, enumerating entry pairs for sparse columns and using
    matrix multiplication for dense ones.
    """
    return _count_block_overlaps(
        _to_column_major(left), _to_column_major(right), len(left), len(right)
    )


def _count_block_overlaps(
    left: tuple, right: tuple, n_left: int, n_right: int
) -> np.ndarray:
    (a_rows, *a_index), (b_rows, *b_index) = left, right
    _, *shared_columns = np.intersect1d(
        a_index[0], b_index[0], assume_unique=True, return_indices=True
    )
    a_start, a_count, b_start, b_count = (
        values[columns]
        for index, columns in zip((a_index, b_index), shared_columns)
        for values in index[1:]
    )
    overlaps = np.zeros((n_left, n_right), np.int32)
    pair_counts = a_count * b_count
    for chunk in _batch_by_cost(
        np.flatnonzero(pair_counts <= _DENSE_PAIRS_THRESHOLD),
        pair_counts,
        _PAIRS_PER_STEP,
    ):
        match_counts = np.repeat(b_count[chunk], a_count[chunk])
        flat_indices = np.repeat(
            a_rows[concat_ranges(a_start[chunk], a_count[chunk])] * n_right,
            match_counts,
        )
        flat_indices += b_rows[
            concat_ranges(np.repeat(b_start[chunk], a_count[chunk]), match_counts)
        ]
        np.add.at(overlaps.reshape(-1), flat_indices, np.int32(1))
    dense_columns = np.flatnonzero(pair_counts > _DENSE_PAIRS_THRESHOLD)
    for chunk in _batch_by_cost(
        dense_columns, np.ones_like(pair_counts), _COLUMNS_PER_STEP
    ):
        a = _to_dense_matrix(n_left, a_rows, a_start[chunk], a_count[chunk])
        b = _to_dense_matrix(n_right, b_rows, b_start[chunk], b_count[chunk])
        overlaps += (a @ b.T).astype(np.int32)
    return overlaps


def _to_column_major(block: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row indices in column order, and each column's shingle, offset and length."""
    shingles = block.flatten().to_numpy()
    order = np.argsort(shingles)
    columns, counts = np.unique(shingles[order], return_counts=True)
    return (
        pc.list_parent_indices(block).to_numpy()[order],
        columns,
        lengths_to_offsets(counts)[:-1],
        counts,
    )


def _batch_by_cost(
    columns: np.ndarray, costs: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    batch_ids = np.cumsum(costs[columns]) // limit
    return filter(len, np.split(columns, np.flatnonzero(np.diff(batch_ids)) + 1))


def _to_dense_matrix(
    n_rows: int, row_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(starts)), np.float32)
    matrix[
        row_indices[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(starts)), counts),
    ] = 1
    return matrix
