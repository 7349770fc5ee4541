"""Exact near-duplicate detection for embeddings, using tiled matrix products of int8 codes.

A unit vector x is quantized to y = scale * codes, with error e = |x - y|. By Cauchy-Schwarz, the
cosine similarity of two vectors is within e1 + e2 + e1 * e2 of their quantized dot product. This
bound resolves nearly every pair, so only the quantized vectors are shuffled to the tiles.
Full-precision vectors are joined in only for pairs whose bounds straddle the threshold.

No pair is missed, but the cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from slabworks.llm.arrays import lengths_to_offsets, to_utf8_buffer
from slabworks.llm.frames import annotate, join_results, settle
from slabworks.llm.links import (
    TILE_LINKS_SCHEMA,
    TileLinks,
    group_duplicates,
    per_tile,
    with_components,
)

# Allows for double-precision rounding error when computing the bounds.
_ROUNDING_TOLERANCE = 1e-9
# Maximum number of int8 products that can be summed exactly in single precision.
_MAX_EXACT_TERMS = (1 << 24) // 127**2
_CELLS_PER_STEP = 1 << 20


def cluster_by_cosine(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Cluster rows by linking pairs whose ``embedding`` cosine similarity is >= ``threshold``.

    Adds ``n_links`` (the number of directly linked rows), ``component_id`` (the minimum ``vec_id``
    in the connected component) and ``kept`` (whether the row has that id). Vectors that are null,
    empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Identical vectors, including duplicate rows, are linked and compared
    only once. ``component_id`` is null only if every id in the component is null.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be over 0 and at most 1")
    is_valid = expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    distinct_vectors = group_duplicates(vectors.filter(is_valid), "embedding", "vec_id")
    # Use enough blocks that each fits in a task and every task gets a tile.
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(distinct_vectors.count() // block_rows + 1, isqrt(2 * n_partitions))
    blocked = distinct_vectors.withColumn("block", pmod(xxhash64("node"), n_blocks))
    quantized = annotate(
        blocked,
        _quantize_batch,
        "codes binary, scale double, error double",
        "embedding",
    )
    quantized = settle(quantized.withColumn("width", size("embedding")))

    other_block = explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))
    replicated = quantized.drop("embedding").withColumn("other", other_block)
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    screened = per_tile(
        replicated.withColumns(tile_keys).groupBy("width", *tile_keys),
        partial(_screen_tile, threshold),
        f"{TILE_LINKS_SCHEMA}, in_doubt boolean, low long, high long",
    )
    ambiguous = (
        screened.filter("in_doubt").select("node", *tile_keys).join(quantized, "node")
    )
    verified = per_tile(
        ambiguous.groupBy("width", *tile_keys), partial(_verify_tile, threshold)
    )
    links = screened.select(*verified.columns).union(verified).filter("n_links > 0")
    components = with_components(distinct_vectors, links)
    components = components.selectExpr("embedding AS key", "n_links", "component_id")
    return (
        join_results(vectors, col("embedding"), settle(components))
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _scale_embeddings(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled embedding values and each vector's dimension.

    Scaling each vector by a power of two preserves cosine similarity and keeps squares in range.
    """
    values = embeddings.flatten().to_numpy().astype(np.float64)
    dims = pc.list_value_length(embeddings).to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(dims)[:-1])
    )
    return np.ldexp(values, np.repeat(-exponents, dims)), dims


def _quantize_batch(batch: pa.RecordBatch) -> list:
    values, dims = _scale_embeddings(batch["embedding"])
    starts = lengths_to_offsets(dims)[:-1]
    normalized = values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), dims)
    scales = np.maximum.reduceat(np.abs(normalized), starts) / 127
    codes = np.rint(normalized / np.repeat(scales, dims))
    errors = np.sqrt(
        np.add.reduceat((normalized - codes * np.repeat(scales, dims)) ** 2, starts)
    )
    return [
        [vector.tobytes() for vector in np.split(codes.astype(np.int8), starts[1:])],
        scales,
        errors,
    ]


def _iter_candidate_pairs(
    threshold: float, tile: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of row index pairs whose similarity upper bound meets ``threshold``.

    Each chunk includes a mask of the pairs whose lower bound also meets it.
    """
    codes = (
        to_utf8_buffer(tile["codes"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
    )
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _MAX_EXACT_TERMS else np.float64
    )
    blocks, scales, errors = (
        tile[name].to_numpy() for name in ("block", "scale", "error")
    )
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    if not len(high_rows):
        return
    # Prefilter per row using the other block's maximum error and scale to keep the dense step cheap.
    min_estimate = (
        threshold
        - errors
        - (1 + errors) * errors[high_rows].max()
        - 2 * _ROUNDING_TOLERANCE
    )
    min_product = np.where(
        min_estimate > 0, min_estimate / (scales * scales[high_rows].max()) - 2, -np.inf
    )
    right_matrix = codes[high_rows].T
    chunk_size = _CELLS_PER_STEP // len(high_rows) + 1
    for rows in (
        low_rows[start : start + chunk_size]
        for start in range(0, len(low_rows), chunk_size)
    ):
        products = codes[rows] @ right_matrix
        flat_indices = np.flatnonzero(
            products >= min_product[rows, None].astype(codes.dtype)
        )
        left = rows[flat_indices // len(high_rows)]
        right = high_rows[flat_indices % len(high_rows)]
        estimates = products.reshape(-1)[flat_indices] * (scales[left] * scales[right])
        margins = (
            (errors[left] + errors[right])
            + errors[left] * errors[right]
            + _ROUNDING_TOLERANCE
        )
        is_unique_pair = (left < right) | (blocks[left] != blocks[right])
        is_candidate = is_unique_pair & (estimates + margins >= threshold)
        yield left[is_candidate], right[is_candidate], (
            estimates - margins >= threshold
        )[is_candidate]


def _screen_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the links confirmed by the quantized bounds, and flag vectors in ambiguous pairs."""
    links = TileLinks(tile["node"].to_numpy(), tile["copies"].to_numpy())
    is_ambiguous = np.zeros(len(tile), bool)
    for left, right, is_confirmed in _iter_candidate_pairs(threshold, tile):
        links.add(left[is_confirmed], right[is_confirmed])
        is_ambiguous[left[~is_confirmed]] = is_ambiguous[right[~is_confirmed]] = True
    result = links.table().append_column("in_doubt", pa.array(is_ambiguous))
    result = result.append_column("low", tile["low"]).append_column(
        "high", tile["high"]
    )
    return result.filter((pc.field("n_links") > 0) | pc.field("in_doubt"))


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Recompute the ambiguous pairs from the same bounds and verify them in full precision."""
    links = TileLinks(tile["node"].to_numpy(), tile["copies"].to_numpy())
    vectors = _scale_embeddings(tile["embedding"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    chunk_size = _CELLS_PER_STEP // vectors.shape[1] + 1
    for left, right, is_confirmed in _iter_candidate_pairs(threshold, tile):
        left = left[~is_confirmed]
        right = right[~is_confirmed]
        for start in range(0, len(left), chunk_size):
            a = left[start : start + chunk_size]
            b = right[start : start + chunk_size]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            )
            links.add(a[cosines >= threshold], b[cosines >= threshold])
    return links.table()
