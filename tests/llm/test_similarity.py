"""Tests for the Jaccard and cosine similarity joins against brute-force pairwise comparison."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from slabworks.llm.embeddings import _quantize_batch, cluster_by_cosine
from slabworks.llm.jaccard import count_overlaps
from slabworks.llm.links import per_tile
from tests.support.data import assert_same_rows, make_df


def compute_degrees_and_components(ids, adjacency):
    """Return each row's degree and the minimum id in its connected component."""
    adjacency = np.array(adjacency) & ~np.eye(len(ids), dtype=bool)
    labels, prev_labels = np.array(ids), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return [
        {"n_links": n, "component_id": c} for n, c in zip(adjacency.sum(axis=1), labels)
    ]


def brute_force_vector_dedup(rows, threshold=0.9):
    dim = max(len(vector or ()) for _, vector in rows)
    vectors = np.array(
        [v if len(v or ()) == dim else [0] * dim for _, v in rows], float
    )
    with np.errstate(invalid="ignore"):
        normalized = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    graph = compute_degrees_and_components(
        [i for i, _ in rows], normalized @ normalized.T >= threshold
    )
    return [
        g | {"vec_id": i, "kept": i == g["component_id"]}
        for g, (i, _) in zip(graph, rows)
    ]


def make_near_duplicates(words, n_copies):
    """Return copies of a text, each with one word replaced by a unique token."""
    positions = random.Random(0).choices(range(len(words)), k=n_copies)
    return [
        " ".join([*words[:pos], f"edit{n}", *words[pos + 1 :]])
        for n, pos in enumerate(positions)
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each matrix product sends to its tiles."""
    row_counts = []

    def per_tile_spy(tiles, kernel):
        row_counts.append(tiles.count().groupBy().sum("count").first()[0] or 0)
        return per_tile(tiles, kernel)

    monkeypatch.setattr("slabworks.llm.jaccard.per_tile", per_tile_spy)
    return row_counts


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    a, b = (
        rng.random((n_rows, 3_000)) < rng.random(3_000) ** 0.5 for n_rows in (90, 70)
    )
    sparse_blocks = (
        pa.array([np.flatnonzero(row) for row in block]) for block in (a, b)
    )
    assert np.array_equal(count_overlaps(*sparse_blocks), a.astype(int) @ b.T)


def test_cosine_clustering_handles_near_threshold_and_invalid_vectors(
    spark, shuffled_joins
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(4, 32)).repeat(150, axis=0)
    perturbed = centroids + rng.normal(size=centroids.shape) / 3
    vectors = (perturbed * rng.lognormal(0, 5, (600, 1))).tolist()
    angle_steps = np.arccos(0.9) + np.array([0, -1e-8, 1e-8, -1e-8, -1e-8, 1e-8])
    vectors += [
        [np.cos(angle), np.sin(angle), *[0.0] * 30] for angle in angle_steps.cumsum()
    ]
    vectors += [vectors[0]] * 200
    vectors += 2 * [
        None,
        [],
        [0.0] * 32,
        *([x, *vectors[1][1:]] for x in (None, np.nan, -np.inf)),
    ]
    vectors += [vectors[2][:31]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += rows[:3]
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    actual = cluster_by_cosine(df, block_rows=128).drop("embedding")
    assert_same_rows(actual, brute_force_vector_dedup(rows))


def test_quantization_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(0).standard_cauchy((300, 64))
    codes, scales, errors = _quantize_batch(
        pa.record_batch({"embedding": (vectors * 1e200).tolist()})
    )
    dequantized = (
        np.frombuffer(b"".join(codes), np.int8).reshape(vectors.shape) * scales[:, None]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    bounds = np.add.outer(errors, errors) + np.outer(errors, errors)
    assert (
        abs(normalized @ normalized.T - dequantized @ dequantized.T) <= bounds
    ).all() and bounds.max() < 0.05
