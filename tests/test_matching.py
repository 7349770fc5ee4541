"""Test photo matching against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from slabworks.matching import queries
from tests.support import brute_force
from tests.support.data import (
    Data,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.pictures import make_photo_fetches, make_solid_png


def fingerprint(samples) -> str:
    blocks = Counter()
    for j in range(32):
        for i in range(32):
            blocks[j // 4, i // 4] += sum(samples[(j + 9) * 50 + i + 9][:3])
    return "".join(
        str(int(64 * blocks[key] > blocks.total())) for key in sorted(blocks)
    )


def test_near_duplicate_photos(spark, data):
    hashes = {
        url: fingerprint(p["samples"])
        for url, p in brute_force.readable_photos(data).items()
    }
    codes = {url: int(bits, 2) for url, bits in hashes.items() if "1" in bits}
    expected = []
    for url, code in codes.items():
        candidates = [
            ((code ^ codes[other]).bit_count(), other)
            for other in codes
            if other != url
        ]
        if matches := sorted(match for match in candidates if match[0] <= 3):
            closest = {"n_differences": matches[0][0], "closest_url": matches[0][1]}
            expected.append(
                {
                    "image_url": url,
                    "fingerprint": hashes[url],
                    "n_matches": len(matches),
                }
                | closest
            )
    assert_same_rows(queries.near_duplicate_photos(spark, data.folder), expected)


def test_similar_photos(spark, data):
    samples = {
        u: np.array(p["samples"])[:, :3]
        for u, p in brute_force.readable_photos(data).items()
    }
    features = np.array(
        [[*rgb.mean(axis=0), *rgb.std(axis=0)] for rgb in samples.values()]
    )
    rows_by_url = brute_force.group_rows(
        collect_dicts(queries.similar_photos(spark, data.folder)), "image_url"
    )
    assert rows_by_url.keys() == samples.keys()
    n_correct = 0
    for url, vector in zip(samples, features):
        distances = dict(zip(samples, np.linalg.norm(features - vector, axis=1)))
        del distances[url]
        rows = sorted(
            rows_by_url[url], key=lambda row: (row["distance"], row["similar_url"])
        )
        assert [row["similar_rank"] for row in rows] == [1, 2, 3, 4, 5]
        neighbours = {row["similar_url"]: row["distance"] for row in rows}
        assert len(neighbours) == 5 and neighbours == pytest.approx(
            {u: distances[u] for u in neighbours}, abs=1e-6
        )
        kth_distance = sorted(distances.values())[4]
        n_correct += sum(
            distance <= kth_distance + 1e-6 for distance in neighbours.values()
        )
    assert n_correct >= 0.97 * 5 * len(samples)


@pytest.mark.parametrize("shades", [[1], [1, 1], [1, 1, 2]])
def test_similar_photos_returns_all_pairs_for_small_inputs(spark, tmp_path, shades):
    images = {f"u{n}": make_solid_png(shade) for n, shade in enumerate(shades)}
    data = Data.write(tmp_path, {"image_blobs": make_photo_fetches(**images)})
    pairs_df = queries.similar_photos(spark, data.folder).select(
        "image_url", "similar_url"
    )
    assert collect_sorted_tuples(pairs_df) == [
        (a, b) for a in images for b in images if a != b
    ]
