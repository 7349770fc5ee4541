"""Test that jobs shuffle only the photos they need, regardless of archive size."""

from datetime import datetime

import numpy as np
import pytest

from slabworks.cli import discover_queries
from slabworks.operators.sieve import bloom_semi_join
from tests.support.data import Data
from tests.support.pictures import make_photo_fetches
from tests.support.work import work_done

PHOTO_BYTES, N_PHOTOS, N_NEEDED = 100_000, 200, 10


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Random-byte photos with every fetch duplicated, plus rows that reference a few of them."""
    rng = np.random.default_rng(0)
    fetches = make_photo_fetches(
        **{f"u{n}": rng.bytes(PHOTO_BYTES) for n in range(N_PHOTOS)}
    )
    urls = [f"u{n}" for n in range(0, N_PHOTOS, N_PHOTOS // N_NEEDED)]
    rows = [
        {"crawl_id": "c", "ordinal": n, "href": u, "image_url": u}
        for n, u in enumerate(urls)
    ]
    card_template = (
        "<li><a title href={0}></a><div class=imgbox><img data-echo={0}></div></li>"
    )
    html = "<ul class=productlist>" + "".join(map(card_template.format, urls))
    page = {"fetch_id": 1, "crawl_id": "c", "page_no": 1, "status": 200, "html": html}
    tables = {
        "image_blobs": fetches * 2,
        "raw_cards": rows,
        "listing_rows": rows,
        "crawls": [
            {"crawl_id": "c", "origin": "o", "finished_at": datetime(2025, 1, 1)}
        ],
        "listing_pages": [page],
    }
    return Data.write(tmp_path_factory.mktemp("archive"), tables)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("stream_fill_color", 0),
        ("fetch_urls", 1),
    ],
)
def test_needed_photos_are_shuffled_at_most_once_per_job(
    spark, archive, shuffled_joins, monkeypatch, name, n_shuffles
):
    # Inflate size estimates so that no input is treated as small and repartitioned across cores.
    monkeypatch.setattr("slabworks.runtime.estimated_bytes", lambda df: 2**60)
    with work_done(spark) as metrics:
        assert (
            discover_queries()[name](spark, archive.folder).toArrow().num_rows
            >= N_NEEDED
        )
    assert n_shuffles < metrics.shuffled / (N_NEEDED * PHOTO_BYTES) < n_shuffles + 0.3


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000)
    filtered_df = bloom_semi_join(df, df.filter("id % 4 = 0"), "id")
    assert filtered_df.filter("id % 4 = 0").count() == 100_000
    assert filtered_df.count() < 100_100
