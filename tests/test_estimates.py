"""Test that approximate queries over the card archive stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from slabworks.cards import queries
from slabworks.rules import STONE_TYPES
from tests.support import brute_force
from tests.support.data import Data, collect_dicts


@pytest.fixture(scope="module")
def archive(data, tmp_path_factory):
    """The standard test cards plus a synthetic crawl that exceeds every sketch's capacity."""
    rng = random.Random(0)
    synthetic_cards = [
        {
            "crawl_id": "large",
            "ordinal": n,
            "href": f"/p/{rng.randrange(50_000)}",
            "price_raw": f"${rng.expovariate(0.01):.2f}",
            "image_url": f"u{rng.choice([int(rng.paretovariate(1)), n])}",
            "scraped_at": datetime(2025, rng.randint(1, 2), 1),
        }
        for n in range(60_000)
    ]
    tables = {
        "raw_cards": data.rows("raw_cards") + synthetic_cards,
        "crawls": [*data.rows("crawls"), {"crawl_id": "large", "origin": "large"}],
    }
    return Data.write(tmp_path_factory.mktemp("archive"), tables)


def cards_with_origin(archive):
    origins = {crawl["crawl_id"]: crawl["origin"] for crawl in archive.rows("crawls")}
    return [
        (origins[c["crawl_id"]], c)
        for c in archive.rows("raw_cards")
        if c["crawl_id"] in origins
    ]


def test_approx_distinct_products(spark, archive):
    links = defaultdict(set)
    for origin, card in cards_with_origin(archive):
        for period in ("all", f"{card['scraped_at']:%Y-%m}") * (
            card["href"] is not None
        ):
            links[origin, period].add(card["href"])
    rows = collect_dicts(queries.approx_distinct_products(spark, archive.folder))
    exact_counts = {key: len(hrefs) for key, hrefs in links.items()}
    estimates = {(row["origin"], row["period"]): row["n_products"] for row in rows}
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_approx_price_quantiles(spark, archive):
    groups = defaultdict(list)
    for card in brute_force.deduplicate_cards(archive.rows("raw_cards")):
        if price := brute_force.parse_amount(card["price_raw"]):
            month = card["scraped_at"].date().replace(day=1)
            groups[brute_force.label(card["name"], STONE_TYPES), month].append(price)
    rows = collect_dicts(queries.approx_price_quantiles(spark, archive.folder))
    assert len(rows) == len(groups)
    for row in rows:
        prices = sorted(groups[row["stone_type"], row["month_start"]])
        n, tolerance = len(prices), 0.01 * len(prices) + 1
        assert row["n_prices"] == n and row["p10"] <= row["p50"] <= row["p90"]
        for q, price in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def test_approx_placeholder_photos(spark, archive):
    counts = defaultdict(Counter)
    for origin, card in cards_with_origin(archive):
        counts[origin].update(filter(None, [card["image_url"]]))
    rows = collect_dicts(queries.approx_placeholder_photos(spark, archive.folder))
    for row in rows:
        exact_count = counts[row["origin"]][row["image_url"]]
        total = counts[row["origin"]].total()
        assert row["n_rows"] == total and exact_count >= 0.02 * total
        assert abs(row["n_estimated"] - exact_count) <= 0.01 * total
    heavy_hitters = {
        (o, url)
        for o, c in counts.items()
        for url, n in c.most_common(34)
        if n >= 0.03 * c.total()
    }
    assert heavy_hitters <= {(row["origin"], row["image_url"]) for row in rows}
