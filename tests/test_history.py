"""Test product change tracking across crawls. All listings and cards are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest

from slabworks.cards import history
from tests.support.data import make_input_df, collect_sorted_tuples
from tests.support.work import count_shuffled_rows, work_done

# Position of the first crawl in a listing's second block.
BLOCK_BOUNDARY = 16_384


def time(minutes):
    return datetime(2025, 1, 1) + timedelta(minutes=minutes)


def crawl(crawl_id, minutes, base_url="shop"):
    return {
        "crawl_id": crawl_id,
        "base_url": base_url,
        "started_at": minutes and time(minutes),
    }


def card(crawl_id, ordinal, href, price=None):
    return {"crawl_id": crawl_id, "ordinal": ordinal, "href": href, "price_raw": price}


def tables(spark, cards, crawls):
    return make_input_df(spark, "raw_cards", cards), make_input_df(
        spark, "crawls", crawls
    )


def measure_shuffle_bytes(spark, build_df):
    with work_done(spark) as metrics:
        build_df().write.format("noop").mode("append").save()
    return metrics.shuffled


@pytest.fixture
def usual(spark):
    """20 listings with 10 crawls each; every crawl contains 90 of the listing's 100 products."""
    rng, cards, crawls = Random(0), [], []
    for listing in range(20):
        links = [f"/p/{rng.getrandbits(64):x}" for _ in range(100)]
        for n in range(1, 11):
            crawl_id = f"{rng.getrandbits(64):x}"
            crawls.append(crawl(crawl_id, n, f"https://example.com/slabs/{listing}"))
            for ordinal, href in enumerate(rng.sample(links, 90)):
                cards.append(card(crawl_id, ordinal, href, f"${rng.randrange(100)}"))
    return tables(spark, cards, crawls)


@pytest.fixture
def odd(spark):
    """Edge cases: null and empty values, duplicate cards and crawls, and unmatched crawl IDs."""
    crawls = [
        crawl("a", None),
        crawl("b", 1),
        crawl("b", 1),
        crawl("c", 2),
        crawl("unused", 3),
    ]
    crawls += [crawl("d", 4), crawl("e", 4), crawl("x", 1, None), crawl("y", 2, None)]
    cards = [card("a", 0, "p", "$1"), card("a", 0, "p", "$1"), card("a", 1, "")]
    cards += [card("b", 1, "p", "$9"), card("b", 0, "p", "ask"), card("b", 2, "", "")]
    cards += [
        card("c", 0, "p", "$9"),
        card("c", None, "p", "$2"),
        card("d", 0, None, "$3"),
    ]
    cards += [card("e", 0, "p", "$2"), card("x", 0, "p", "$4"), card("y", 0, "p", "$5")]
    cards += [card("unknown", 0, "p", "$6"), card(None, 0, "p", "$7")]
    return tables(spark, cards, crawls)


@pytest.fixture
def long_listing(spark):
    """Products that are added, removed or repriced at the boundary between two crawl blocks."""
    positions = range(1, BLOCK_BOUNDARY + 3)
    positions_by_href = {
        "always": positions,
        "before": [BLOCK_BOUNDARY - 1],
        "after": [1, BLOCK_BOUNDARY],
        "across": [1, BLOCK_BOUNDARY - 1, BLOCK_BOUNDARY, BLOCK_BOUNDARY + 2],
    }
    cards = [
        card(str(n), ordinal, href, "$1" if n < BLOCK_BOUNDARY else "$2")
        for ordinal, href in enumerate(positions_by_href)
        for n in positions_by_href[href]
    ]
    return tables(spark, cards, [crawl(str(n), n) for n in positions])


def test_crawl_diff_shuffles_cards_about_twice(spark, shuffled_joins, usual):
    projected_df = usual[0].select(
        "crawl_id", "ordinal", "href", "price_raw", "stock_raw"
    )
    baseline = measure_shuffle_bytes(spark, lambda: projected_df.repartition("href"))
    assert (
        measure_shuffle_bytes(spark, lambda: history.diff_consecutive_crawls(*usual))
        < 3 * baseline
    )


def test_crawl_diff_handles_edge_cases(odd):
    assert collect_sorted_tuples(history.diff_consecutive_crawls(*odd)) == [
        ("b", "p", "a", "changed", 1, None, None, None),
        ("c", "", "b", "removed", None, None, None, None),
        ("c", "p", "b", "changed", None, 2, None, None),
        ("d", "p", "c", "removed", 2, None, None, None),
        ("e", "p", "d", "added", None, 2, None, None),
        ("y", "p", "x", "changed", 4, 5, None, None),
    ]


def test_crawl_diff_compares_only_first_card_of_duplicated_link(spark, shuffled_joins):
    cards = [
        card(c, n, "#", f"${n + k}") for k, c in enumerate("ab") for n in range(5_000)
    ]
    changes_df = history.diff_consecutive_crawls(
        *tables(spark, cards, [crawl("a", 1), crawl("b", 2)])
    )
    assert collect_sorted_tuples(changes_df) == [
        ("b", "#", "a", "changed", 0, 1, None, None)
    ]


def test_crawl_diff_reports_changes_at_block_boundary_once(long_listing):
    changes_df = history.diff_consecutive_crawls(*long_listing).selectExpr(
        "href",
        "int(prev_crawl_id)",
        "int(crawl_id)",
        "change",
        "old_price",
        "new_price",
    )
    assert collect_sorted_tuples(changes_df) == [
        ("across", 1, 2, "removed", 1, None),
        ("across", BLOCK_BOUNDARY - 2, BLOCK_BOUNDARY - 1, "added", None, 1),
        ("across", BLOCK_BOUNDARY - 1, BLOCK_BOUNDARY, "changed", 1, 2),
        ("across", BLOCK_BOUNDARY, BLOCK_BOUNDARY + 1, "removed", 2, None),
        ("across", BLOCK_BOUNDARY + 1, BLOCK_BOUNDARY + 2, "added", None, 2),
        ("after", 1, 2, "removed", 1, None),
        ("after", BLOCK_BOUNDARY - 1, BLOCK_BOUNDARY, "added", None, 2),
        ("after", BLOCK_BOUNDARY, BLOCK_BOUNDARY + 1, "removed", 2, None),
        ("always", BLOCK_BOUNDARY - 1, BLOCK_BOUNDARY, "changed", 1, 2),
        ("before", BLOCK_BOUNDARY - 2, BLOCK_BOUNDARY - 1, "added", None, 1),
        ("before", BLOCK_BOUNDARY - 1, BLOCK_BOUNDARY, "removed", 1, None),
    ]


def test_listing_periods_shuffle_each_card_twice(spark, shuffled_joins, usual):
    assert (
        round(
            count_shuffled_rows(spark, lambda: history.find_listing_periods(*usual))
            / usual[0].count()
        )
        == 2
    )


def test_listing_periods_handle_edge_cases(odd):
    assert collect_sorted_tuples(history.find_listing_periods(*odd)) == [
        (None, "p", 1, time(1), time(2), 2, None),
        ("shop", "", 1, time(1), time(1), 3, time(2)),
        ("shop", "p", 1, time(2), time(2), 4, time(4)),
        ("shop", "p", 2, time(4), time(4), 1, None),
    ]


def test_listing_periods_count_duplicated_link_once_per_crawl(spark, shuffled_joins):
    cards = [card(c, n, "#") for c in "ab" for n in range(5_000)]
    periods_df = history.find_listing_periods(
        *tables(spark, cards, [crawl("a", 1), crawl("b", 2)])
    )
    assert collect_sorted_tuples(periods_df) == [
        ("shop", "#", 1, time(1), time(2), 2, None)
    ]


def test_listing_periods_are_merged_and_numbered_across_blocks(long_listing):
    assert collect_sorted_tuples(
        history.find_listing_periods(*long_listing).drop("base_url")
    ) == [
        ("across", 1, time(1), time(1), 1, time(2)),
        (
            "across",
            2,
            time(BLOCK_BOUNDARY - 1),
            time(BLOCK_BOUNDARY),
            2,
            time(BLOCK_BOUNDARY + 1),
        ),
        ("across", 3, time(BLOCK_BOUNDARY + 2), time(BLOCK_BOUNDARY + 2), 1, None),
        ("after", 1, time(1), time(1), 1, time(2)),
        (
            "after",
            2,
            time(BLOCK_BOUNDARY),
            time(BLOCK_BOUNDARY),
            1,
            time(BLOCK_BOUNDARY + 1),
        ),
        ("always", 1, time(1), time(BLOCK_BOUNDARY + 2), BLOCK_BOUNDARY + 2, None),
        (
            "before",
            1,
            time(BLOCK_BOUNDARY - 1),
            time(BLOCK_BOUNDARY - 1),
            1,
            time(BLOCK_BOUNDARY),
        ),
    ]


def test_listing_that_exactly_fills_one_block_has_no_extra_period(spark):
    positions = range(1, BLOCK_BOUNDARY)
    cards = [card(str(n), 0, "p") for n in positions]
    crawls = [crawl(str(n), n) for n in positions]
    periods_df = history.find_listing_periods(*tables(spark, cards, crawls))
    assert collect_sorted_tuples(periods_df) == [
        ("shop", "p", 1, time(1), time(BLOCK_BOUNDARY - 1), BLOCK_BOUNDARY - 1, None)
    ]
