"""Test market reports that have no SQL equivalent or need dedicated edge-case data."""

import random
from collections import Counter

import numpy as np
import pytest

from slabworks.market.queries import site_price_levels
from slabworks.market.rivals import find_closest_competitors
from tests.support import brute_force
from tests.support.data import assert_same_rows, make_df, collect_sorted_tuples


def test_site_price_levels_solve_normal_equations(spark, data):
    offers = [
        o
        for o in brute_force.current_offers(data)
        if (o["price"] or 0) > 0 and o["site_name"]
    ]
    pairs = [
        (o["site_name"], (o["stone_type"], o["color"], o["thickness"])) for o in offers
    ]
    level_index = {
        level: i for i, level in enumerate({level for pair in pairs for level in pair})
    }
    design = np.zeros((len(offers), len(level_index)))
    for row, pair in zip(design, pairs):
        row[[level_index[level] for level in pair]] = 1
    y = np.log([offer["price"] for offer in offers])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(level_index)), design.T @ (y - y.mean())
    )
    expected = [
        {
            "site_name": site,
            "n_offers": n,
            "price_factor": np.exp(effects[level_index[site]]),
        }
        for site, n in Counter(site for site, _ in pairs).items()
    ]
    assert_same_rows(site_price_levels(spark, data.folder), expected)


def test_closest_competitors_with_many_thicknesses_tied_prices_and_site_skew(spark):
    rng = random.Random(0)
    offers = [
        (
            f"u{n}",
            rng.choice("aaaaaaabc"),
            rng.choice([18.0, 20.0, rng.randint(1, 200) / 8, rng.uniform(15, 25)]),
            rng.choice([50.0, 50.01, float(rng.randint(30, 70)), rng.uniform(1, 99)]),
        )
        for n in range(700)
    ]
    expected = []
    for url, site, thickness, price in offers:
        competitors = [
            (-p, u)
            for u, s, t, p in offers
            if s != site and abs(t - thickness) <= 2 and p < price
        ]
        closest = (
            (min(competitors)[1], -min(competitors)[0]) if competitors else (None, None)
        )
        expected.append((url, price, len(competitors), *closest))
    df = make_df(
        spark,
        "card_url string, site_name string, thickness double, price double",
        offers,
    )
    result_df = find_closest_competitors(
        df.selectExpr("*", "'Оникс' AS stone_type", "'Белый' AS color")
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("tolerance", [2.0, 0.3])
def test_thickness_tolerance_boundary_matches_absolute_difference(spark, tolerance):
    thicknesses = [n / 10 for n in range(1, 301)]
    offers = [
        (f"{site}{t}", site, t, price)
        for site, price in zip("ab", (50, 40))
        for t in thicknesses
    ]
    df = make_df(
        spark,
        "card_url string, site_name string, thickness double, price double",
        offers,
    )
    result_df = find_closest_competitors(
        df.selectExpr("*", "'x' AS stone_type", "'y' AS color"), tolerance
    )
    assert dict(
        collect_sorted_tuples(
            result_df.filter("price = 50").select("card_url", "n_rivals")
        )
    ) == {
        f"a{t}": sum(abs(t - other) <= tolerance for other in thicknesses)
        for t in thicknesses
    }
