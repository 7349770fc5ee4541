"""Find cheaper comparable offers on other sites without a pairwise self-join.

Comparable offers have the same stone type and color and a similar thickness. Each offer's thickness
range is decomposed into a few *bands*: dyadic intervals of 1, 2, 4, ... distinct thicknesses. Within
a band, one sweep in price order counts the cheaper offers and tracks the highest-priced of them.
"""

from math import ulp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asinh,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    struct,
    when,
)

from slabworks.functions.values import is_non_empty
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.sequences import ratio_block, with_running_aggregates
from slabworks.runtime import materialize_as_table

_GROUP_KEY = ["stone_type", "color"]
_SLAB_TYPE_KEY = [*_GROUP_KEY, "thickness"]
_BAND_KEY = [*_GROUP_KEY, "band"]
_PRICE_POINT_KEY = [*_SLAB_TYPE_KEY, "site_name", "price"]


def find_closest_competitors(offers: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Return each offer's number of cheaper competitors and the one closest in price.

    A competitor's thickness differs by at most ``tolerance`` mm. Price ties are broken by the
    smallest URL.
    """
    offers = materialize_as_table(
        offers.filter("price > 0 AND thickness > 0")
        .filter(
            is_non_empty("stone_type")
            & is_non_empty("color")
            & is_non_empty("site_name")
        )
        .select("card_url", *_PRICE_POINT_KEY)
    )
    price_points = offers.groupBy(*_PRICE_POINT_KEY).agg(
        count("*").alias("n"), F.min("card_url").alias("url")
    )
    bands = _build_thickness_bands(offers.select(*_SLAB_TYPE_KEY).distinct(), tolerance)
    events = skew_aware_join(
        price_points, bands, _SLAB_TYPE_KEY, spread_by=["site_name", "price"]
    )
    competitors = _sweep_price_events(materialize_as_table(events))
    return skew_aware_join(
        offers, competitors, _PRICE_POINT_KEY, spread_by=["card_url"]
    ).selectExpr(
        "card_url",
        "price",
        "n_rivals",
        "rival.url AS rival_url",
        "-rival.rank AS rival_price",
    )


def _build_thickness_bands(slab_types: DataFrame, tolerance: float) -> DataFrame:
    """Map each thickness to the bands it queries and the bands it belongs to (``is_rival``).

    A band is a segment tree node over the ranks of the group's thicknesses. A single sorted sweep
    over the thicknesses and the lower bounds of their tolerance ranges gives each thickness its
    rank and the half-open range ``[low, high)`` of ranks within tolerance.
    """
    is_own = col("is_own")
    thickness = col("thickness")
    # Floating-point differences are rounded, so a range extends half a ULP past the tolerance. The
    # float nearest that bound is the first inside or the last outside; the tolerance check decides.
    approx_bound = thickness - tolerance
    lower_bound = approx_bound + (
        thickness - approx_bound - tolerance - ulp(tolerance) / 2
    )
    tiebreaker = (
        when(is_own == 1, 0).when(thickness - col("at") <= tolerance, -1).otherwise(1)
    )
    events = slab_types.withColumn("is_own", explode(lit([0, 1]))).withColumn(
        "at", when(is_own == 1, thickness).otherwise(lower_bound)
    )
    running_counts = with_running_aggregates(
        events,
        _GROUP_KEY,
        ["at", tiebreaker, "thickness"],
        floor(asinh("at") * 200),
        n_passed=(F.sum, is_own),
        n_reaching=(F.sum, 1 - is_own),
    )
    ranks = materialize_as_table(
        running_counts.groupBy(*_SLAB_TYPE_KEY).agg(
            F.min("n_passed").alias("low"),
            (F.max("n_passed") - 1).alias("rank"),
            F.max("n_reaching").alias("high"),
        )
    )
    levels = ranks.selectExpr("*", "explode(sequence(0, 40)) AS level").selectExpr(
        "*", "-shiftright(-low, level) AS first", "shiftright(high, level) - 1 AS last"
    )
    # A node at either end of the range is needed if its sibling is out of range.
    boundary_nodes = expr(
        "array(if(first % 2 = 1, first, NULL), if(last % 2 = 0, last, NULL))"
    )
    node = explode(array_compact(boundary_nodes)).alias("node")
    query_nodes = levels.filter("first <= last").select(*_SLAB_TYPE_KEY, "level", node)
    member_nodes = levels.selectExpr(
        *_SLAB_TYPE_KEY, "level", "shiftright(rank, level) AS node"
    ).join(
        query_nodes.drop("thickness").distinct(),
        [*_GROUP_KEY, "level", "node"],
        "left_semi",
    )
    band = "node * 64 + level AS band"
    return query_nodes.selectExpr(*_SLAB_TYPE_KEY, band, "false AS is_rival").union(
        member_nodes.selectExpr(*_SLAB_TYPE_KEY, band, "true AS is_rival")
    )


def _sweep_price_events(events: DataFrame) -> DataFrame:
    """Compute ``n_rivals`` and the closest competitor (``rival``) for each price point.

    The closest cheaper offer is the most recent one in the sweep. If it is from the querying
    offer's own site, fall back to the most recent offer from a different site.
    """
    order = ["price", "is_rival", desc("url")]
    block = ratio_block("price")
    is_rival = col("is_rival")
    count_agg = F.sum, when(is_rival, col("n"))
    offer = struct((-col("price")).alias("rank"), "url", "site_name")
    other_site_best = when(col("best.site_name") != col("site_name"), col("best"))
    best_agg = F.min, when(is_rival, offer)
    fallback_agg = F.min, when(is_rival, other_site_best)

    running = with_running_aggregates(
        events,
        _BAND_KEY,
        order,
        block,
        inclusive=False,
        n_cheaper=count_agg,
        best=best_agg,
    )
    running = with_running_aggregates(
        materialize_as_table(running), _BAND_KEY, order, block, overtaken=fallback_agg
    )
    same_site_counts = with_running_aggregates(
        events, [*_BAND_KEY, "site_name"], order, block, n_cheaper=count_agg
    )
    deductions = same_site_counts.withColumn("n_cheaper", -col("n_cheaper"))
    return (
        running.withColumn("rival", coalesce(other_site_best, "overtaken"))
        .unionByName(deductions, allowMissingColumns=True)
        .filter(~is_rival)
        .groupBy(*_PRICE_POINT_KEY)
        .agg(
            coalesce(F.sum("n_cheaper"), lit(0)).alias("n_rivals"),
            F.min("rival").alias("rival"),
        )
    )
