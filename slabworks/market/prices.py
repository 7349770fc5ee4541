"""Price analytics for current offers: aggregates, rankings, outliers and site price factors."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
)

from slabworks.functions.values import is_non_empty, null_to_empty, positive_or_null
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.ridge import fit_two_way_effects
from slabworks.operators.sequences import compute_exact_medians
from slabworks.runtime import materialize

ALL = "*"
SLAB_TYPE_KEY = ["stone_type", "color", "thickness"]

_DIMENSIONS = ["site_name", "stone_type", "color"]


def build_offer_cube(offers: DataFrame) -> DataFrame:
    """Build a cube of offer counts, exact price statistics and stock by site, stone type and color.

    A rolled-up dimension shows ``*`` and sets its bit in ``rolled_up``. All metrics are derived
    from one price histogram per group, so even the grand total stays a small group.
    """
    grouping_sets = [
        [*subset, "price"] for n in range(4) for subset in combinations(_DIMENSIONS, n)
    ]
    group_cols = ["rolled_up", *_DIMENSIONS]
    histogram = materialize(
        offers.fillna("", _DIMENSIONS)
        .withColumn("price", positive_or_null("price"))
        .groupingSets(grouping_sets, *_DIMENSIONS, "price")
        .agg(
            shiftright(grouping_id(), 1).cast("int").alias("rolled_up"),
            count("*").alias("count"),
            F.sum(positive_or_null("availability")).alias("stock"),
        )
        .fillna(ALL, _DIMENSIONS)
    )
    is_priced = col("price").isNotNull()
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("n_offers"),
        F.sum(when(is_priced, col("count")).otherwise(0)).alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        coalesce(F.sum("stock"), lit(0.0)).alias("total_stock"),
    )
    medians = compute_exact_medians(histogram.filter(is_priced), group_cols, "price")
    return totals.join(medians, group_cols, "left").selectExpr(
        *group_cols,
        "n_offers",
        "n_priced",
        "min_price",
        "lower_median / 2 + upper_median / 2 AS median_price",
        "max_price",
        "total_stock",
    )


def find_cheapest_offers(offers: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cheapest in-stock offers per slab type, breaking ties by higher stock.

    Spark applies the rank limit within each task before the shuffle, so even a heavily skewed slab
    type shuffles only a few rows per task.
    """
    price_window = Window.partitionBy(*SLAB_TYPE_KEY).orderBy(
        "price", desc("availability"), "card_url"
    )
    return (
        offers.filter("price > 0 AND availability > 0 AND thickness > 0")
        .filter(is_non_empty("stone_type") & is_non_empty("color"))
        .withColumn("price_rank", row_number().over(price_window))
        .filter(col("price_rank") <= top_n)
        .select(*SLAB_TYPE_KEY, "price_rank", "card_url", "price", "availability")
    )


def find_price_outliers(offers: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return offers priced more than ``factor`` times above or below their stone type's median."""
    priced = materialize(
        offers.filter(col("price") > 0).select(
            "card_url", null_to_empty("stone_type").alias("stone_type"), "price"
        )
    )
    medians = compute_exact_medians(
        priced.groupBy("stone_type", "price").count(), ["stone_type"], "price"
    )
    ratio = col("ratio")
    return (
        skew_aware_join(priced, medians, "stone_type", spread_by=["card_url"])
        .selectExpr(
            *priced.columns,
            "lower_median AS median_price",
            "price / lower_median AS ratio",
        )
        .withColumn(
            "direction", when(ratio > factor, "high").when(ratio < 1 / factor, "low")
        )
        .filter(col("direction").isNotNull())
    )


def estimate_site_price_factors(offers: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate each site's ``price_factor``, controlling for the slab types it sells.

    The ridge penalty shrinks sites and slab types with few offers towards the mean.
    """
    observations = offers.filter((col("price") > 0) & is_non_empty("site_name")).select(
        col("site_name").alias("a"),
        # Adding zero normalizes a thickness of -0.0 to 0.0.
        to_json(struct("stone_type", "color", col("thickness") + 0.0)).alias("b"),
        log("price").alias("y"),
    )
    site_effects = fit_two_way_effects(observations, penalty).filter(
        col("factor") == "a"
    )
    return site_effects.selectExpr(
        "level AS site_name", "n AS n_offers", "exp(effect) AS price_factor"
    )
