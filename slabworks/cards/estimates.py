"""Approximate aggregates over the whole card archive, using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from slabworks.cards.cleaning import deduplicate_cards
from slabworks.functions.numbers import parse_number
from slabworks.functions.values import is_non_empty, truncate_to_month
from slabworks.functions.words import classify
from slabworks.rules import DEFAULT_RULES, Rules

# 2^14 registers give a standard error under 1% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 1_000
_MAX_TRACKED_URLS = 1_024


def _with_origin(crawl_aggregates: DataFrame, crawls: DataFrame) -> DataFrame:
    """Join ``origin`` onto per-crawl aggregates. Pre-aggregating avoids shuffling raw cards."""
    return crawl_aggregates.join(crawls.select("crawl_id", "origin"), "crawl_id")


def build_product_sketches(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of product links for each origin and month (``period``)."""
    # Hash links first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("href"), _HLL_LG_CONFIG_K)
    return (
        cards.filter(col("href").isNotNull())
        .groupBy("crawl_id", truncate_to_month("scraped_at").alias("month"))
        .agg(sketch.alias("sketch"))
        .transform(_with_origin, crawls)
        .groupBy("origin", date_format("month", "yyyy-MM").alias("period"))
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_product_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each origin's distinct products from sketches, by period and in total (``all``)."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("origin", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_products"))
    )


def estimate_price_quantiles(
    cards: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of asking prices per stone type and month."""
    derived_columns = {
        "stone_type": classify("name", rules.stone_types),
        "month_start": truncate_to_month("scraped_at"),
        "price": parse_number("price_raw"),
    }
    price = when(col("price") > 0, col("price"))
    quantiles = percentile_approx(price, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        deduplicate_cards(cards.withColumns(derived_columns), *derived_columns)
        .groupBy("stone_type", "month_start")
        .agg(
            count(price).alias("n_prices"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
        )
        .filter(col("n_prices") > 0)
    )


def find_frequent_photos(
    cards: DataFrame, crawls: DataFrame, min_share: float = 0.025
) -> DataFrame:
    """Find likely placeholders: photo URLs on roughly ``min_share`` or more of an origin's cards.

    A frequent-items sketch counts them in one pass, with an error within 0.2% of the origin's cards.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError("the share must lie between 0.005 and 1")
    sketch = expr(f"approx_top_k_accumulate(image_url, {_MAX_TRACKED_URLS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_URLS})")
    return (
        cards.filter(is_non_empty("image_url"))
        .groupBy("crawl_id")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .transform(_with_origin, crawls)
        .groupBy("origin")
        .agg(F.sum("n_rows").alias("n_rows"), merged_sketch.alias("sketch"))
        .withColumn(
            "leaders", expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
        )
        .select("origin", "n_rows", inline("leaders").alias("image_url", "n_estimated"))
        .filter(col("n_estimated") >= min_share * col("n_rows"))
        .select("origin", "image_url", "n_rows", "n_estimated")
    )
