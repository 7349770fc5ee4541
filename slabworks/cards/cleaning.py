"""Transformations from raw cards to typed catalog rows. Each only adds or keeps columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from slabworks.functions.links import card_url, site_name
from slabworks.functions.numbers import parse_measure, parse_number
from slabworks.functions.values import is_non_empty, null_to_empty
from slabworks.functions.words import classify
from slabworks.operators.keyed import hash_prefixed_keys, first_per_key
from slabworks.rules import DEFAULT_RULES, Rules
from slabworks.schemas import CARD_KEY

RAW_FIELDS = ["href", "name", "stock_raw", "thickness_raw", "price_raw", "image_url"]
NUMERIC_FIELDS = ["availability", "thickness", "thickness_deviation", "price"]


def deduplicate_cards(cards: DataFrame, *columns: str) -> DataFrame:
    """Select the card key and ``columns``, dropping duplicates caused by redelivery."""
    return cards.select(*CARD_KEY, *columns).distinct()


def first_cards(
    cards: DataFrame, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the first card by ``ordinal`` for each link in each crawl.

    Null links form one group, so a crawl keeps one card without a link. Any ``within`` columns
    are added to the grouping key, so each subgroup keeps its own first card.
    """
    return first_per_key(
        cards,
        [*within, *hash_prefixed_keys("crawl_id", "href")],
        ["ordinal"],
        **aggregates
    )


def join_crawls(cards: DataFrame, crawls: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from each card's crawl, dropping cards with no matching crawl.

    ``crawls`` is a plain table, so adaptive query execution handles skew from very large crawls.
    """
    return cards.join(crawls.select("crawl_id", *columns), "crawl_id")


def with_links(cards: DataFrame) -> DataFrame:
    """Add ``card_url`` and ``site_name``, derived from ``origin`` and ``href``."""
    cards_with_url = cards.withColumn("card_url", card_url("origin", "href"))
    return cards_with_url.withColumn("site_name", site_name("card_url"))


def with_labels(cards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``stone_type`` and ``color`` from keywords in the name, or ``''`` if none match."""
    return cards.withColumns(
        {
            "stone_type": classify("name", rules.stone_types),
            "color": classify("name", rules.colors),
        }
    )


def with_price_and_stock(cards: DataFrame) -> DataFrame:
    """Add ``price`` and ``availability``, parsed from the raw text."""
    return cards.withColumns(
        {"price": parse_number("price_raw"), "availability": parse_number("stock_raw")}
    )


def with_thickness(cards: DataFrame) -> DataFrame:
    """Add ``thickness`` and ``thickness_deviation``, parsed from the raw text."""
    thickness, deviation = parse_measure("thickness_raw")
    return cards.withColumns({"thickness": thickness, "thickness_deviation": deviation})


def clean(cards: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive labels and numeric fields from each card's text, replacing null names with ``''``."""
    normalized = cards.withColumn("name", null_to_empty("name"))
    return with_thickness(with_price_and_stock(with_labels(normalized, rules)))


def summarize_offers(offers: DataFrame) -> DataFrame:
    """Aggregate offer counts, product counts and price statistics by stone type and colour."""
    return offers.groupBy("stone_type", "color").agg(
        count("*").alias("n_offers"),
        count_distinct(when(is_non_empty("card_url"), col("card_url"))).alias(
            "n_products"
        ),
        count("price").alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
    )
