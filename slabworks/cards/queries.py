"""Queries over the archive of raw product cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from slabworks.cards import audits, cleaning, estimates, history
from slabworks.cards.cleaning import deduplicate_cards
from slabworks.runtime import new_scratch_path, repartition_if_small
from slabworks.schemas import CARD_KEY
from slabworks.sources.inputs import read_table, read_tables
from slabworks.sources.tables import Table


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_cards")


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's full URL and the site name extracted from it."""
    cards, crawls = read_tables(spark, data_dir, "raw_cards", "crawls")
    cards_with_origin = cleaning.join_crawls(
        deduplicate_cards(cards, "href"), crawls, "origin"
    )
    return cleaning.with_links(cards_with_origin).select(
        *CARD_KEY, "card_url", "site_name"
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first card and the card count for each link in each crawl."""
    cards = deduplicate_cards(_read_cards(spark, data_dir), *cleaning.RAW_FIELDS)
    return cleaning.first_cards(cards, n_cards=count("*"))


def classify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card's stone type and colour from keywords in its name."""
    return deduplicate_cards(
        cleaning.with_labels(_read_cards(spark, data_dir)), "stone_type", "color"
    )


def parse_price_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price and stock as numbers."""
    cards = deduplicate_cards(_read_cards(spark, data_dir), "price_raw", "stock_raw")
    return cleaning.with_price_and_stock(cards).drop("price_raw", "stock_raw")


def parse_thickness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's thickness and its allowed deviation as numbers."""
    cards = deduplicate_cards(_read_cards(spark, data_dir), "thickness_raw")
    return cleaning.with_thickness(cards).drop("thickness_raw")


def misread_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price and stock values that were misparsed by concatenating digits."""
    return audits.find_misparsed_numbers(
        repartition_if_small(_read_cards(spark, data_dir))
    )


def unparsed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each text format that the number rules cannot parse."""
    return audits.count_unparsed_formats(
        repartition_if_small(_read_cards(spark, data_dir))
    )


def keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one keyword shadows another because of rule order."""
    return audits.find_shadowed_keywords(_read_cards(spark, data_dir))


def unclassified_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 words most typical of names with no stone type."""
    return audits.find_keyword_candidates(_read_cards(spark, data_dir))


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added, removed or changed between consecutive crawls of a listing."""
    return history.diff_consecutive_crawls(
        *read_tables(spark, data_dir, "raw_cards", "crawls")
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's listing periods, showing when it was delisted or relisted."""
    return history.find_listing_periods(
        *read_tables(spark, data_dir, "raw_cards", "crawls")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per site, by month and overall, from saved monthly sketches."""
    sketches = estimates.build_product_sketches(
        *read_tables(spark, data_dir, "raw_cards", "crawls")
    )
    return estimates.estimate_product_counts(
        Table(spark, new_scratch_path(spark, "sketches")).replace(sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 asking prices per stone type and month."""
    return estimates.estimate_price_quantiles(_read_cards(spark, data_dir))


def approx_placeholder_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's most frequent photo URLs, which are likely placeholders."""
    return estimates.find_frequent_photos(
        *read_tables(spark, data_dir, "raw_cards", "crawls")
    )
