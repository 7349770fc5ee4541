"""Queries that train a model, save it to a new directory and score all rows with it."""

from pyspark.sql import DataFrame, SparkSession

from slabworks.cards.cleaning import deduplicate_cards, with_labels
from slabworks.catalog.offers import get_latest_offers, with_columns_of
from slabworks.learning import palette, photo_color, price, stone_type
from slabworks.learning.training import accuracy, train_and_score
from slabworks.runtime import materialize, new_scratch_path
from slabworks.sources.inputs import read_table, read_tables
from slabworks.sources.tables import Table


def learn_photo_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a colour for every photo, training on photos whose product name includes one."""
    cards, image_blobs = read_tables(spark, data_dir, "raw_cards", "image_blobs")
    labeled_cards = deduplicate_cards(with_labels(cards), "image_url", "color")
    examples = photo_color.build_examples(labeled_cards, image_blobs)
    output_dir = new_scratch_path(spark, "photo_color")
    return train_and_score(
        examples, photo_color.fit, photo_color.predict, accuracy(), output_dir
    )


def learn_stone_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a stone type for every product name from the trade names it contains."""
    examples = stone_type.examples(read_table(spark, data_dir, "catalog_main"))
    output_dir = new_scratch_path(spark, "stone_type")
    return train_and_score(
        examples, stone_type.fit, stone_type.predict, accuracy(), output_dir
    )


def learn_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every current offer, training on offers with a listed price."""
    catalog, details = read_tables(spark, data_dir, "catalog_main", "catalog_details")
    examples = price.examples(with_columns_of(get_latest_offers(catalog), details))
    output_dir = new_scratch_path(spark, "price")
    return train_and_score(
        examples, price.fit, price.predict, price.quality(), output_dir
    )
