"""Queries over the fetched photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabworks.cards.cleaning import deduplicate_cards, with_labels
from slabworks.functions.values import null_to_empty
from slabworks.photos import content
from slabworks.schemas import CARD_KEY
from slabworks.sources.inputs import read_table, read_tables


def _read_photo_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_blobs")


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 hash of the photo fetched from each card's image URL."""
    cards, fetches = read_tables(spark, data_dir, "raw_cards", "image_blobs")
    deduplicated_cards = deduplicate_cards(cards, "image_url")
    return content.attach_photos(
        deduplicated_cards, content.compute_photo_digests(fetches)
    ).select(
        *CARD_KEY,
        null_to_empty("image_url").alias("image_url"),
        "n_bytes",
        col("sha256").alias("image_sha256"),
    )


def duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos served from multiple URLs and the storage that deduplication would save."""
    return content.find_duplicate_contents(
        content.compute_photo_digests(_read_photo_fetches(spark, data_dir))
    )


def photo_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photo URLs whose current content differs from the first photo fetched."""
    return content.find_changed_photos(_read_photo_fetches(spark, data_dir))
