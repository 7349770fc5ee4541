"""Queries that replay stored tables through the streaming jobs in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from slabworks.runtime import new_scratch_path
from slabworks.schemas import WIDE_SCHEMA
from slabworks.sources.inputs import read_table
from slabworks.streaming import cards, loading, pages, rows
from slabworks.streaming.running import Pace, StreamHandle, replay

_EXPORT_BATCHES = 3


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[DataFrame, str, Pace], StreamHandle],
) -> DataFrame:
    stream, config = replay(read_table(spark, data_dir, table_name))
    return job(stream, new_scratch_path(spark, "stream"), config).finish()


def stream_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cards of every fetch exactly once as pages arrive."""
    return _replay_as_stream(spark, data_dir, "listing_pages", pages.append_cards)


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each crawl's usable page count and stop reason as pages arrive out of order."""
    return _replay_as_stream(spark, data_dir, "listing_pages", pages.follow_crawls)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page requests by host and hour to detect blocking and outages."""
    return _replay_as_stream(spark, data_dir, "listing_pages", pages.watch_fetch_health)


def stream_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned card per crawl and link from late, duplicate and out-of-order input."""
    return _replay_as_stream(spark, data_dir, "raw_cards", cards.keep_first_cards)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each row priced below the product's previous observation."""
    return _replay_as_stream(spark, data_dir, "listing_rows", rows.alert_on_price_drops)


def stream_fill_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's color from separate card and photo streams."""
    card_stream, config = replay(read_table(spark, data_dir, "raw_cards"))
    fetch_stream, _ = replay(read_table(spark, data_dir, "image_blobs"))
    return cards.maintain_card_colors(
        card_stream, fetch_stream, new_scratch_path(spark, "stream"), config
    ).finish()
