"""Queries over crawls and their listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when
from slabworks.crawl.monitoring import compute_field_coverage
from slabworks.crawl.snapshot import land_photos, take_snapshot
from slabworks.functions.links import site_name
from slabworks.functions.values import is_non_empty
from slabworks.runtime import materialize, new_scratch_path, repartition_if_small
from slabworks.schemas import CARD_KEY
from slabworks.sources.inputs import read_table, read_tables
from slabworks.sources.web import PAGE_KEY, LiveWeb, ReplayWebClient


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each distinct photo URL in the archived cards once, replaying recorded responses."""
    cards, image_blobs = read_tables(spark, data_dir, "raw_cards", "image_blobs")
    card_images = (
        cards.filter(is_non_empty("image_url"))
        .select(*CARD_KEY, "image_url")
        .distinct()
    )
    urls = materialize(
        card_images.groupBy("image_url").agg(count("*").alias("n_cards"))
    )
    fetches = land_photos(
        urls, ReplayWebClient(photos=image_blobs), new_scratch_path(spark, "photos")
    )
    outcome = (
        when(col("status").isNull(), "error")
        .when(col("n_bytes").isNull(), "no_content")
        .otherwise("ok")
    )
    return urls.join(fetches, "image_url").select(
        "image_url", "n_cards", "status", outcome.alias("outcome"), "n_bytes", "sha256"
    )


def crawl_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every crawl from recorded responses and return the requests each one needs."""
    crawls, pages, photos = read_tables(
        spark, data_dir, "crawls", "listing_pages", "image_blobs"
    )
    requests = take_snapshot(
        crawls, ReplayWebClient(pages, photos), new_scratch_path(spark, "snapshot")
    )
    return requests.filter("is_needed").drop("is_needed")


def live_crawl(
    spark: SparkSession, data_dir: str, client: LiveWeb = LiveWeb()
) -> DataFrame:
    """Crawl every listing over HTTP, save the responses and return the request log."""
    crawls = read_table(spark, data_dir, "crawls")
    return take_snapshot(crawls, client, new_scratch_path(spark, "snapshot"))
