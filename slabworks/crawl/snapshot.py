"""Crawl listings in parallel and write their pages and photos to landing tables.

All active crawls advance together in batches. The next requests are always derived from the saved
responses, so a restart resumes where the previous run stopped. Only rate-limited pages (HTTP 429)
are requested again.
"""

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    localtimestamp,
    pmod,
    xxhash64,
)

from slabworks.crawl.extraction import PRODUCT_CARDS, only_fields, parse_pages
from slabworks.crawl.pagination import crawl_stops, page_requests, with_stops
from slabworks.functions.charsets import FALLBACK_CHARSET
from slabworks.functions.markup import Layout
from slabworks.functions.values import byte_count, is_non_empty, sha256
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.keyed import last_per_key
from slabworks.operators.sequences import with_row_number
from slabworks.operators.shaping import require_columns, add_batch_timestamp
from slabworks.runtime import materialize, materialize_as_table, save_with_metrics
from slabworks.sources.tables import Table
from slabworks.sources.web import (
    PAGE_KEY,
    HTTP_TOO_MANY_REQUESTS,
    WebClient,
    decode_bodies,
)

log = logging.getLogger(__name__)

_SEED_COLUMNS = ["crawl_id", "base_url", "max_pages"]


def take_snapshot(
    crawls: DataFrame,
    client: WebClient,
    output_dir: str,
    layout: Layout = PRODUCT_CARDS,
    growth: int = 2,
) -> DataFrame:
    """Crawl the listings into ``output_dir`` and return the ``requests`` log.

    Writes the ``listing_pages``, ``image_blobs`` and ``crawls`` tables, which can serve as input to
    a refresh. ``crawls.finished_at`` records when each crawl first completed in this directory.

    Starting from one page, each batch multiplies the total pages requested by ``growth``. Long
    listings therefore need few batches, at the cost of some requests past the last page, which are
    logged with ``is_needed`` false. A growth of 1 fetches one page at a time with no over-fetching.
    Photos are fetched last, once per URL, and only for retained pages.
    """
    if growth < 1:
        raise ValueError("growth must be at least 1")
    spark = crawls.sparkSession
    seeds = require_columns(crawls, _SEED_COLUMNS, "crawls").select(*_SEED_COLUMNS)
    page_table = Table(spark, f"{output_dir}/listing_pages")
    stops = _land_pages(
        seeds, client, page_table, only_fields(layout, "image_url"), growth
    )

    pages = with_stops(_get_latest_pages(page_table), stops)
    crawl_images = materialize(
        pages.filter("is_kept")
        .select("crawl_id", explode("image_urls").alias("image_url"))
        .filter(is_non_empty("image_url"))
        .distinct()
    )
    photos = land_photos(
        crawl_images.select("image_url").distinct(), client, f"{output_dir}/image_blobs"
    )
    crawl_table = Table(spark, f"{output_dir}/crawls")
    crawl_table.append(
        add_batch_timestamp(
            _filter_new_rows(crawl_table, crawls, "crawl_id"), column="finished_at"
        )
    )

    outcome_columns = ["status", "n_bytes", "sha256"]
    is_needed = (col("page_no") <= col("stop_page")).alias("is_needed")
    page_log = pages.select(
        "crawl_id", lit("page").alias("kind"), "url", *outcome_columns, is_needed
    )
    photo_outcomes = photos.select("image_url", *outcome_columns)
    photo_fetches = skew_aware_join(
        crawl_images, photo_outcomes, "image_url", spread_by=["crawl_id"]
    )
    photo_log = photo_fetches.select(
        "crawl_id", lit("photo"), "image_url", *outcome_columns, lit(True)
    )
    return Table(spark, f"{output_dir}/requests").replace(page_log.union(photo_log))


def land_photos(urls: DataFrame, client: WebClient, path: str) -> DataFrame:
    """Fetch photos missing from the table at ``path`` and return the table. ``urls`` must be distinct."""
    table = Table(urls.sparkSession, path)
    requests = _with_fetch_ids(
        _filter_new_rows(table, urls.select("image_url"), "image_url")
    )
    table.append(
        client.get_photos(requests).withColumns(_build_fetch_metadata("image_bytes"))
    )
    return table.read()


def land_decoded_pages(
    responses: DataFrame, path: str, charset: str = FALLBACK_CHARSET
) -> DataFrame:
    """Decode raw page responses for card extraction and overwrite the table at ``path``."""
    return Table(responses.sparkSession, path).replace(
        decode_bodies(responses, charset)
    )


def _get_latest_pages(page_table: Table) -> DataFrame:
    return last_per_key(page_table.read().drop("html"), PAGE_KEY, ["fetch_id"])


def _filter_new_rows(table: Table, df: DataFrame, join_key: str) -> DataFrame:
    return df.join(table.read(), join_key, "left_anti") if table.exists() else df


def _land_pages(
    seeds: DataFrame, client: WebClient, table: Table, layout: Layout, growth: int
) -> DataFrame:
    """Append batches of pages until all crawls finish; return each crawl's stop page and reason."""

    def fetch_batch(active_crawls: DataFrame, growth: int = growth) -> None:
        last_page = least(
            (col("stop_page").cast("bigint") - 1) * growth + 1, "max_pages"
        )
        requests = page_requests(active_crawls, "stop_page", last_page).select(
            *PAGE_KEY, "url", "base_url"
        )
        table.append(
            parse_pages(
                client.get_pages(_with_fetch_ids(requests)), layout, keep_html=True
            )
            .withColumn("image_urls", array_distinct("cards.image_url"))
            .withColumns(
                {**_build_fetch_metadata("html"), "landed_at": localtimestamp()}
            )
            .drop("cards", "base_url")
        )

    if table.exists():
        throttled = _get_latest_pages(table).filter(
            col("status") == HTTP_TOO_MANY_REQUESTS
        )
        throttled = throttled.selectExpr("crawl_id", "page_no AS stop_page")
        fetch_batch(
            crawl_stops(_get_latest_pages(table))
            .join(throttled, throttled.columns)
            .join(seeds, "crawl_id"),
            1,
        )
    else:
        fetch_batch(seeds.withColumn("stop_page", lit(1)))
    is_active = expr("stop_reason = 'missing' AND stop_page <= max_pages")
    while True:
        progress = seeds.join(crawl_stops(_get_latest_pages(table)), "crawl_id", "left")
        stops = progress.fillna({"stop_page": 1, "stop_reason": "missing"})
        stops, metrics = save_with_metrics(
            materialize_as_table, stops, running=count_if(is_active)
        )
        if not metrics["running"]:
            return stops
        log.info("%d crawls go on", metrics["running"])
        fetch_batch(stops.filter(is_active))


def _with_fetch_ids(requests: DataFrame) -> DataFrame:
    """Assign sequential fetch IDs to distinct requests, offset by the current time in nanoseconds.

    Every request takes longer than a nanosecond, so IDs are unique and increase across batches
    and snapshots.
    """
    hash_bucket = pmod(xxhash64(*requests.columns), lit(4096))
    numbered = with_row_number(requests, [], requests.columns, hash_bucket)
    return numbered.withColumn("fetch_id", col("position") + time.time_ns()).drop(
        "position"
    )


def _build_fetch_metadata(body_column: str) -> dict[str, Column]:
    return {
        "fetched_at": localtimestamp(),
        "n_bytes": byte_count(body_column),
        "sha256": sha256(body_column),
    }
