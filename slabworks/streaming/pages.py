"""Streaming jobs over fetched listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slabworks.crawl.extraction import (
    PRODUCT_CARDS,
    cards_of,
    only_fields,
    parse_fetches,
)
from slabworks.crawl.monitoring import fetch_health
from slabworks.crawl.pagination import crawl_stops
from slabworks.functions.markup import Layout
from slabworks.operators.keyed import last_per_key, once_per_key
from slabworks.sources.tables import Table
from slabworks.sources.web import PAGE_KEY
from slabworks.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamHandle,
    append_batch,
    start,
    write_changes,
)


def append_cards(
    fetches: DataFrame,
    folder: str,
    config: Pace = AVAILABLE_NOW,
    layout: Layout = PRODUCT_CARDS,
) -> StreamHandle:
    """Append each fetch's cards to ``page_cards`` exactly once. State holds only fetch ids."""
    table = Table(fetches.sparkSession, f"{folder}/page_cards")
    cards = cards_of(once_per_key(parse_fetches(fetches, layout), ["fetch_id"]))
    page_cards = cards.select("fetch_id", "card_pos", *PAGE_KEY, *layout.fields)
    return write_changes(page_cards, table, folder, config)


def watch_fetch_health(
    fetches: DataFrame, folder: str, config: Pace = AVAILABLE_NOW
) -> StreamHandle:
    """Maintain hourly request metrics per host in ``fetch_health``. Late rows update their hour."""
    table = Table(
        fetches.sparkSession, f"{folder}/fetch_health", ["host", "hour_start"]
    )
    return write_changes(fetch_health(fetches), table, folder, config)


def follow_crawls(
    fetches: DataFrame,
    folder: str,
    config: Pace = AVAILABLE_NOW,
    layout: Layout = PRODUCT_CARDS,
) -> StreamHandle:
    """Maintain ``crawl_progress`` with each crawl's usable page count and stop reason.

    State is keyed by page rather than by crawl, so large crawls do not cause skew. Each
    micro-batch recomputes only the affected crawls, from their per-page counts.
    """
    spark = fetches.sparkSession
    progress = Table(spark, f"{folder}/crawl_progress", ["crawl_id"])
    page_counts = Table(
        spark, f"{folder}/page_counts", PAGE_KEY, looked_up_by="crawl_id"
    )
    parsed = parse_fetches(fetches, only_fields(layout)).drop("cards")
    changes = last_per_key(
        parsed, PAGE_KEY, ["fetch_id"], last_fetched_at=F.max("fetched_at")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        affected_crawls = (
            append_batch(page_counts, batch, label).select("crawl_id").distinct()
        )
        pages = page_counts.read(matching=affected_crawls)
        crawl_stats = pages.groupBy("crawl_id").agg(
            count("*").alias("pages_seen"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        stops = crawl_stops(pages).select(
            "crawl_id", "pages_kept", "cards_kept", "stop_page", "stop_reason"
        )
        progress.append(crawl_stats.join(stops, "crawl_id"), label)

    return start(changes, process_batch, [progress, page_counts], folder, config)
