"""Track product changes between consecutive crawls of a listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    pmod,
    when,
    xxhash64,
)

from slabworks.cards.cleaning import first_cards, with_price_and_stock
from slabworks.operators.joins import ROWS_PER_SALT_BUCKET, skew_aware_join
from slabworks.operators.sequences import (
    count_block,
    hour_block,
    with_adjacent_rows,
    with_row_number,
    with_running_aggregates,
)
from slabworks.runtime import materialize_as_table
from slabworks.schemas import CARD_KEY

_CRAWL_ORDER = ["started_at", "crawl_id"]

# Partition observations by listing rather than by product, so a crawl's rows stay adjacent in the
# shuffle and their shared values compress well. Large listings are split into blocks of crawls and
# buckets of products.
_BUCKET_KEY = ["base_url", "block", "bucket"]


def _build_crawl_sequence(crawls: DataFrame, cards: DataFrame) -> DataFrame:
    """Return non-empty crawls with ``position``, ``previous`` and ``next`` within their listing.

    Also adds the listing's crawl and card counts as ``listing_crawls`` and ``listing_cards``.
    """
    card_counts = cards.groupBy("crawl_id").count()
    non_empty_crawls = materialize_as_table(
        crawls.select("base_url", *_CRAWL_ORDER).join(card_counts, "crawl_id")
    )
    listing_sizes = non_empty_crawls.groupBy("base_url").agg(
        count("*").alias("listing_crawls"), F.sum("count").alias("listing_cards")
    )
    numbered = with_row_number(
        non_empty_crawls, ["base_url"], _CRAWL_ORDER, hour_block("started_at")
    )
    sequence = with_adjacent_rows(
        numbered, ["base_url"], ["position"], count_block("position"), _CRAWL_ORDER
    )
    return skew_aware_join(
        sequence, listing_sizes, "base_url", "left", spread_by=["crawl_id"]
    )


def _over_product_window(window_function: Column) -> Column:
    """Apply a window function over each product's observations within a block, in crawl order."""
    return window_function.over(
        Window.partitionBy("href", *_BUCKET_KEY).orderBy("position", "ordinal")
    )


def _build_observations(
    cards: DataFrame, crawls: DataFrame, *value_columns: str, **crawl_columns: Column
) -> DataFrame:
    """Return each product's first card per crawl, with ``value_columns`` and ``crawl_columns``.

    ``was_listed`` and ``stays_listed`` flag whether the product appears in the previous and next
    crawl within the same ``block``, and each ``old_{name}`` holds the previous crawl's value. Each
    block also gets a copy of the crawl just before it, so consecutive crawls that span a block
    boundary can be compared in the later block.
    """
    sequence_columns = ["crawl_id", "base_url", "position", *crawl_columns]
    sequence = materialize_as_table(
        _build_crawl_sequence(crawls, cards)
        .withColumns(crawl_columns)
        .select(*sequence_columns, "listing_cards")
    )
    cards_with_href = cards.filter(col("href").isNotNull()).select(
        *CARD_KEY, *value_columns, "href"
    )
    position = col("position")
    blocks = F.sequence(count_block(position), count_block(position + 1))
    bucket = pmod(xxhash64("href"), ceil(col("listing_cards") / ROWS_PER_SALT_BUCKET))
    partitioned = (
        skew_aware_join(
            cards_with_href,
            sequence,
            "crawl_id",
            spread_by=["ordinal", "href"],
            thin=first_cards,
        )
        .withColumns({"block": explode(blocks), "bucket": bucket})
        .select(*sequence_columns, "block", "bucket", "ordinal", *value_columns, "href")
        .repartition(*_BUCKET_KEY)
    )
    # A large crawl yields a first card per salt bucket, so deduplicate across buckets.
    is_duplicate = _over_product_window(lag(position)).eqNullSafe(position)
    deduped = partitioned.withColumn("is_repeat", is_duplicate).filter("NOT is_repeat")
    was_listed = _over_product_window(lag(position)).eqNullSafe(position - 1)
    stays_listed = _over_product_window(lead(position)).eqNullSafe(position + 1)
    old_values = {
        f"old_{name}": when(was_listed, _over_product_window(lag(name)))
        for name in value_columns
    }
    return deduped.withColumns(
        {"was_listed": was_listed, "stays_listed": stays_listed, **old_values}
    )


def diff_consecutive_crawls(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return products ``added``, ``removed`` or ``changed`` since the listing's previous crawl.

    Each observation is compared with the previous one. If the product is missing from the next
    crawl, the observation also emits a ``removed`` row for that crawl.
    """
    value_columns = ["price", "availability"]
    adjacent_ids = {
        "prev_id": col("previous.crawl_id"),
        "next_id": col("next.crawl_id"),
    }
    changes = (
        _build_observations(
            with_price_and_stock(cards), crawls, *value_columns, **adjacent_ids
        )
        .selectExpr(
            "href",
            "block",
            """stack(
                2,
                position, crawl_id, prev_id, if(was_listed, 'changed', 'added'),
                    old_price, price, old_availability, availability,
                position + 1, next_id, crawl_id, if(stays_listed, NULL, 'removed'),
                    price, NULL, availability, NULL
            ) AS (
                position, crawl_id, prev_crawl_id, change,
                    old_price, new_price, old_availability, new_availability
            )""",
        )
        .filter(count_block("position") == col("block"))
        .dropna(subset=["crawl_id", "prev_crawl_id", "change"])
    )
    diff_columns = [
        f"{prefix}_{name}" for name in value_columns for prefix in ("old", "new")
    ]
    return changes.select(
        "crawl_id", "href", "prev_crawl_id", "change", *diff_columns
    ).filter(
        "change != 'changed' OR old_price IS DISTINCT FROM new_price "
        "OR old_availability IS DISTINCT FROM new_availability"
    )


def _find_block_runs(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Number each product's contiguous runs per block, spanning positions ``first`` to ``last``."""

    def get_run_end_value(name: str) -> Column:
        return when(col("stays_listed"), _over_product_window(lead(name))).otherwise(
            col(name)
        )

    boundaries = _build_observations(
        cards,
        crawls,
        started_at=col("started_at"),
        next_at=col("next.started_at"),
        is_only_block=count_block(col("listing_crawls") + 1).eqNullSafe(0),
    ).filter("NOT was_listed OR NOT stays_listed")
    run_columns = {
        "spell_no": _over_product_window(count_if(~col("was_listed"))),
        "first": col("position"),
        "last": get_run_end_value("position"),
        "first_seen": coalesce("started_at", get_run_end_value("started_at")),
        "last_seen": get_run_end_value("started_at"),
        "gone_at": get_run_end_value("next_at"),
    }
    run_starts = boundaries.withColumns(run_columns).filter("NOT was_listed")
    return run_starts.select("base_url", "href", "block", "is_only_block", *run_columns)


def find_listing_periods(cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Find each run of a listing's consecutive crawls that contain a product (gaps and islands).

    Runs are found and numbered within each block of crawls, reusing the existing partitioning. Only
    listings with several blocks are shuffled again, to merge and renumber runs across blocks.
    """
    product_key = ["base_url", "href"]
    runs = materialize_as_table(_find_block_runs(cards, crawls))
    # A run that starts before its block continues a period from the previous block.
    is_period_start = (count_block("first") == col("block")).cast("int")
    partial_runs = runs.filter("NOT is_only_block")
    renumbered = with_running_aggregates(
        partial_runs,
        product_key,
        ["first"],
        col("block"),
        spell_no=(F.sum, is_period_start),
    )
    merged_runs = renumbered.groupBy(*product_key, "spell_no").agg(
        *[F.min(name).alias(name) for name in ("first", "first_seen")],
        *[F.max(name).alias(name) for name in ("last", "last_seen")],
        max_by("gone_at", "last").alias("gone_at"),
    )
    periods = (
        runs.filter("is_only_block")
        .select(*merged_runs.columns)
        .unionByName(merged_runs)
    )
    return periods.select(
        *product_key,
        col("spell_no").cast("int").alias("spell_no"),
        "first_seen",
        "last_seen",
        (col("last") - col("first") + 1).alias("n_crawls"),
        "gone_at",
    )
