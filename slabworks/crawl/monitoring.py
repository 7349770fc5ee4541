"""Crawl health metrics for detecting missing fields and failing hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from slabworks.functions.links import host
from slabworks.functions.values import truncate_to_hour, null_to_empty, truncate_to_week
from slabworks.operators.keyed import once_per_key
from slabworks.sources.web import HTTP_OK

BLOCKING_STATUSES = (403, 429)


def compute_field_coverage(
    cards: DataFrame, crawls: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count the cards where each field is null or empty, by origin and week.

    ``broke`` flags a week in which a field is missing from every card but was populated in the
    origin's previous crawled week. This suggests that a site redesign broke the selectors.
    """
    count_columns = ["n_cards", *fields]
    missing_counts = [
        count_if(null_to_empty(field) == "").alias(field) for field in fields
    ]
    weekly_counts = (
        cards.groupBy("crawl_id", truncate_to_week("fetched_at").alias("week_start"))
        .agg(count("*").alias("n_cards"), *missing_counts)
        .join(crawls.select("crawl_id", "origin"), "crawl_id")
        .groupBy("origin", "week_start")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .unpivot(
            ["origin", "week_start", "n_cards"], list(fields), "field", "n_missing"
        )
    )
    all_missing = col("n_missing") == col("n_cards")
    week_window = Window.partitionBy("origin", "field").orderBy("week_start")
    is_newly_missing = all_missing & ~lag(all_missing, default=True).over(week_window)
    return weekly_counts.select(
        "origin",
        "week_start",
        "field",
        "n_cards",
        "n_missing",
        is_newly_missing.alias("broke"),
    )


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Count page requests and their outcomes per host and hour, for batch or streaming input."""
    is_late = col("landed_at") > col("fetched_at") + expr("INTERVAL 1 HOUR")
    status = col("status")
    return (
        fetches.select(
            "fetch_id",
            "status",
            host("url").alias("host"),
            truncate_to_hour("fetched_at").alias("hour_start"),
            is_late.alias("is_late"),
        )
        .transform(once_per_key, ["fetch_id"])
        .groupBy("host", "hour_start")
        .agg(
            count("*").alias("n_fetches"),
            count_if(status == HTTP_OK).alias("n_ok"),
            count_if(status.isin(*BLOCKING_STATUSES)).alias("n_blocked"),
            count_if(status.isNull()).alias("n_errors"),
            count_if("is_late").alias("n_late"),
        )
    )
