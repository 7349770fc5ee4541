"""Change data feed and timestamp-aware merge for incoming catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    lit,
    nanvl,
    struct,
    when,
)

from slabworks.functions.values import is_non_empty
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.keyed import last_per_key
from slabworks.operators.sequences import count_block, with_adjacent_rows
from slabworks.operators.shaping import blanks_to_null
from slabworks.schemas import WIDE_SCHEMA


def build_change_feed(updates: DataFrame, main: DataFrame) -> DataFrame:
    """Classify each incoming row's effect on ``main`` as ``insert``, ``update`` or ``unchanged``.

    Each row is compared with the previous incoming row for its id, falling back to the stored row.
    ``is_stale`` flags rows that overwrite newer data, which a plain upsert does silently.
    """
    tracked_columns = [name for name in main.columns if name != "id"]
    price = nanvl("price", lit(None))
    updates = (
        updates.select("line_id", "id", *tracked_columns)
        .withColumn("price", price)
        .distinct()
    )
    stored = main.withColumn("price", price).select(
        "id", struct(*tracked_columns).alias("stored")
    )
    ordered = with_adjacent_rows(
        updates, ["id"], ["line_id"], count_block("line_id"), tracked_columns
    )

    before = coalesce("previous", "stored")
    column_diffs = [
        when(~before[name].eqNullSafe(col(name)), name) for name in tracked_columns
    ]
    changed_columns = when(before.isNull(), "").otherwise(concat_ws(",", *column_diffs))
    action = (
        when(before.isNull(), "insert")
        .when(col("changed_columns") == "", "unchanged")
        .otherwise("update")
    )
    is_stale = coalesce(col("date_received") < before["date_received"], lit(False))
    return (
        skew_aware_join(ordered, stored, "id", "left", spread_by=["line_id"])
        .withColumn("changed_columns", changed_columns)
        .select(
            "line_id",
            "id",
            action.alias("action"),
            "changed_columns",
            is_stale.alias("is_stale"),
        )
    )


def merge_newer(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert crawled ``updates`` into a table with one row per product, only where they are newer.

    ``action`` is ``inserted``, ``updated``, ``untouched``, or ``stale`` for a late-arriving crawl.
    """
    offer = struct(*WIDE_SCHEMA.names)
    latest = last_per_key(
        updates.filter(is_non_empty("card_url")),
        ["card_url"],
        ["date_received", "crawl_id", bitwise_not("ordinal")],
    )
    source = blanks_to_null(latest).select("card_url", offer.alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "untouched")
        .when(col("new.date_received") > col("old.date_received"), "updated")
        .otherwise("stale")
    )
    merged_offer = when(action.isin("inserted", "updated"), col("new")).otherwise(
        col("old")
    )
    return (
        products.select("card_url", offer.alias("old"))
        .join(source, "card_url", "full")
        .select(action.alias("action"), merged_offer.alias("offer"))
        .select("action", "offer.*")
    )
