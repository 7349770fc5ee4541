"""Streaming jobs over cleaned rows: photo publishing and price drop alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from slabworks.functions.values import is_non_empty, positive_or_null
from slabworks.operators.keyed import once_per_key
from slabworks.operators.sequences import count_block, hour_block, with_adjacent_rows
from slabworks.operators.sieve import bloom_semi_join
from slabworks.photos.content import attach_photos, get_photo_contents, get_photo_ids
from slabworks.publishing.uploads import Publisher
from slabworks.runtime import materialize, materialize_as_table
from slabworks.schemas import CARD_KEY
from slabworks.sources.tables import TOMBSTONE_COLUMN, Table
from slabworks.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamHandle,
    append_batch,
    start,
)


def publish_photos(
    rows: DataFrame,
    fetches: DataFrame,
    publisher: Publisher,
    folder: str,
    config: Pace = AVAILABLE_NOW,
) -> StreamHandle:
    """Upload the photos of incoming rows and append each row's outcome to ``manifest``.

    A batch whose manifest was committed is never uploaded again. Retrying an uncommitted batch is
    idempotent: it writes the same bytes to the same keys. Each batch shuffles only its own photos.
    """
    manifest = Table(rows.sparkSession, f"{folder}/manifest")
    photo_ids = materialize_as_table(get_photo_ids(fetches))
    contents = get_photo_contents(fetches)
    new_rows = once_per_key(rows.select(*CARD_KEY, "image_url", "image_link"), CARD_KEY)

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        with_photo_ids = attach_photos(
            batch, bloom_semi_join(photo_ids, batch, "image_url")
        )
        uploaded = publisher.upload_by_id(with_photo_ids, contents)
        manifest.append(
            uploaded.select(*CARD_KEY, "outcome", "image_link", "attempts"), label
        )

    return start(new_rows, process_batch, [manifest], folder, config)


def alert_on_price_drops(
    rows: DataFrame, folder: str, config: Pace = AVAILABLE_NOW
) -> StreamHandle:
    """Maintain ``price_alerts`` with the rows priced below their product's previous row.

    A late row is ordered into the product's history, where it can affect only its own alert and
    that of the next row. Each micro-batch therefore upserts or retracts only those alerts.
    """
    spark = rows.sparkSession
    alerts = Table(spark, f"{folder}/price_alerts", CARD_KEY)
    history = Table(spark, f"{folder}/prices_seen", looked_up_by="card_url")
    priced_rows = (
        rows.filter(is_non_empty("card_url") & positive_or_null("price").isNotNull())
        .select(*CARD_KEY, "card_url", "date_received", "price")
        .transform(once_per_key, CARD_KEY)
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        appended = append_batch(history, batch.withColumn("batch", lit(label)), label)
        ordered = with_adjacent_rows(
            history.read(matching=appended.select("card_url").distinct()),
            ["card_url"],
            ["date_received", *CARD_KEY],
            hour_block("date_received"),
            ["price", "date_received", "batch"],
            within=struct("date_received", "crawl_id", count_block("ordinal")),
        )
        is_price_drop = col("price") < col("previous.price")
        is_affected = when(col("batch") == label, is_price_drop).otherwise(
            col("previous.batch") == label
        )
        alert_updates = ordered.filter(is_affected).select(
            *priced_rows.columns,
            col("previous.price").alias("prev_price"),
            col("previous.date_received").alias("prev_date_received"),
            (~is_price_drop).alias(TOMBSTONE_COLUMN),
        )
        alerts.append(alert_updates, label)

    return start(priced_rows, process_batch, [alerts, history], folder, config)
