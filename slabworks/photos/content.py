"""Resolve the current photo for each URL and detect duplicate photo content.

Photos account for nearly all of the data volume, so jobs work on narrow columns that reference the
bytes by ``photo_id``. The bytes are joined last, and only for the rows that need them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when, xxhash64

from slabworks.functions.values import byte_count, is_non_empty, sha256
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.keyed import last_per_key
from slabworks.operators.sieve import bloom_semi_join, join_payloads
from slabworks.runtime import materialize_as_table
from slabworks.schemas import CARD_KEY
from slabworks.sources.web import body_if_ok


def extract_photo_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches with a non-empty URL. ``image_bytes`` is null unless ``has_photo`` is true."""
    fetches_with_url = fetches.filter(is_non_empty("image_url"))
    responses = fetches_with_url.select(
        "image_url", "fetch_id", body_if_ok("image_bytes")
    )
    return responses.withColumn("has_photo", col("image_bytes").isNotNull())


def get_active_fetches(photo_fetches: DataFrame) -> DataFrame:
    """Return each URL's latest row from :func:`extract_photo_fetches`, if that row has a photo.

    A failed fetch invalidates earlier photos for the same URL.
    """
    latest = last_per_key(photo_fetches, ["image_url"], ["fetch_id"])
    return latest.filter("has_photo").drop("has_photo", "fetch_id")


def get_current_photos(fetches: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return one row per URL with a current photo, adding ``derived_columns`` from its fetch.

    The derived columns are computed map-side, so the image bytes are never shuffled.
    """
    return get_active_fetches(
        extract_photo_fetches(fetches).withColumns(derived_columns).drop("image_bytes")
    )


def get_photo_ids(fetches: DataFrame) -> DataFrame:
    """Return the ``photo_id`` of each URL's current photo."""
    return get_current_photos(fetches, photo_id=col("fetch_id"))


def get_photo_contents(fetches: DataFrame) -> DataFrame:
    """Return the ``image_bytes`` for each ``photo_id``."""
    return fetches.select(col("fetch_id").alias("photo_id"), "image_bytes")


def with_photo_bytes(cards: DataFrame, contents: DataFrame) -> DataFrame:
    """Replace each card's ``photo_id`` with its ``image_bytes``, preserving nulls."""
    return join_payloads(cards, contents, "photo_id", spread_by=CARD_KEY).drop(
        "photo_id"
    )


def detach_photos(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cards with ``photo_id`` replacing ``image_bytes``, and an id-to-bytes lookup.

    Parquet stores a repeated photo once, so a small file can expand to gigabytes. One source card
    is therefore selected per photo, and nearly all duplicates are dropped during the scan.
    """
    photo_id = sha256("image_bytes")
    card_hash = xxhash64(*CARD_KEY)
    cards_with_ids = materialize_as_table(
        cards.withColumn("photo_id", photo_id).drop("image_bytes")
    )
    source_cards = cards_with_ids.groupBy("photo_id").agg(
        F.min(card_hash).alias("supplier")
    )
    contents = bloom_semi_join(
        cards.select(card_hash.alias("supplier"), "image_bytes"),
        source_cards,
        "supplier",
    )
    return cards_with_ids, contents.select(photo_id.alias("photo_id"), "image_bytes")


def compute_photo_digests(fetches: DataFrame) -> DataFrame:
    """Compute the size in bytes and SHA-256 digest of each URL's current photo."""
    return get_current_photos(
        fetches, n_bytes=byte_count("image_bytes"), sha256=sha256("image_bytes")
    )


def attach_photos(cards: DataFrame, photos: DataFrame) -> DataFrame:
    """Left-join ``cards`` to ``photos``, which must be unique on the join key ``image_url``."""
    return skew_aware_join(cards, photos, "image_url", "left", spread_by=CARD_KEY)


def find_duplicate_contents(digests: DataFrame) -> DataFrame:
    """Find photos served from multiple URLs and the bytes that deduplicating each would save."""
    return (
        digests.filter(col("n_bytes") > 0)
        .groupBy("sha256", "n_bytes")
        .agg(count("*").alias("n_urls"), F.min("image_url").alias("first_url"))
        .filter(col("n_urls") > 1)
        .withColumn("bytes_saved", col("n_bytes") * (col("n_urls") - 1))
    )


def find_changed_photos(fetches: DataFrame) -> DataFrame:
    """Find URLs whose first photo has since been ``replaced`` or ``withdrawn``.

    Colours and published copies derived from the first photo are stale.
    """
    response = struct("fetched_at", "status", "sha256")
    successful_fetch_id = when(col("sha256").isNotNull(), col("fetch_id"))
    return (
        fetches.filter(is_non_empty("image_url"))
        .withColumn("sha256", sha256(body_if_ok("image_bytes")))
        .groupBy("image_url")
        .agg(
            min_by(response, successful_fetch_id).alias("old"),
            max_by(response, "fetch_id").alias("new"),
        )
        .filter("old IS NOT NULL AND old.sha256 IS DISTINCT FROM new.sha256")
        .selectExpr(
            "image_url",
            "if(new.sha256 IS NULL, 'withdrawn', 'replaced') AS change",
            "old.fetched_at AS first_fetched_at",
            "old.sha256 AS first_sha256",
            "new.fetched_at AS last_fetched_at",
            "new.status AS last_status",
            "new.sha256 AS last_sha256",
        )
    )
