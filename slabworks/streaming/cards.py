"""Streaming jobs that clean raw cards and assign their colors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from slabworks.cards.cleaning import (
    NUMERIC_FIELDS,
    RAW_FIELDS,
    clean,
    first_cards,
    with_labels,
)
from slabworks.functions.values import is_non_empty
from slabworks.operators.keyed import once_per_key
from slabworks.photos.colors import (
    DOMINANT,
    color_measure,
    fill_colors,
    with_photo_color,
)
from slabworks.photos.content import extract_photo_fetches
from slabworks.photos.decoding import begin_measuring, finish_measuring
from slabworks.rules import DEFAULT_RULES, Rules
from slabworks.runtime import run_in_parallel, materialize_as_table
from slabworks.schemas import CARD_KEY
from slabworks.sources.tables import Table
from slabworks.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamHandle,
    start,
    write_changes,
)


def keep_first_cards(
    cards: DataFrame,
    folder: str,
    config: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> StreamHandle:
    """Maintain ``clean_cards``, keeping the first card in crawl order for each crawl and link."""
    table = Table(cards.sparkSession, f"{folder}/clean_cards", ["crawl_id", "href"])
    deduplicated = first_cards(cards.select(*CARD_KEY, *RAW_FIELDS).drop("image_url"))
    columns = [*CARD_KEY, "href", "name", "stone_type", "color", *NUMERIC_FIELDS]
    cleaned = clean(deduplicated, rules).select(*columns)
    return write_changes(cleaned, table, folder, config)


def maintain_card_colors(
    cards: DataFrame,
    fetches: DataFrame,
    folder: str,
    config: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> StreamHandle:
    """Maintain ``card_colors`` from separate card and photo streams.

    A stream-stream join could not retract a color when a newer fetch replaces a photo, and would
    put all cards sharing a placeholder image in one partition. Instead, the streams are unioned
    into one query. Cards that depend on a photo are indexed in a table, and each micro-batch
    assigns colors to its own cards and to the indexed cards whose photo analysis changed.
    """
    spark = cards.sparkSession
    colors = Table(spark, f"{folder}/card_colors", CARD_KEY)
    cards_by_photo = Table(spark, f"{folder}/cards_by_photo", looked_up_by="image_url")
    analyses = Table(spark, f"{folder}/photo_colors", looked_up_by="image_url")
    card_cols = [*CARD_KEY, "color", "image_url"]
    # Photos are measured on arrival. No state is needed, as the highest fetch id takes precedence.
    measure = color_measure(rules)
    combined_stream = once_per_key(
        with_labels(cards, rules).select(*card_cols), CARD_KEY
    ).unionByName(
        begin_measuring(extract_photo_fetches(fetches), measure, DOMINANT),
        allowMissingColumns=True,
    )

    def analyze_photos(partial_measurements: DataFrame) -> DataFrame:
        return with_photo_color(
            finish_measuring(partial_measurements, measure, DOMINANT), rules.palette
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = materialize_as_table(batch).withColumn("batch", lit(label))
        new_cards = batch.filter(col("fetch_id").isNull()).select(*card_cols, "batch")
        new_fetches = batch.filter(col("fetch_id").isNotNull()).drop(*CARD_KEY, "color")
        needs_photo = (col("color") == "") & is_non_empty("image_url")
        indexed_cards, new_analyses = run_in_parallel(
            spark,
            lambda: cards_by_photo.append(new_cards.filter(needs_photo), label),
            lambda: analyses.append(analyze_photos(new_fetches), label),
        )

        urls = (
            indexed_cards.select("image_url")
            .union(new_analyses.select("image_url"))
            .distinct()
        )
        is_prior_batch = col("batch") != label
        photos = materialize_as_table(
            _latest_analyses_with_changes(analyses.read(matching=urls), is_prior_batch)
        )
        cards_to_update = cards_by_photo.read(
            matching=photos.filter("is_changed").select("image_url")
        )
        affected = new_cards.unionByName(cards_to_update.filter(is_prior_batch))
        colored = fill_colors(affected, photos.filter("has_photo"))
        colors.append(colored.select(*CARD_KEY, "color", "color_source"), label)

    return start(
        combined_stream,
        process_batch,
        [colors, cards_by_photo, analyses],
        folder,
        config,
    )


def _latest_analyses_with_changes(
    analyses: DataFrame, is_prior_batch: Column
) -> DataFrame:
    """Return the latest analysis per URL, flagging whether it changed since prior batches.

    Placeholder images are fetched repeatedly. A refetch alone must not update all of their cards.
    """
    analysis = struct("has_photo", "photo_color")
    previous = max_by(analysis, when(is_prior_batch, col("fetch_id")))
    return (
        analyses.groupBy("image_url")
        .agg(max_by(analysis, "fetch_id").alias("latest"), previous.alias("before"))
        .selectExpr(
            "image_url", "latest.*", "latest IS DISTINCT FROM before AS is_changed"
        )
    )
