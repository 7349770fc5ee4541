"""Repair photos in the loaded catalog that were never uploaded, are missing or are empty."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, min_by, when

from slabworks.catalog.store import AnyCatalog
from slabworks.functions.links import extract_object_key, build_object_link
from slabworks.functions.values import byte_count, is_non_empty, sha256
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.shaping import add_batch_timestamp
from slabworks.operators.sieve import join_payloads
from slabworks.photos.content import get_current_photos, get_photo_contents
from slabworks.runtime import materialize_as_table
from slabworks.sources.object_store import ObjectStore, get_objects, put_objects
from slabworks.sources.tables import Table


def find_broken_links(
    images: DataFrame, stored_objects: DataFrame, link_base: str
) -> DataFrame:
    """Return rows with broken links, adding the ``problem`` and the ``object_key`` to upload to.

    The problem is ``no_link`` for a photo URL that was never published, and ``missing`` or
    ``empty`` for a link into the store. External links are ignored.
    """
    keyed_images = images.withColumn(
        "object_key", extract_object_key("image_link", link_base)
    )
    problem = when(col("size_bytes").isNull(), "missing").otherwise("empty")
    missing_or_empty = (
        keyed_images.dropna(subset=["object_key"])
        .join(stored_objects, "object_key", "left")
        .filter("coalesce(size_bytes, 0) = 0")
        .select(*images.columns, "object_key", problem.alias("problem"))
    )
    unlinked = images.filter(col("image_link").isNull() & is_non_empty("image_url"))
    new_key = format_string("images/%s.jpg", "id")
    return missing_or_empty.union(unlinked.select("*", new_key, lit("no_link")))


def repair_links(
    catalog: AnyCatalog,
    stored_objects: DataFrame,
    fetches: DataFrame,
    store: ObjectStore,
    output_dir: str,
) -> DataFrame:
    """Upload the photo for each broken link where available, and return each row's ``outcome``.

    The outcome is ``repaired`` (with the size and hash of the object as read back), ``no_photo``
    or ``failed``. If rows share an object key, the lowest id with a photo is used. Objects are
    written before the catalog is updated, so an interruption leaves no dangling links and a rerun
    completes the job. Writes ``repairs`` and an updated ``stored_objects`` table to ``output_dir``.
    """
    spark = stored_objects.sparkSession
    broken_links = materialize_as_table(
        find_broken_links(catalog.read()["images"], stored_objects, store.link_base)
    )
    photos = get_current_photos(
        fetches, photo_id=col("fetch_id"), size=byte_count("image_bytes")
    )
    source_photos = (
        skew_aware_join(
            broken_links, photos.filter("size > 0"), "image_url", spread_by=["id"]
        )
        .groupBy("object_key")
        .agg(min_by("photo_id", "id").alias("photo_id"))
    )
    objects = join_payloads(
        source_photos, get_photo_contents(fetches), "photo_id", spread_by=["object_key"]
    )
    upload_results = put_objects(
        objects.selectExpr("object_key", "image_bytes AS content"), store
    )
    upload_results = materialize_as_table(upload_results)
    uploaded = materialize_as_table(
        get_objects(upload_results.filter("error_text IS NULL"), store).select(
            "object_key",
            byte_count("content").alias("n_bytes"),
            sha256("content").alias("sha256"),
        )
    )

    is_repaired = col("n_bytes").isNotNull()
    outcome = when(is_repaired, "repaired").when(col("attempts") > 0, "failed")
    repaired_link = when(is_repaired, build_object_link("object_key", store.link_base))
    repairs = Table(spark, f"{output_dir}/repairs").replace(
        broken_links.join(upload_results, "object_key", "left")
        .join(uploaded, "object_key", "left")
        .withColumn("outcome", outcome.otherwise("no_photo"))
        .withColumn("image_link", coalesce(repaired_link, "image_link"))
        .select(
            "id", "problem", "object_key", "outcome", "image_link", "n_bytes", "sha256"
        )
    )
    catalog.upsert({"images": repairs.filter(is_repaired).select("id", "image_link")})
    new_objects = uploaded.selectExpr("object_key", "n_bytes AS size_bytes")
    unchanged_objects = stored_objects.join(uploaded, "object_key", "left_anti")
    inventory = unchanged_objects.unionByName(
        add_batch_timestamp(new_objects, column="stored_at")
    )
    Table(spark, f"{output_dir}/stored_objects").replace(inventory)
    return repairs
