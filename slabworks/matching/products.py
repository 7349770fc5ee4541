"""Product clustering and label propagation based on shared photos."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from slabworks.functions.values import is_non_empty
from slabworks.operators.graph import connected_components, find_nearest_sources
from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize, materialize_as_table

MAX_LINKS_PER_PHOTO = 30


def build_product_photo_edges(
    catalog_main: DataFrame,
    images: DataFrame,
    digests: DataFrame,
    max_links: int = MAX_LINKS_PER_PHOTO,
) -> DataFrame:
    """Build edges from product URLs (``node``) to photo content hashes (``group``).

    Photos are matched by content, regardless of image URL. Those used by more than ``max_links``
    products are dropped as placeholders; those used by only one are dropped as they connect nothing.
    """
    product_images = (
        catalog_main.filter(is_non_empty("card_url"))
        .join(images, "id")
        .select("card_url", "image_url")
    )
    content_hashes = digests.filter(col("n_bytes") > 0).select("image_url", "sha256")
    edges = materialize_as_table(
        skew_aware_join(
            product_images.distinct(),
            content_hashes,
            "image_url",
            spread_by=["card_url"],
        )
        .selectExpr("card_url AS node", "sha256 AS group")
        .distinct()
    )
    shared_photos = (
        edges.groupBy("group").count().filter(col("count").between(2, max_links))
    )
    return materialize(
        skew_aware_join(edges, shared_photos, "group", "left_semi", spread_by=["node"])
    )


def cluster_products(catalog_main: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each product URL with the smallest URL and the size of its connected component."""
    components = connected_components(edges).toDF("card_url", "cluster_url")
    cluster_sizes = components.groupBy("cluster_url").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = (
        catalog_main.filter(is_non_empty("card_url"))
        .select("card_url")
        .distinct()
        .join(components, "card_url", "left")
        .withColumn("cluster_url", coalesce("cluster_url", "card_url"))
    )
    with_sizes = skew_aware_join(
        assignments, cluster_sizes, "cluster_url", "left", spread_by=["card_url"]
    )
    return with_sizes.selectExpr(
        "card_url", "cluster_url", "coalesce(cluster_size, 1) AS cluster_size"
    )


def propagate_stone_types(offers: DataFrame, edges: DataFrame) -> DataFrame:
    """Infer the stone type of each unlabeled offer from the nearest labeled product in the graph."""
    offers = materialize(offers.select("card_url", "stone_type").fillna(""))
    labeled = offers.filter(is_non_empty("stone_type"))
    nearest_sources = find_nearest_sources(
        edges, labeled.selectExpr("card_url AS node")
    ).filter(col("hops") > 0)
    inferred = skew_aware_join(
        nearest_sources,
        labeled.toDF("source", "stone_type"),
        "source",
        spread_by=["node"],
    )
    return (
        offers.filter(col("stone_type") == "")
        .select("card_url")
        .join(inferred.withColumnRenamed("node", "card_url"), "card_url", "left")
        .selectExpr("card_url", "stone_type", "source AS source_url", "hops")
    )
