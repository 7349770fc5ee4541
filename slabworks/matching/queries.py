"""Matching queries for products, product names and photos."""

from pyspark.sql import DataFrame, SparkSession

from slabworks.catalog.offers import get_latest_offers
from slabworks.matching import names, photos, products
from slabworks.photos.content import compute_photo_digests
from slabworks.sources.inputs import read_table, read_tables


def _load_product_photo_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, images, fetches = read_tables(
        spark, data_dir, "catalog_main", "catalog_images", "image_blobs"
    )
    return products.build_product_photo_edges(
        catalog, images, compute_photo_digests(fetches)
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product links for the same slab, using connected components over shared photos."""
    return products.cluster_products(
        read_table(spark, data_dir, "catalog_main"),
        _load_product_photo_edges(spark, data_dir),
    )


def spread_stone_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing stone types from the nearest labelled product in the shared-photo graph."""
    offers = get_latest_offers(
        read_table(spark, data_dir, "catalog_main"), "stone_type"
    )
    return products.propagate_stone_types(
        offers, _load_product_photo_edges(spark, data_dir)
    )


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product names whose word sets have a Jaccard similarity of at least 0.8."""
    return names.find_similar_names(read_table(spark, data_dir, "catalog_main"))


def near_duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos that resellers reuse at a different size or brightness."""
    return photos.find_near_duplicates(
        photos.compute_perceptual_hashes(read_table(spark, data_dir, "image_blobs"))
    )


def similar_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each photo's five nearest neighbours by colour and contrast."""
    return photos.find_similar_photos(
        photos.extract_color_features(read_table(spark, data_dir, "image_blobs"))
    )
