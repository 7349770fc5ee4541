"""Queries that read, merge into or repair the catalog. Writes go to a copy in a new directory."""

from pyspark.sql import DataFrame, SparkSession

from slabworks.catalog import changes, repairs
from slabworks.catalog.offers import get_latest_offers, with_columns_of
from slabworks.runtime import new_scratch_path
from slabworks.schemas import WIDE_SCHEMA
from slabworks.sources.inputs import read_catalog, read_table, read_tables
from slabworks.sources.tables import Table


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer for each product, with all twelve columns."""
    tables = read_catalog(spark, data_dir)
    return (
        get_latest_offers(tables["main"])
        .transform(with_columns_of, tables["details"])
        .transform(with_columns_of, tables["images"])
        .select("id", *WIDE_SCHEMA.names)
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded row's effect on the main table and whether it overwrites newer data."""
    return changes.build_change_feed(
        *read_tables(spark, data_dir, "load_rows", "catalog_main")
    )


def merge_newer_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer rows from pending crawls into the current offers; return one row per product."""
    updates = read_table(spark, data_dir, "listing_rows", check=True)
    merged = changes.merge_newer(current_offers(spark, data_dir), updates)
    return Table(spark, new_scratch_path(spark, "products"), ["card_url"]).replace(
        merged
    )


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids missing from some of the three tables after a load failed between commits."""
    return repairs.find_incomplete_ids(read_catalog(spark, data_dir))


def reclassify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current keyword rules to the main table and return rows whose labels change."""
    main = read_table(spark, data_dir, "catalog_main", check=True)
    return repairs.reclassify(
        main, Table(spark, new_scratch_path(spark, "catalog_main"), ["id"])
    )
