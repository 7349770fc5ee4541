"""Price and stock queries over the loaded catalog."""

from pyspark.sql import DataFrame, SparkSession

from slabworks.catalog.offers import (
    get_latest_offers,
    get_monthly_offers,
    get_observations,
    with_columns_of,
)
from slabworks.market import prices, rivals, trends
from slabworks.runtime import new_scratch_path
from slabworks.sources.inputs import read_table
from slabworks.sources.tables import Table


def _read_catalog_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_main")


def _read_detailed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    offers = get_latest_offers(
        _read_catalog_main(spark, data_dir), "site_name", "stone_type", "color", "price"
    )
    return with_columns_of(offers, read_table(spark, data_dir, "catalog_details"))


def _with_stock(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    stock = read_table(spark, data_dir, "catalog_details").select("id", "availability")
    return with_columns_of(df, stock).drop("id")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods."""
    periods = trends.build_price_periods(
        get_observations(_read_catalog_main(spark, data_dir), "price")
    )
    return Table(spark, new_scratch_path(spark, "price_history")).replace(periods)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chained monthly price index of matched products for each stone type."""
    return trends.compute_chained_index(
        get_observations(_read_catalog_main(spark, data_dir), "stone_type", "price")
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area sold and restocked per site and month."""
    observations = get_observations(_read_catalog_main(spark, data_dir), "site_name")
    return trends.compute_stock_flows(_with_stock(spark, data_dir, observations))


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and value of listed stock at each month end."""
    monthly_offers = get_monthly_offers(
        _read_catalog_main(spark, data_dir), "stone_type", "price"
    )
    return trends.compute_month_end_stock(_with_stock(spark, data_dir, monthly_offers))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current offers, prices and stock by every combination of site, stone type and color."""
    return prices.build_offer_cube(_read_detailed_offers(spark, data_dir))


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest in-stock offers for each stone type, color and thickness."""
    return prices.find_cheapest_offers(_read_detailed_offers(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current offers priced far from the median for their stone type."""
    return prices.find_price_outliers(
        get_latest_offers(_read_catalog_main(spark, data_dir), "stone_type", "price")
    )


def site_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's relative price level, adjusted for product mix."""
    return prices.estimate_site_price_factors(_read_detailed_offers(spark, data_dir))


def substitute_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, return the comparable slab on another site with the closest lower price."""
    return rivals.find_closest_competitors(_read_detailed_offers(spark, data_dir))
