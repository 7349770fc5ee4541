"""Price and stock time series derived from product observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    log,
    max_by,
    min_by,
    when,
)

from slabworks.catalog.offers import get_monthly_offers
from slabworks.functions.values import (
    truncate_to_month,
    null_to_empty,
    positive_or_null,
)
from slabworks.operators.keyed import hash_prefixed_keys, last_per_key
from slabworks.operators.sequences import (
    hour_block,
    with_adjacent_rows,
    with_running_aggregates,
)
from slabworks.runtime import materialize

_PRODUCT, _TIME = ["card_url"], ["date_received"]


def _with_adjacent_observations(observations: DataFrame, *columns: str) -> DataFrame:
    return with_adjacent_rows(
        observations, _PRODUCT, _TIME, hour_block("date_received"), columns
    )


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Collapse a product's consecutive observations at the same price into SCD Type 2 periods.

    Null counts as a distinct price. Each period ends when the next begins; the last is open-ended.
    """
    is_change = col("previous").isNull() | ~col("previous.price").eqNullSafe(
        col("price")
    )
    flagged = materialize(
        _with_adjacent_observations(observations, "price", "date_received").select(
            *_PRODUCT,
            *_TIME,
            "price",
            is_change.cast("int").alias("is_change"),
            col("next.date_received").alias("next_received"),
        )
    )
    with_period_ids = with_running_aggregates(
        flagged,
        _PRODUCT,
        _TIME,
        hour_block("date_received"),
        period=(F.sum, col("is_change")),
    )
    return (
        with_period_ids.groupBy(*_PRODUCT, "period")
        .agg(
            F.min("date_received").alias("valid_from"),
            max_by("next_received", "date_received").alias("valid_to"),
            min_by("price", "date_received").alias("price"),
            count("*").alias("n_sightings"),
        )
        .drop("period")
    )


def compute_chained_index(observations: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per stone type, with base 100.

    Each month's link ratio is the geometric mean of the price ratios of products observed in both
    that month and the previous one, so new and delisted products do not affect the index.
    """
    monthly_offers = get_monthly_offers(observations.filter(col("price") > 0))
    # These windows hold one row per calendar month, regardless of how often a product was observed.
    product_window = Window.partitionBy(*_PRODUCT).orderBy("month")
    stone_type_window = Window.partitionBy("stone_type").orderBy("month_start")
    is_matched = lag("month").over(product_window) == add_months("month", -1)
    log_change = when(is_matched, log("price") - log(lag("price").over(product_window)))
    return (
        monthly_offers.withColumn("change", log_change)
        .filter(col("change").isNotNull())
        .groupBy(
            null_to_empty("stone_type").alias("stone_type"),
            col("month").alias("month_start"),
        )
        .agg(count("*").alias("n_matched"), avg("change").alias("change"))
        .withColumn("link_ratio", exp("change"))
        .withColumn("index_value", 100 * exp(F.sum("change").over(stone_type_window)))
        .drop("change")
    )


def compute_stock_flows(observations: DataFrame) -> DataFrame:
    """Infer the area sold and restocked per site and month from changes in listed stock."""
    stock_observations = observations.filter(col("availability").isNotNull())
    previous = col("previous.availability")
    current = col("availability")
    return (
        _with_adjacent_observations(stock_observations, "availability")
        .filter(previous.isNotNull())
        .groupBy(
            null_to_empty("site_name").alias("site_name"),
            truncate_to_month("date_received").alias("month_start"),
        )
        .agg(
            count("*").alias("n_steps"),
            F.sum(greatest(previous - current, lit(0.0))).alias("sold_area"),
            F.sum(greatest(current - previous, lit(0.0))).alias("restocked_area"),
            count_if((previous > 0) & (current == 0)).alias("n_sold_out"),
        )
    )


def compute_month_end_stock(
    monthly_offers: DataFrame, months_valid: int = 3
) -> DataFrame:
    """Compute month-end stock by forward-filling each product's latest observation.

    ``monthly_offers`` holds the last observation of each ``month``, valid for ``months_valid``
    months including its own. The output ends with the month of the latest observation.
    """
    exploded = monthly_offers.withColumn("age", explode(lit(list(range(months_valid)))))
    forward_filled = exploded.withColumn(
        "month_end", last_day(add_months("month", "age"))
    )
    area = positive_or_null("availability")
    price = positive_or_null("price")
    totals = materialize(
        last_per_key(forward_filled, hash_prefixed_keys(*_PRODUCT, "month_end"), _TIME)
        .groupBy("month_end", null_to_empty("stone_type").alias("stone_type"))
        .agg(
            count("*").alias("n_products"),
            coalesce(F.sum(area), lit(0.0)).alias("stock_area"),
            coalesce(F.sum(area * price), lit(0.0)).alias("stock_value"),
            F.min("age").alias("age"),
        )
    )
    last_month = totals.filter(col("age") == 0).agg(F.max("month_end")).scalar()
    return totals.filter(col("month_end") <= last_month).drop("age")
