"""Read offers from the catalog, which stores a row for each product seen in each crawl."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from slabworks.functions.values import is_non_empty, truncate_to_month
from slabworks.operators.keyed import hash_prefixed_keys, last_per_key
from slabworks.operators.shaping import non_finite_to_null

_OBSERVATION_COLUMNS = ["id", "card_url", "date_received"]


def _select_rows_with_url(main: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    projected = main.select(*_OBSERVATION_COLUMNS, *columns) if columns else main
    return non_finite_to_null(projected.filter(is_non_empty("card_url")))


def get_observations(main: DataFrame, *columns: str) -> DataFrame:
    """Return one row per product and timestamp, limited to the keys and ``columns`` if given.

    Rows without a URL are dropped. If a crawl loaded a row twice, the highest id is kept.
    """
    return last_per_key(
        _select_rows_with_url(main, columns),
        hash_prefixed_keys("card_url", "date_received"),
        ["id"],
    )


def get_monthly_offers(main: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest observation in each calendar ``month``."""
    rows = _select_rows_with_url(main, columns).withColumn(
        "month", truncate_to_month("date_received")
    )
    return last_per_key(
        rows, hash_prefixed_keys("card_url", "month"), ["date_received", "id"]
    )


def get_latest_offers(main: DataFrame, *columns: str) -> DataFrame:
    """Return each product's latest observation, without forward-filling missing values."""
    return last_per_key(
        _select_rows_with_url(main, columns),
        hash_prefixed_keys("card_url"),
        ["date_received", "id"],
    )


def with_columns_of(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of another catalog table with a left join on ``id``."""
    return rows.join(non_finite_to_null(table), "id", "left")


def join_tables_on_id(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join the tables on ``id``, adding ``in_{table}`` flags and their sum, ``n_tables``."""
    flags = [f"in_{name}" for name in tables]
    flagged_tables = [
        table.withColumn(flag, lit(True)) for flag, table in zip(flags, tables.values())
    ]
    return (
        reduce(lambda left, right: left.join(right, "id", "full"), flagged_tables)
        .fillna(False, flags)
        .withColumn("n_tables", expr(" + ".join(f"int({flag})" for flag in flags)))
    )
