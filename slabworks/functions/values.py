"""Column expressions for null handling, date truncation and content hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    octet_length,
    sha2,
    to_date,
    trunc,
    when,
    year,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Intended for filters: null input yields null."""
    return as_column(text) != ""


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), as_column(number))


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    number = as_column(number)
    return when((number > 0) & (number < float("inf")), number)


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the Monday on or before it."""
    return trunc(to_date(timestamp), "week")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour.

    Avoids ``date_trunc``, which converts via the session time zone and shifts hours in a DST gap.
    """
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), day(timestamp), hour(timestamp), zero, zero
    )


def sha256(content: ColumnOrName) -> Column:
    """Return the lowercase hex SHA-256 digest of binary data or UTF-8 text."""
    return sha2(content, 256)


def byte_count(content: ColumnOrName) -> Column:
    """Return the byte length of binary data or UTF-8 text as a bigint."""
    return octet_length(content).cast("bigint")
