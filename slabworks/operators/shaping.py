"""Schema validation, casting, batch timestamps, surrogate keys and table splitting."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, regexp_replace, sha2, to_json
from pyspark.sql.types import StructType

from slabworks.functions.values import empty_to_null, finite_or_null


class SchemaError(ValueError):
    """Raised when a table's columns do not match what a job expects."""


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "input"
) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing all missing columns."""
    existing = set(df.columns)
    if missing := [name for name in columns if name not in existing]:
        raise SchemaError(f"{label} lacks the columns: {', '.join(missing)}")
    return df


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = True
) -> DataFrame:
    """Reorder and cast columns to match ``schema``, dropping any extra columns.

    Missing columns and failed casts raise an error if ``strict`` is set, and become null otherwise.
    """
    if strict:
        require_columns(df, schema.names)
    input_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field):
        if input_types.get(field.name) == field.dataType:
            return field.name
        value = col(field.name) if field.name in input_types else lit(None)
        return (value.cast if strict else value.try_cast)(field.dataType).alias(
            field.name
        )

    return df.select(*map(cast_field, schema))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns, to match the catalog tables."""
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns.

    Early loads wrote NaN for missing values.
    """
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def add_batch_timestamp(
    df: DataFrame, batch_time: datetime | None = None, column: str = "date_received"
) -> DataFrame:
    """Prepend a constant timestamp column set to ``batch_time`` (default: the current UTC time)."""
    batch_time = batch_time or datetime.now(UTC)
    if batch_time.tzinfo:
        batch_time = batch_time.astimezone(UTC).replace(tzinfo=None)
    timestamp = lit(batch_time.isoformat(" ")).cast("timestamp_ntz")
    return df.drop(column).select(timestamp.alias(column), "*")


def assign_ids(df: DataFrame, key_columns: Sequence[str] | None) -> DataFrame:
    """Prepend a UUID-formatted surrogate key, ``id``.

    The id is a hash of ``key_columns``, so it is stable across task retries and reruns and can be
    used as an upsert key. If ``key_columns`` is ``None``, ids are random, so materialize the result
    before using it.
    """
    if key_columns is None:
        return df.select(expr("uuid()").alias("id"), "*")
    values = array(*[col(name).cast("string") for name in key_columns])
    digest = sha2(to_json(values), 256)
    formatted_id = regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
    return df.select(formatted_id.alias("id"), "*")


def split_tables(
    df: DataFrame, table_schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Project ``df`` onto each table's schema, validating all required columns up front."""
    return {
        name: conform_to_schema(df, schema) for name, schema in table_schemas.items()
    }
