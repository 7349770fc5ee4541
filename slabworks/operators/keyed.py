"""Key-based deduplication and upserts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when, xxhash64

from slabworks.functions.values import ColumnOrName
from slabworks.operators.shaping import SchemaError, require_columns


def hash_prefixed_keys(*keys: str) -> list[ColumnOrName]:
    """Prefix the keys with their hash to speed up deduplication on URL keys.

    Spark sorts on a prefix of the first key, and URLs share a common prefix. The trade-off is that
    a subsequent join on the same keys needs another shuffle.
    """
    return [xxhash64(*keys), *keys]


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    key_columns = [key for key in keys if isinstance(key, str)]
    value_columns = [name for name in rows.columns if name not in key_columns]
    selected_row = selector(struct(*value_columns), struct(*order_by)).alias("_winner")
    grouped = rows.groupBy(*keys).agg(
        selected_row, *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return grouped.selectExpr(
        *[
            f"`{name}`" if name in key_columns else f"_winner.`{name}`"
            for name in rows.columns
        ],
        *aggregates,
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, with optional per-key ``aggregates``.

    Uses an aggregation instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle, and streaming DataFrames are supported. Null is a valid key.
    """
    return _select_row_per_key(rows, keys, order_by, min_by, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``. See :func:`first_per_key`."""
    return _select_row_per_key(rows, keys, order_by, max_by, aggregates)


def once_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping an arbitrary row. Rows with equal keys must be equivalent.

    In streaming queries, Spark shuffles all duplicates to one task before dropping any, so each
    Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("at", "min")]
            )
            yield batch.take(first_indices["at_min"].to_numpy())

    keys = list(keys)
    return (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    ).dropDuplicates(keys)


def upsert(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``source`` into ``target``, both unique on ``key``, and add an ``action`` column.

    Matched rows are ``updated``: source columns overwrite target values, even with null, and other
    columns are preserved. New keys are ``inserted``, and all other rows are ``untouched``.

    Uses a left join and an anti join because a full outer join cannot be broadcast. With a small
    source, only the target's keys are shuffled.
    """
    require_columns(source, [key], "the feed")
    if unknown_columns := [
        name for name in source.columns if name not in target.columns
    ]:
        raise SchemaError(
            f"the feed has columns that the table lacks: {', '.join(unknown_columns)}"
        )
    update_columns = [name for name in source.columns if name != key]
    source_rows = source.select(key, struct("*").alias("_line"))
    is_matched = col("_line").isNotNull()
    updates = {
        name: when(is_matched, col("_line")[name]).otherwise(col(name))
        for name in update_columns
    }
    existing_rows = (
        target.join(source_rows, key, "left")
        .withColumns(
            {**updates, "action": when(is_matched, "updated").otherwise("untouched")}
        )
        .select(*target.columns, "action")
    )
    inserted_rows = source.join(target.select(key), key, "left_anti").withColumn(
        "action", lit("inserted")
    )
    return existing_rows.unionByName(inserted_rows, allowMissingColumns=True)
