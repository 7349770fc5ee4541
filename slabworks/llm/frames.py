"""Shared Spark helpers for the operators: column handling, materialization and Arrow kernels."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slabworks.operators.sieve import bloom_semi_join, bloom_anti_join
from slabworks.runtime import materialize_as_table

# Kept small because a kernel's working memory is tens of times its input size.
SLICE_BYTES = 1 << 21

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted(name: str) -> str:
    """Quote a column name with backticks so it resolves even with special characters."""
    return "`" + name.replace("`", "``") + "`"


def columns_except(rows: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``rows`` not in ``excluded``, ignoring case as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in rows.columns if name.lower() not in excluded_lower]


def document_key() -> Column:
    """Build a composite key that identifies a document even if ids are null or non-unique.

    Only duplicate rows share a key. The same text under different ids gets different keys, which
    avoids hot keys in joins.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("version"))


def join_results(
    rows: DataFrame, join_key: Column, results: DataFrame, to_few: bool = False
) -> DataFrame:
    """Left-join ``results`` onto ``rows``, matching its ``key`` column against ``join_key``.

    If ``results`` is read from a table, adaptive execution splits any hot key. Set ``to_few`` when
    few rows match: a Bloom filter lets most others skip the shuffle, at the cost of a second scan.
    """
    result_cols = columns_except(results, "key")
    keyed = rows.select(join_key.alias("key"), struct("*").alias("row"))
    joined = (bloom_semi_join(keyed, results, "key") if to_few else keyed).join(
        results, "key", "left"
    )
    if to_few:
        joined = joined.unionByName(
            bloom_anti_join(keyed, results, "key"), allowMissingColumns=True
        )
    passthrough_cols = [
        col("row")[name].alias(name) for name in columns_except(rows, *result_cols)
    ]
    return joined.select(*passthrough_cols, *result_cols)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up the upstream shuffle files.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_as_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", scale: float = 1
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``scale * SLICE_BYTES`` bytes or list elements in column ``by``."""
    for batch in filter(len, batches):
        # Workers are reused, and Arrow would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        values = batch.column(by)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        offsets = [
            0,
            *(np.flatnonzero(np.diff(cumulative_sizes // (scale * SLICE_BYTES))) + 1),
            len(batch),
        ]
        for start, stop in zip(offsets, offsets[1:]):
            yield batch.slice(start, stop - start)


def annotate(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    by: str = "text",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``kernel`` to each batch slice."""
    input_cols = rows.columns
    kernel_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = columns_except(rows, *kernel_schema.names, *drop)
    # Rename columns by position, as Spark cannot pass names with dots or backticks to Python.
    renamed = rows.toDF(*map(str, range(len(input_cols))))
    schema = StructType(
        [
            *(renamed.schema[input_cols.index(name)] for name in passthrough_cols),
            *kernel_schema,
        ]
    )
    arrow_types = to_arrow_schema(kernel_schema).types

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            (batch.rename_columns(input_cols) for batch in batches), by
        ):
            results = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(kernel(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*map(batch.column, passthrough_cols), *results], schema.names
            )

    return renamed.mapInArrow(apply_kernel, schema).toDF(
        *passthrough_cols, *kernel_schema.names
    )
