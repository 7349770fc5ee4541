"""The single entry point for applying row-wise Python functions over Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Spark limits input batch size, but output can be far larger: a short URL may return a full photo.
_ROWS_PER_CHUNK = 500


def derive_columns(
    df: DataFrame,
    func: Callable[..., tuple | None],
    input_columns: Sequence[str],
    output_schema: StructType,
    drop: Sequence[str] = (),
    threads: int = 1,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``func`` to each row's ``input_columns``.

    A ``None`` result sets all new columns to null. List large inputs in ``drop`` to avoid sending
    them back to the JVM. Unlike a UDF, the function is never inlined into downstream filters, so
    it runs once per row. Increase ``threads`` for network-bound functions.
    """
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    schema = StructType([*passthrough_fields, *output_schema])
    passthrough_names = [field.name for field in passthrough_fields]
    result_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(offset, _ROWS_PER_CHUNK)
            for b in batches
            for offset in range(0, len(b), _ROWS_PER_CHUNK)
        )
        with ThreadPoolExecutor(threads) as pool:
            map_func = pool.map if threads > 1 else map
            for chunk in chunks:
                values = [chunk.column(name).to_pylist() for name in input_columns]
                results = pa.array(list(map_func(func, *values)), result_type).flatten()
                columns = [*map(chunk.column, passthrough_names), *results]
                yield from pa.Table.from_arrays(columns, schema.names).to_batches()

    return df.mapInArrow(process_batches, schema)
