"""Helpers for writing input datasets, building test DataFrames and comparing results."""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slabworks.schemas import INPUT_SCHEMAS


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


@cache
def _read_parquet_rows(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


@dataclass(frozen=True)
class Data:
    """A directory of input tables stored as Parquet files."""

    path: Path

    @classmethod
    def write(cls, path: Path, tables: dict[str, list[dict]]) -> "Data":
        """Write all input tables; any missing from ``tables`` are written empty."""
        path.mkdir(exist_ok=True)
        for name in INPUT_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
            )
        return cls(path)

    @property
    def folder(self) -> str:
        return str(self.path)

    def rows(self, name: str) -> list[dict]:
        return _read_parquet_rows(self.path / f"{name}.parquet")


def make_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_input_df(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, value != value, 0 if value is None else value)
        for value in row
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert rows match on the columns of ``actual``, ignoring order, with a float tolerance."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    columns = list(actual[0]) if actual else []
    actual_counts, expected_counts = (
        Counter(tuple(r[c] for c in columns) for r in rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())

    def non_floats_first(row):
        return _row_sort_key(
            [None if isinstance(value, float) else value for value in row]
        ), _row_sort_key(row)

    pairs = zip(
        sorted(extra, key=non_floats_first), sorted(missing, key=non_floats_first)
    )
    mismatches = [(a, b) for a, b in pairs if not all(map(_is_close, a, b))]
    assert len(extra) == len(missing) and not mismatches, (
        f"{len(actual)} rows against {len(expected)} in {columns}; "
        f"got and expected: {mismatches[:3] or (extra[:3], missing[:3])}"
    )
