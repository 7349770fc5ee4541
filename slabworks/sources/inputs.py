"""Read input tables by name from a data directory, using their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from slabworks.operators.shaping import require_columns
from slabworks.runtime import run_in_parallel
from slabworks.schemas import CATALOG_SCHEMAS, INPUT_SCHEMAS
from slabworks.sources import files
from slabworks.sources.tables import Table


def read_table(
    spark: SparkSession, folder: str, name: str, check: bool = False
) -> DataFrame:
    """Read ``{name}.parquet`` (file or directory), falling back to the job output table ``name``.

    With an explicit schema, missing Parquet columns are read as nulls. Jobs that write data pass
    ``check`` to validate the file's schema first and fail on missing columns instead.
    """
    schema = INPUT_SCHEMAS[name]
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        table = Table(spark, f"{folder}/{name}")
        if not table.exists():
            raise FileNotFoundError(f"there is no table {name} in {folder}")
        return require_columns(table.read(), schema.names, name).select(*schema.names)
    if check:
        require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, *names: str, check: bool = False
) -> list[DataFrame]:
    """Read multiple tables from one directory and return them in the given order."""
    readers = [partial(read_table, spark, folder, name, check) for name in names]
    return run_in_parallel(spark, *readers) if check else [read() for read in readers]


def read_catalog(
    spark: SparkSession, folder: str, check: bool = False
) -> dict[str, DataFrame]:
    """Read the catalog tables into a dict keyed by ``images``, ``main`` and ``details``."""
    tables = read_tables(
        spark, folder, *[f"catalog_{name}" for name in CATALOG_SCHEMAS], check=check
    )
    return dict(zip(CATALOG_SCHEMAS, tables))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
