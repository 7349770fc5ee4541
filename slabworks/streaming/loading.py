"""Streaming loads into the catalog tables from keyed lines or export files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slabworks.catalog.offers import join_tables_on_id
from slabworks.catalog.store import Catalog, winning_lines
from slabworks.exports.intake import FILE_REPORT, Intake
from slabworks.operators.shaping import split_tables
from slabworks.plans.upsert import LINE_COLUMNS
from slabworks.runtime import run_in_parallel, materialize
from slabworks.schemas import CATALOG_SCHEMAS
from slabworks.sources.csv_pieces import FILE_OPTIONS, FILE_SCHEMA, CsvFolder
from slabworks.sources.inputs import create_empty_df
from slabworks.sources.tables import Table
from slabworks.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamHandle,
    file_stream_options,
    arrivals,
    start,
)


def _build_catalog_writes(
    catalog: Catalog, df: DataFrame, label: str
) -> list[Callable]:
    updates_by_table = split_tables(df, CATALOG_SCHEMAS)
    return [
        partial(catalog.tables[name].append, updates, label)
        for name, updates in updates_by_table.items()
    ]


def upsert_line_stream(
    lines: DataFrame, catalog: Catalog, folder: str, config: Pace = AVAILABLE_NOW
) -> StreamHandle:
    """Upsert keyed lines into the catalog, ignoring any already superseded by a higher line."""
    catalog.create()
    latest_lines = winning_lines(lines.select(*LINE_COLUMNS))

    def process_batch(batch: DataFrame, label: str) -> None:
        run_in_parallel(
            catalog.spark, *_build_catalog_writes(catalog, materialize(batch), label)
        )

    handle = start(
        latest_lines, process_batch, list(catalog.tables.values()), folder, config
    )
    return StreamHandle(handle.query, lambda: join_tables_on_id(catalog.read()))


def load_export_stream(
    spark: SparkSession,
    export_dir: str,
    catalog: Catalog,
    folder: str,
    config: Pace = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamHandle:
    """Load each CSV file that arrives in ``export_dir`` into the catalog exactly once.

    The ``ledger`` table in ``folder`` records the status of every file, including rejected ones,
    and ``bad_records`` holds unreadable records. A file is added to the ledger only after its
    records are in all three tables. Files must appear atomically, by rename or upload, and file
    names must not be reused.
    """
    source = CsvFolder(spark, export_dir)
    catalog.create()
    ledger = Table(spark, f"{folder}/ledger", ["file_id"])
    bad_records = Table(spark, f"{folder}/bad_records")
    options = FILE_OPTIONS | file_stream_options(spark, files_per_batch)
    files = spark.readStream.load(export_dir, "binaryFile", FILE_SCHEMA, **options)

    def process_batch(batch: DataFrame, label: str) -> None:
        intake = Intake.of(source.pieces_of(batch, arrivals(ledger, folder, label)))
        write_bad_records = partial(bad_records.append, intake.bad_records(), label)
        run_in_parallel(
            spark,
            write_bad_records,
            *_build_catalog_writes(catalog, intake.records(), label),
        )
        ledger.append(intake.files(), label)

    def read_ledger() -> DataFrame:
        return ledger.read() if ledger.exists() else create_empty_df(spark, FILE_REPORT)

    tables = [ledger, bad_records, *catalog.tables.values()]
    return StreamHandle(
        start(source.scan(files), process_batch, tables, folder, config).query,
        read_ledger,
    )
