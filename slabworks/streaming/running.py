"""Helpers for starting streaming queries and reading folders or stored tables as streams."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slabworks.runtime import estimated_bytes, is_local, new_scratch_path
from slabworks.sources import files
from slabworks.sources.tables import Table

COMPACTION_THRESHOLD = 64

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}
_SMALLEST_REPLAY_FILE = 64 * 1024
_LARGEST_REPLAY_FILE = 32 * 1024 * 1024


@dataclass(frozen=True)
class Pace:
    """Trigger and partitioning settings for a streaming query.

    ``interval`` sets a processing-time trigger. Without it, the query stops once it has caught up.
    ``partitions`` is the number of state partitions, which is fixed at the first start. It
    defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamHandle:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for an ``availableNow`` query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    changes: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    tables: Sequence[Table],
    folder: str,
    config: Pace,
) -> StreamHandle:
    """Start a query that calls ``process_batch`` with each batch of changes and its write label.

    The callback must evaluate a stateful batch exactly once, as :func:`append_batch` and
    ``materialize`` do. ``tables`` lists the tables it writes, with the result table first; they
    are compacted periodically. The checkpoint is stored in ``folder`` under the result table's name.
    """
    spark = changes.sparkSession
    checkpoint = _checkpoint_path(tables[0], folder)

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        stream_id = files.read_json(spark, f"{checkpoint}/metadata")["id"]
        process_batch(batch, f"batch{batch_id}-{stream_id}")
        for table in tables:
            table.compact_if_due(after=COMPACTION_THRESHOLD)

    settings = _STATE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
    if config.partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(process_and_compact)
        .trigger(**trigger)
    )
    with _temporary_settings(spark, settings):
        query = writer.start(checkpointLocation=checkpoint)
    return StreamHandle(query, tables[0].read)


def _checkpoint_path(result_table: Table, folder: str) -> str:
    return f"{folder}/_checkpoints/{result_table.path.rpartition('/')[2]}"


def arrivals(result_table: Table, folder: str, label: str) -> DataFrame:
    """Read the ``path`` of each file in a batch from a stateless stream's file source log."""
    batch_id = int(label.removeprefix("batch").partition("-")[0])
    log_path = f"{_checkpoint_path(result_table, folder)}/sources/0/{batch_id}"
    log_path += "" if files.exists(result_table.spark, log_path) else ".compact"
    entries = result_table.spark.read.json(log_path, "path string, batchId long")
    return entries.filter(entries.batchId == batch_id).select("path")


def append_batch(table: Table, batch: DataFrame, label: str) -> DataFrame:
    """Append a batch to a table and return the stored rows.

    A replayed batch may already be written. It is still evaluated so that its state is committed.
    """
    if table.has(label):
        batch.write.format("noop").mode("append").save()
    return table.append(batch, label)


def write_changes(
    changes: DataFrame, table: Table, folder: str, config: Pace
) -> StreamHandle:
    """Start a query that appends each batch directly to one table. See :func:`start`."""
    return start(changes, partial(append_batch, table), [table], folder, config)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query copies the settings when it starts, so they can be restored immediately.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    reader = spark.readStream.schema(schema).options(
        **file_stream_options(spark, files_per_batch)
    )
    return reader.parquet(folder)


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, str]:
    """Build the options for a file stream source.

    The source tracks the name of every file within ``spark.slabworks.maxFileAge``, such as
    ``30d``, and ignores older files. By default there is effectively no age limit.
    """
    rate_limit = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return {
        "maxFileAge": spark.conf.get("spark.slabworks.maxFileAge", "36500d"),
        **rate_limit,
    }


def replay(df: DataFrame, min_batches: int = 3) -> tuple[DataFrame, Pace]:
    """Return a stored table as a stream, along with a config sized for it.

    The table is split into files without a shuffle. Each batch has at most one file per core, so
    larger tables take more batches. State partitions are capped at the session's shuffle partitions.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    max_parallelism = size_bytes // min_batches // _SMALLEST_REPLAY_FILE
    files_per_batch = max(
        2, min(spark.sparkContext.defaultParallelism, max_parallelism)
    )
    n_files = max(min_batches * files_per_batch, size_bytes // _LARGEST_REPLAY_FILE)
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_files // min_batches
    )
    folder = new_scratch_path(spark, "arrivals")
    df.write.option("maxRecordsPerFile", df.count() // n_files + 1).parquet(folder)
    return read_parquet_stream(spark, folder, df.schema, files_per_batch), Pace(
        partitions=partitions
    )
