"""Spark session setup, the shared working directory and helpers for truncating lineage."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from slabworks.sources.files import qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def build_session(
    app_name: str = "slabworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. The deployment sets the master and resource sizing."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording a Python call site for every column expression makes planning several
        # times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    if not spark.sparkContext.getConf().contains(_READER_BATCH_SIZE_KEY):
        # The default batch of 4,096 rows takes gigabytes when rows contain pages or photos.
        spark.conf.set(_READER_BATCH_SIZE_KEY, "512")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def resolve_shared_path(spark: SparkSession, path: str, is_shared: bool = False) -> str:
    """Return the fully qualified path, raising if executors may not share it.

    On a cluster, a ``file:`` path refers to each node's local disk. It is accepted only if it is
    under ``spark.checkpoint.dir`` or the caller sets ``is_shared``.
    """
    path = qualify_path(spark, path)
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    is_shared |= bool(checkpoint_dir) and f"{path}/".startswith(
        f"{qualify_path(spark, checkpoint_dir)}/"
    )
    if path.startswith("file:") and not (is_shared or is_local(spark)):
        raise ValueError(
            f"executors may not share {path}; see the setting {CHECKPOINT_DIR_KEY}"
        )
    return path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for working data: ``spark.checkpoint.dir``, or else one in the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    shared_dir = (
        qualify_path(spark, checkpoint_dir)
        if checkpoint_dir
        else resolve_shared_path(spark, default_dir)
    )
    if not (sc.getCheckpointDir() or "").startswith(shared_dir):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared working directory."""
    return f"{get_shared_folder(spark)}/slabworks/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, as an alternative to :func:`materialize`.

    This enables column pruning and gives the optimizer accurate size statistics. Iterative jobs
    need those: a checkpoint inherits its size estimate, which each subsequent join multiplies.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Pass ``rows`` to ``save`` and collect aggregate metrics in the same Spark job."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_columns)), observation.get


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast join threshold.

    Parquet stores a repeated photo only once, so the estimate can be too low. If it is within the
    threshold, the actual size of any binary columns is checked as well.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimated_bytes(rows) > threshold:
        return False
    binary_sizes = [
        F.sum(octet_length(name)) for name, dtype in rows.dtypes if dtype == "binary"
    ]
    return (
        not binary_sizes
        or sum(filter(None, rows.agg(*binary_sizes).first())) <= threshold
    )


def repartition_if_small(rows: DataFrame, is_scan: bool = False) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Inputs large enough to use every core are returned unchanged, so bulk data is never shuffled.
    A direct file scan (``is_scan``) is also left unchanged if it has at least one file per core.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if estimated_bytes(rows) >= parallelism * spark._jconf.filesMaxPartitionBytes():
        return rows
    if is_scan and len(rows.inputFiles()) >= parallelism:
        return rows
    return rows.repartition(parallelism)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
