"""Collect shuffle and input metrics for a block of code from Spark's status store."""

from contextlib import contextmanager
from types import SimpleNamespace


def _get_io_totals(spark) -> tuple[int, int]:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executor = context.statusStore().executorList(True).head()
    return executor.totalShuffleWrite(), executor.totalInputBytes()


@contextmanager
def work_done(spark):
    """Measure the block's shuffle write (``shuffled``) and input (``read``) bytes, set on exit."""
    metrics = SimpleNamespace()
    baseline = _get_io_totals(spark)
    yield metrics
    metrics.shuffled, metrics.read = (
        end - start for end, start in zip(_get_io_totals(spark), baseline)
    )


def _shuffle_records_by_stage(spark) -> dict[int, int]:
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stage_list = context.statusStore().stageList(None, False, False, no_quantiles, None)
    stages = map(stage_list.apply, range(stage_list.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


def count_shuffled_rows(spark, build_df) -> int:
    """Count shuffle records written while calling ``build_df`` and evaluating its DataFrame."""
    baseline = _shuffle_records_by_stage(spark)
    build_df().write.format("noop").mode("append").save()
    return sum(
        n
        for stage_id, n in _shuffle_records_by_stage(spark).items()
        if stage_id not in baseline
    )
