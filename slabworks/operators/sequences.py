"""Lag/lead, running aggregates and related window operations for keys too large for one task.

A window sorts all rows of a key in a single task. These operators take a ``block`` expression that
is non-decreasing in the sort order, such as the hour of a timestamp. Blocks are processed in
parallel, and only one or two rows per block pass through the window over the whole key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    lag,
    lead,
    lit,
    log,
    shiftright,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from slabworks.functions.values import ColumnOrName, as_column
from slabworks.operators.joins import skew_aware_join

RunningAggregate = tuple[Callable[[str], Column], Column]


def hour_block(timestamp: ColumnOrName) -> Column:
    """Assign one-hour blocks to rows ordered by a timezone-naive timestamp."""
    return unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)


def count_block(sequence_number: ColumnOrName) -> Column:
    """Assign blocks of 16,384 values to rows ordered by a sequence number."""
    return shiftright(sequence_number, 14)


def ratio_block(amount: ColumnOrName) -> Column:
    """Assign log-scale blocks about 0.5% wide to rows ordered by a positive amount."""
    return floor(log(as_column(amount)) * 200)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    columns: Sequence[str],
    within: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` within each key.

    They are null for a key's first and last row, respectively. The ordering must have no ties. If
    a block may be too large, pass ``within`` to split it into sub-blocks.

    Rows are read once and sorted once per level. Rows with both neighbours resolved stay
    partitioned by their smallest block, so only boundary rows are combined at the next level.
    """
    value = struct(*columns)
    levels = [*([] if within is None else [[within]]), [block], []]
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    df = df.withColumns(dict.fromkeys(["previous", "next", "_home"], lit(None)))
    for level in levels:
        window = Window.partitionBy(*keys, *level, "_home").orderBy(*order_by)
        df = df.withColumns(
            {
                "previous": coalesce("previous", lag(value).over(window)),
                "next": coalesce("next", lead(value).over(window)),
            }
        ).withColumn("_home", when(has_both_neighbours, xxhash64(*levels[0])))
    return df.drop("_home")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    inclusive: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, given as ``name=(F.sum, value)``.

    The aggregate must be able to merge its own partial results, like ``sum``, ``min`` or ``max``.
    Each block after the first is prefixed with an offset row aggregating all preceding blocks.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    data_rows = df.withColumns({"_block": block, "_is_row": lit(True), **values})

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    key_window = Window.partitionBy(*keys).orderBy("_block")
    offset_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
        )
        .withColumns(
            aggregate_over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_is_row", lit(False))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
    return (
        data_rows.unionByName(offset_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                block_window.rowsBetween(
                    Window.unboundedPreceding, 0 if inclusive else -1
                )
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], block: Column
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    return with_running_aggregates(df, keys, order_by, block, position=(F.sum, lit(1)))


def compute_exact_medians(
    value_counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median`` of positive values for each key.

    ``value_counts`` has one row per key and value, with its frequency in ``count``. The built-in
    ``median`` would hold every distinct value of a key in one task's memory.
    """
    cumulative_counts = with_running_aggregates(
        value_counts,
        keys,
        [value_column],
        ratio_block(value_column),
        _reached=(F.sum, col("count")),
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("_size"))
    doubled_rank = 2 * col("_reached")
    return (
        skew_aware_join(cumulative_counts, group_sizes, keys, spread_by=[value_column])
        .groupBy(*keys)
        .agg(
            F.min(when(doubled_rank >= col("_size"), col(value_column))).alias(
                "lower_median"
            ),
            F.min(when(doubled_rank > col("_size"), col(value_column))).alias(
                "upper_median"
            ),
        )
    )
