"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Rows are ranked in hash ring order, and each is assigned to the first virtual node clockwise whose
shard has spare capacity. Each virtual node therefore owns one contiguous rank range, derived from
the row counts per arc. Overflow is resolved on a table the size of the ring, and rows only need a
lookup to find their assignment. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from slabworks.llm.frames import columns_except, quoted, settle
from slabworks.runtime import save_with_metrics

# The ring, hot keys and bucket counts are broadcast. These limits bound their size for any input.
MAX_VIRTUAL_NODES = 1 << 16
MAX_HOT_KEYS = 512
HOT_KEY_BUCKETS = 512

_RING_BITS = 60
_SEGMENT_BITS = 13


def assign_shards(
    df: DataFrame,
    n_shards: int,
    keys: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 128,
    slack: float = 0.0,
    hot_rows: int = 100_000,
) -> DataFrame:
    """Add ``shard``, ``slot`` (consecutive from 0 per shard) and the key's hashed ``home_shard``.

    Each shard holds at most ``1 + slack`` times the mean row count, rounded up. With no slack,
    counts differ by at most one. A row overflows only when its home shard is full, so adding a
    shard moves few rows beyond those assigned to the new shard.

    Null keys are treated like any other key. Duplicate keys and rows each get a slot and overflow
    normally; the order of rows with the same key is undefined. Keys with more than ``hot_rows``
    rows are salted to spread their ranking across tasks. Empty input produces empty output.
    """
    n_nodes = n_shards * virtual_nodes
    if min(n_shards, virtual_nodes) < 1 or n_nodes > MAX_VIRTUAL_NODES or slack < 0:
        raise ValueError(
            f"need 1 to {MAX_VIRTUAL_NODES} virtual nodes and no negative slack"
        )
    ring = settle(_build_unrolled_ring(df.sparkSession, n_shards, virtual_nodes))
    hashed = df.select(
        struct("*").alias("row"), _hash_to_ring(*map(quoted, keys)).alias("point")
    )
    arcs = ring.filter(col("step") <= n_nodes).withColumnRenamed("shard", "home_shard")
    with_home_shard = _range_join(hashed, "point", arcs, (1 << _RING_BITS) // n_nodes)

    ranked, bucket_counts, n_rows = _rank_rows(with_home_shard, hot_rows)
    rank_ranges = _allocate_rank_ranges(
        ring, bucket_counts, n_shards, ceil(n_rows * (1 + slack))
    )
    assigned = _range_join(ranked, "turn", rank_ranges, n_rows // n_nodes + 1)
    input_columns = columns_except(df, "shard", "slot", "home_shard")
    return assigned.select(
        *[col("row")[name].alias(name) for name in input_columns],
        "shard",
        expr("first_slot + turn - low").alias("slot"),
        "home_shard",
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    ordered = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _hash_to_ring(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _RING_BITS)


def _build_unrolled_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each virtual node's clockwise index (``step``) and preceding arc ``[low, high)``.

    The nodes are listed twice to handle rows that wrap around the end of the ring.
    """
    shard = expr(f"int(id % {n_shards})")
    replica = expr(f"id div {n_shards}")
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1).select(
        shard.alias("shard"),
        _hash_to_ring(shard, replica).alias("point"),
        explode(array(lit(0), lit(1 << _RING_BITS))).alias("lap"),
    )
    ring_window = Window.orderBy("high", "shard")
    return nodes.selectExpr("shard", "lap + point + 1 AS high").withColumns(
        {
            "step": row_number().over(ring_window) - 1,
            "low": lag("high", 1, 0).over(ring_window),
        }
    )


def _range_join(
    df: DataFrame, column: str, ranges: DataFrame, bin_size: int
) -> DataFrame:
    """Join each row to the range where ``low <= column < high``, using a binned broadcast join."""
    bins = expr(f"explode(sequence(low div {bin_size}, (high - 1) div {bin_size}))")
    binned_ranges = ranges.filter("low < high").withColumn("cell", bins)
    in_range = expr(
        f"{column} div {bin_size} = cell AND low <= {column} AND {column} < high"
    )
    return df.drop("low", "high").join(broadcast(binned_ranges), in_range).drop("cell")


def _rank_rows(df: DataFrame, hot_rows: int) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with a 0-based rank (``turn``), the bucket sizes and the total row count.

    A bucket (``lane``) is a short segment of one arc. Hot keys are salted into separate buckets.
    The salt is nondeterministic, so the bucketed rows are materialised before they are counted.
    """
    hot_keys = (
        df.groupBy("point")
        .count()
        .filter(col("count") > hot_rows)
        .orderBy(desc("count"), "point")
        .limit(MAX_HOT_KEYS)
    )
    salt = -1 - pmod(
        xxhash64("point", monotonically_increasing_id()), lit(HOT_KEY_BUCKETS)
    )
    segment = shiftright("point", _RING_BITS - _SEGMENT_BITS)
    bucket = when(col("count").isNull(), segment).otherwise(salt)
    bucketed = df.join(broadcast(hot_keys), "point", "left").select(
        "row", "point", "step", "home_shard", bucket.alias("lane")
    )
    bucketed, metrics = save_with_metrics(settle, bucketed, rows=count("*"))
    bucket_counts = settle(
        bucketed.groupBy("step", "lane")
        .agg(count("*").alias("size"))
        .withColumn(
            "ahead", F.sum("size").over(Window.orderBy("step", "lane")) - col("size")
        )
    )
    local_rank = row_number().over(Window.partitionBy("step", "lane").orderBy("point"))
    ranked = bucketed.withColumn("place", local_rank).join(
        broadcast(bucket_counts), ["step", "lane"]
    )
    return (
        ranked.selectExpr("row", "home_shard", "ahead + place - 1 AS turn"),
        bucket_counts,
        metrics["rows"],
    )


def _allocate_rank_ranges(
    ring: DataFrame, bucket_counts: DataFrame, n_shards: int, total_capacity: int
) -> DataFrame:
    """Return each virtual node's rank range ``[low, high)`` and its ``first_slot`` in the shard."""
    ring_window = Window.orderBy("step")
    arc_sizes = bucket_counts.groupBy("step").agg(F.sum("size").alias("size"))
    nodes = ring.join(arc_sizes, "step", "left").select(
        "step",
        "shard",
        coalesce(F.sum("size").over(ring_window), lit(0)).alias("arrived"),
    )
    cutoffs = nodes.agg(sort_array(collect_list(struct("*"))).alias("nodes")).select(
        posexplode(
            _compute_shard_cutoffs(col("nodes"), n_shards, total_capacity)
        ).alias("shard", "closes")
    )
    size = col("high") - col("low")
    return (
        nodes.join(broadcast(cutoffs), "shard")
        .withColumn("high", F.max(least("arrived", "closes")).over(ring_window))
        .withColumn("low", lag("high", 1, 0).over(ring_window))
        .withColumn(
            "first_slot", F.sum(size).over(ring_window.partitionBy("shard")) - size
        )
        .select("shard", "low", "high", "first_slot")
    )


def _compute_shard_cutoffs(nodes: Column, n_shards: int, total_capacity: int) -> Column:
    """Assign rows in ring order and return the rank at which each shard stops accepting them."""
    zero = lit(0).cast("long")

    def make_state(capacity: Column, cutoff: Column) -> Column:
        return struct(capacity.alias("free"), cutoff.alias("closes"))

    def init_shard(shard: Column) -> Column:
        return make_state(
            (shard < total_capacity % n_shards).cast("long")
            + total_capacity // n_shards,
            zero,
        )

    def assign_to_node(state: Column, node: Column) -> Column:
        n_accepted = least(node.arrived - state.placed, state.shards[node.shard].free)
        total_assigned = state.placed + n_accepted

        def update_shard(previous: Column, shard: Column) -> Column:
            is_target = (shard == node.shard) & (n_accepted > 0)
            return when(
                is_target, make_state(previous.free - n_accepted, total_assigned)
            ).otherwise(previous)

        return struct(
            total_assigned.alias("placed"),
            transform(state.shards, update_shard).alias("shards"),
        )

    shards = transform(sequence(lit(0), lit(n_shards - 1)), init_shard)
    initial_state = struct(zero.alias("placed"), shards.alias("shards"))
    return aggregate(
        nodes, initial_state, assign_to_node, lambda state: state.shards.closes
    )
