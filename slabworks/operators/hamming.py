"""Exact all-pairs search for 64-bit codes within a small Hamming distance."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, expr, size

from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize, materialize_as_table, save_with_metrics

BUCKET_LIMIT = 64


def find_hamming_pairs(
    codes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return pairs within ``max_distance`` as ``code``, ``other`` and ``distance``.

    The input must be unique on ``code``. Each pair is returned in both directions.

    When the bits are split into ``max_distance + 1`` parts, matching codes must agree on at least
    one part, so codes are bucketed by part value and compared only within a bucket. The same holds
    for the remaining bits, so buckets with more than ``bucket_limit`` codes are recursively split
    on those bits before any comparison. This terminates because a bucket with few free bits can
    hold only a few distinct codes.
    """
    if bucket_limit < 2**max_distance:
        raise ValueError("the bucket limit must be at least 2 ** max_distance")
    bucket_keys, leaf_buckets = ["fixed", "bits"], []
    masks = _extend_masks(max_distance + 1)
    initial_masks = codes.sparkSession.range(1).toDF("fixed").select(masks).scalar()
    pending = codes.withColumn("masks", initial_masks).withColumn(
        "wider", explode("masks")
    )
    while True:
        bucketed = materialize(
            pending.selectExpr("code", "wider AS fixed", "code & wider AS bits")
        )
        oversized_counts = (
            bucketed.groupBy(*bucket_keys).count().filter(col("count") > bucket_limit)
        )
        oversized, metrics = save_with_metrics(
            materialize_as_table, oversized_counts, buckets=count("*")
        )
        leaf_buckets.append(
            skew_aware_join(
                bucketed, oversized, bucket_keys, "left_anti", spread_by=["code"]
            )
        )
        if not metrics["buckets"]:
            break
        splits = oversized.withColumn("wider", explode(masks))
        pending = skew_aware_join(bucketed, splits, bucket_keys, spread_by=["code"])

    matches = expr(
        f"filter(codes, other -> bit_count(other ^ code) BETWEEN 1 AND {max_distance})"
    )
    return materialize(
        reduce(DataFrame.union, leaf_buckets)
        .groupBy(*bucket_keys)
        .agg(collect_set("code").alias("codes"))
        .filter(size("codes") > 1)
        .selectExpr("explode(codes) AS code", "codes")
        .select("code", explode(matches).alias("other"))
        .distinct()
        .selectExpr("*", "bit_count(code ^ other) AS distance")
    )


def _extend_masks(n_parts: int) -> Column:
    """Split the free bits round-robin into ``n_parts`` masks and OR each one with ``fixed``."""
    free_bits = "filter(sequence(0, 63), bit -> getbit(fixed, bit) = 0)"
    return expr(f"""transform(sequence(0, {n_parts - 1}), part -> aggregate(
            filter({free_bits}, (bit, at) -> at % {n_parts} = part),
            fixed,
            (mask, bit) -> mask | shiftleft(1L, bit)))""")
