"""An equi-join that handles data skew by salting hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from slabworks.runtime import fits_broadcast

# Keep salt buckets small because a joined row may contain a full photo.
ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 16_384
MAX_HOT_KEYS = 10_000


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    drop_copies: bool = False,
    thin: Callable[[DataFrame, list[str]], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)`` where ``left`` may be skewed on the join key.

    If ``right`` is small enough to broadcast, there is no shuffle and skew is harmless. Otherwise,
    hot keys are detected by row count and salted with a hash of ``spread_by``. Only the hot-key
    rows of ``right`` are replicated across salt buckets. The hot-key list is capped at
    ``MAX_HOT_KEYS`` hashes so it can always be broadcast; any key beyond the cap has too small a
    share of the rows to cause skew.

    Exact duplicates in ``left`` get the same salt, so deduplicate or aggregate them first.
    ``drop_copies`` deduplicates ``right`` on the join key without an extra shuffle.

    ``thin`` pre-aggregates each salt bucket of ``left`` and forces salting. It receives the join
    key and salt column names, and reuses the join's shuffle if its grouping keys include them.

    Adaptive query execution cannot handle the skew when ``right`` has just been aggregated on the
    join key, which is how most lookup tables in this project are built.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated rows")
    keys = [on] if isinstance(on, str) else list(on)
    if not thin and fits_broadcast(right):
        return left.join(
            right.dropDuplicates(keys) if drop_copies else right, keys, how
        )

    key_hash = xxhash64(*keys)
    hot_keys = (
        left.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hash",
            f"least(ceil(count / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS _slices",
        )
    )
    n_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        with_bucket_counts = df.withColumn("_hash", key_hash).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return with_bucket_counts.withColumn("_slice", salt).drop("_hash", "_slices")

    salted_left = add_salt(left, pmod(xxhash64(*spread_by), n_buckets))
    salted_right = add_salt(right, explode(sequence(lit(0), n_buckets - 1)))
    if thin:
        salted_left = thin(salted_left.repartition(*keys, "_slice"), [*keys, "_slice"])
    if drop_copies:
        salted_right = salted_right.dropDuplicates([*keys, "_slice"])
    return salted_left.join(salted_right, [*keys, "_slice"], how).drop("_slice")
