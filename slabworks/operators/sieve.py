"""A bounded-size Bloom filter that drops most non-matching rows before a shuffle.

The filter is a table of at most 2**20 64-bit words, so it can be broadcast for any number of keys.
It has no false negatives, but the false positive rate climbs beyond roughly ten million keys, so
it must be followed by an exact join.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import fits_broadcast, materialize_as_table, save_with_metrics

_N_WORDS = 1 << 20
# The low bits of a key's hash select the word; the six bits at each offset select a bit within it.
_HASH_SHIFTS = (20, 26, 32)


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(_N_WORDS - 1)


def _bloom_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _HASH_SHIFTS
    ]
    first, second, third = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _build_bloom_filter(keys_df: DataFrame, key_hash: Column) -> DataFrame:
    bits = bit_or(_bloom_mask(key_hash)).alias("_bits")
    return keys_df.groupBy(_word(key_hash).alias("_word")).agg(bits)


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = xxhash64(key)
    all_bits_set = col("_bits").bitwiseAND(_bloom_mask(key_hash)) == _bloom_mask(
        key_hash
    )
    might_contain = (_word(key_hash) == col("_word")) & all_bits_set
    return df.join(
        broadcast(_build_bloom_filter(keys_df, key_hash)), might_contain, how
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``."""
    return _join_bloom_filter(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows :func:`bloom_semi_join` drops, none of which has a match in ``keys_df``."""
    return _join_bloom_filter(df, keys_df, key, "left_anti")


def join_payloads(
    df: DataFrame, payloads: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a narrow ``df`` to large ``payloads``, where rows sharing a ``key`` are duplicates.

    Payloads are Bloom-filtered first and shuffled only once. Files outside the required key range
    are skipped.
    """
    if fits_broadcast(payloads):
        return df.join(payloads.dropDuplicates([key]), key, "left")
    df, key_range = save_with_metrics(
        materialize_as_table, df, low=F.min(key), high=F.max(key)
    )
    candidates = bloom_semi_join(
        payloads.filter(col(key).between(key_range["low"], key_range["high"])), df, key
    )
    return skew_aware_join(
        df, candidates, key, "left", spread_by=spread_by, drop_copies=True
    )


class TaskBloomFilter:
    """A Bloom filter for executor-side Python code, built from a column of 64-bit hashes."""

    def __init__(self, keys_df: DataFrame, hash_column: str):
        words = _build_bloom_filter(keys_df, col(hash_column)).toArrow()
        self._sparse = keys_df.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in words]
        )
        self._bits = None

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        if self._bits is None:
            self._bits = np.zeros(_N_WORDS, np.int64)
            np.put(self._bits, *self._sparse.value)
        bits = self._bits[hashes & (_N_WORDS - 1)]
        return np.logical_and.reduce(
            [bits >> (hashes >> shift & 63) & 1 for shift in _HASH_SHIFTS]
        )
