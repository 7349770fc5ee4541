"""Jaccard similarity self-join over distinct word sets.

Short sets can differ by at most one or two words. They are joined on the subsets left after
removing those words, which gives no false positives or false negatives at any word frequency.

Long sets must share both a MinHash band and one of their rarest words, following the prefix filter
of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007). The prefix filter prunes sets
that only share a template, and MinHash prunes those drawn from a small vocabulary. The false
negative rate for a pair exactly at the threshold is 1 in 10,000.
"""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
)

from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize

_MAX_OMITTED_WORDS = 2
# Minimum per-band collision probability and false negative rate for a pair at the threshold.
_BAND_CHANCE, _MISS_CHANCE = 0.2, 1e-4


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets`` must be materialized and have the columns ``id`` and ``words``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    min_long_size = ceil((_MAX_OMITTED_WORDS + 1) / (1 - threshold))
    size = F.size("words")
    short_pairs = _match_by_shared_subset(
        sets.filter(size.between(1, min_long_size - 1)), threshold
    )
    long_pairs = _prefix_filter_candidates(
        sets.filter(size >= ceil(min_long_size * threshold)), threshold, min_long_size
    )
    pairs = (
        short_pairs.union(long_pairs)
        .filter("id != other")
        .selectExpr("least(id, other) AS id_a", "greatest(id, other) AS id_b")
        .distinct()
    )
    pairs = materialize(pairs)
    for side, other_side in ("ab", "ba"):
        words = sets.selectExpr(f"id AS id_{side}", f"words AS words_{side}")
        pairs = skew_aware_join(
            pairs, words, f"id_{side}", spread_by=[f"id_{other_side}"]
        )
    intersection_size = F.size(array_intersect("words_a", "words_b")).cast("bigint")
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))


def _match_by_shared_subset(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs with a common subset (``core``) and few enough extra words to meet the threshold.

    A subset's hash is the XOR of its word hashes, so removing a word takes one more XOR.
    """
    max_extra_ratio = 1 / threshold - 1
    subsets = (
        sets.selectExpr("id", "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr("*", "aggregate(hashes, 0L, (all, one) -> all ^ one) AS whole")
        .selectExpr(
            "id",
            "size(hashes) AS n_words",
            """posexplode(array(
                array(whole),
                transform(hashes, a -> whole ^ a),
                flatten(transform(hashes, (a, at) ->
                    transform(slice(hashes, 1, at), b -> whole ^ a ^ b)))
            )) AS (n_added, cores)""",
        )
        .selectExpr(
            "*",
            f"(n_words - n_added) * {max_extra_ratio.numerator} DIV {max_extra_ratio.denominator} AS allowance",
        )
    )
    # Probe from the set with more extra words; the pair's combined extras must fit the allowance.
    probes = (
        subsets.filter("n_added BETWEEN 1 AND allowance")
        .selectExpr(
            "id",
            "cores",
            "explode(sequence(0, least(n_added, allowance - n_added))) AS n_added",
        )
        .selectExpr("id", "explode(cores) AS core", "n_added")
    )
    subset_index = subsets.filter("2 * n_added <= allowance").selectExpr(
        "id AS other", "explode(cores) AS core", "bigint(n_added) AS n_added"
    )
    matches = skew_aware_join(
        probes, subset_index, ["core", "n_added"], spread_by=["id"]
    )
    return matches.select("id", "other")


def _prefix_filter_candidates(
    sets: DataFrame, threshold: Fraction, min_long_size: int
) -> DataFrame:
    """Generate candidate pairs whose larger set has at least ``min_long_size`` words."""
    tokens = sets.selectExpr(
        "id", "explode(transform(words, word -> xxhash64(word))) AS word"
    )
    tokens_with_counts = skew_aware_join(
        tokens, tokens.groupBy("word").count(), "word", spread_by=["id"]
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    sorted_sets = tokens_with_counts.groupBy("id").agg(
        words_by_frequency.alias("words")
    )
    sorted_sets = materialize(
        sorted_sets.withColumn("bands", _minhash_bands(threshold))
    )

    def explode_prefixes(min_overlap: Fraction, id_alias: str) -> DataFrame:
        prefix_ratio = 1 - min_overlap
        prefix_length = f"bigint(size(words)) * {prefix_ratio.numerator} DIV {prefix_ratio.denominator} + 1"
        return sorted_sets.selectExpr(
            f"id AS {id_alias}",
            f"bigint(size(words)) AS {id_alias}_size",
            f"explode(slice(words, 1, int({prefix_length}))) AS word",
            "bands",
        ).withColumn("bands", explode("bands"))

    larger = explode_prefixes(threshold, "id").filter(col("id_size") >= min_long_size)
    smaller = explode_prefixes(2 * threshold / (1 + threshold), "other")
    return (
        skew_aware_join(larger, smaller, ["word", "bands"], spread_by=["id"])
        .filter("other_size <= id_size")
        .filter(
            f"other_size * {threshold.denominator} >= id_size * {threshold.numerator}"
        )
        .select("id", "other")
    )


def _minhash_bands(threshold: Fraction) -> Column:
    """Compute one hash per LSH band of the MinHash signature of ``words``."""
    band_size = max(1, int(log(_BAND_CHANCE, threshold)))
    n_bands = ceil(log(_MISS_CHANCE, 1 - threshold**band_size))
    return expr(
        f"""transform(sequence(1, {n_bands}), band -> xxhash64(transform(sequence(1, {band_size}),
            seed -> array_min(transform(words, word -> xxhash64(word, band, seed))))))"""
    )
