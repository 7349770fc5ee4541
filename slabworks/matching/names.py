"""Fuzzy matching of product names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slabworks.functions.words import extract_distinct_words
from slabworks.operators.set_similarity import find_similar_sets
from slabworks.runtime import materialize


def find_similar_names(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return pairs of names whose word sets have a Jaccard similarity of at least ``threshold``.

    Case, word order and punctuation are ignored. Names with the same word set are deduplicated,
    keeping the lexicographically smallest.
    """
    word_sets = (
        products.select("name")
        .dropna()
        .distinct()
        .groupBy(extract_distinct_words("name").alias("words"))
        # Without the count, Spark would optimize away the distinct and tokenize every duplicate.
        .agg(F.min("name").alias("id"), count("*").alias("n_spellings"))
    )
    return find_similar_sets(materialize(word_sets), threshold).toDF(
        "name_a", "name_b", "similarity"
    )
