"""Predict stone types from trade names, for products whose names contain no type keyword.

The model is naive Bayes over the words of a name, with the type keywords removed. It is stored as
a table because the trade name vocabulary grows with the catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    log,
    log1p,
    struct,
    when,
)

from slabworks.functions.values import is_non_empty, sha256
from slabworks.functions.words import remove_keywords, extract_distinct_words
from slabworks.learning.training import get_majority_labels, assign_split
from slabworks.operators.joins import skew_aware_join
from slabworks.rules import STONE_TYPES, Keywords

# Appended to every name, so its weight encodes the class prior.
_BIAS_TOKEN = ""
# Pseudo-count per word, distributed across types in proportion to the class priors.
_SMOOTHING = 0.2
# Weights are fixed-point integers, so sums are exact regardless of aggregation order.
_FIXED_POINT_SCALE = 1e6


def examples(catalog: DataFrame, keywords: Keywords = STONE_TYPES) -> DataFrame:
    """Return each distinct name with its majority type, ``split`` and non-keyword ``words``."""
    return get_majority_labels(
        catalog.filter(is_non_empty("name")), "name", "stone_type"
    ).select(
        "name",
        assign_split(sha256("name"), "label").alias("split"),
        "label",
        array_append(
            extract_distinct_words(remove_keywords("name", keywords)), _BIAS_TOKEN
        ).alias("words"),
    )


def fit(train: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each (word, label) pair in the training set.

    Smoothing towards the class priors makes the weight of an unseen pair exactly zero.
    """
    prior = col("count") / train.agg(count("*")).scalar()
    priors = train.groupBy("label").count().select("label", prior.alias("share"))
    occurrences = train.select(explode("words").alias("word"), "label")
    pair_counts = skew_aware_join(
        occurrences.groupBy("word", "label").count(),
        priors,
        "label",
        spread_by=["word"],
    )
    word_weight = log1p(col("count") / (_SMOOTHING * col("share")))
    weight = when(col("word") == _BIAS_TOKEN, log("share")).otherwise(word_weight)
    return pair_counts.select(
        "word",
        "label",
        F.round(weight * _FIXED_POINT_SCALE).cast("bigint").alias("weight"),
    )


def predict(names: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``words`` with ``predicted``, the stone type with the highest total weight."""
    passthrough_cols = [name for name in names.columns if name != "words"]
    occurrences = names.select(*passthrough_cols, explode("words").alias("word"))
    weights = model.withColumnRenamed("label", "predicted")
    sort_key = when(col("weight").isNotNull(), struct(-col("weight"), "predicted"))
    return (
        skew_aware_join(occurrences, weights, "word", "left", spread_by=["name"])
        .groupBy(*passthrough_cols, "predicted")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*passthrough_cols)
        .agg(F.min(sort_key)["predicted"].alias("predicted"))
    )
