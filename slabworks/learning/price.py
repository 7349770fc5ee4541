"""Impute missing offer prices from the prices of comparable slabs.

The model predicts log price in two stages. Both use medians, because digits concatenated during
parsing put many prices off by orders of magnitude.

1. *Base estimate* (``stone``). A weighted mean of the medians for each name token, the stone type
   and the colour. Features with less price spread weigh more, so a trade name outweighs "polished".
2. *Adjustments* (``terms``). The site, the thickness and the month each add their median residual.

Log prices are quantized to integer hundredths. This bounds the number of distinct values an exact
median must track, regardless of the number of offers, and with integer weights every sum is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    median,
    percentile,
    rint,
    signum,
)

from slabworks.functions.values import (
    truncate_to_month,
    null_to_empty,
    positive_or_null,
    sha256,
)
from slabworks.functions.words import extract_distinct_words
from slabworks.learning.training import held_out_or_null, assign_split
from slabworks.operators.joins import skew_aware_join
from slabworks.runtime import materialize_as_table

_LOG_PRICE_SCALE = 100
_MAX_LOGARITHM = 700
# Prior spread in quantized log-price units, added to each feature as one pseudo-observation.
_DOUBT = 100
# An adjustment based on this many offers is shrunk by half.
_SHRINKAGE = 5


def _quantize_log_price(price_column: str) -> Column:
    return F.round(log(price_column) * _LOG_PRICE_SCALE).cast("bigint")


def examples(offers: DataFrame) -> DataFrame:
    """Return each offer's ``price`` (null if invalid), ``split`` and features for both stages."""

    def encode_features(**values: Column) -> Column:
        pairs = [
            (lit(f"{name}="), value.cast("string")) for name, value in values.items()
        ]
        return array(*[concat_ws("", *pair) for pair in pairs])

    stone_features = encode_features(
        any=lit(""), type=col("stone_type"), color=col("color")
    )
    adjustment_features = encode_features(
        site=col("site_name"),
        thickness=rint("thickness"),
        month=truncate_to_month("date_received"),
    )
    return offers.withColumn("price", positive_or_null("price")).select(
        "card_url",
        assign_split(sha256("card_url"), "price").alias("split"),
        "price",
        concat(extract_distinct_words(null_to_empty("name")), stone_features).alias(
            "stone"
        ),
        adjustment_features.alias("terms"),
    )


def fit(train: DataFrame) -> DataFrame:
    """Fit an ``effect`` for each ``feature``, plus a ``weight`` for first-stage features."""
    n = count("*")
    quartiles = percentile(_quantize_log_price("price"), [0.25, 0.5, 0.75])
    smoothed_iqr = (n * (quartiles[2] - quartiles[0]) + _DOUBT) / (n + 1)
    # The weight is inversely proportional to the fourth power of the IQR, scaled to an integer.
    weight = ceil((4 * _DOUBT / greatest(smoothed_iqr, lit(4))) ** 4)
    base_model = materialize_as_table(
        train.select(explode("stone").alias("feature"), "price")
        .groupBy("feature")
        .agg(
            F.round(quartiles[1]).cast("bigint").alias("effect"), weight.alias("weight")
        )
    )
    median_residual = median(
        _quantize_log_price("price") - F.round("estimate").cast("bigint")
    )
    adjustments = (
        _compute_estimates(
            train, base_model, col("stone"), ["card_url", "price", "terms"]
        )
        .withColumn("feature", explode("terms"))
        .groupBy("feature")
        .agg(
            F.round(median_residual * n / (n + _SHRINKAGE))
            .cast("bigint")
            .alias("effect")
        )
    )
    return base_model.unionByName(adjustments, allowMissingColumns=True)


def _compute_estimates(
    offers: DataFrame, model: DataFrame, features: Column, group_columns: list[str]
) -> DataFrame:
    offer_features = offers.select(*group_columns, explode(features).alias("feature"))
    estimate_sql = "sum(weight * effect) / sum(weight) + sum(if(weight IS NULL, nvl(effect, 0), 0))"
    return (
        skew_aware_join(
            offer_features, model, "feature", "left", spread_by=["card_url"]
        )
        .groupBy(*group_columns)
        .agg(expr(estimate_sql).alias("estimate"))
    )


def predict(offers: DataFrame, model: DataFrame) -> DataFrame:
    """Score the offers, replacing the feature columns with ``predicted_price``."""
    group_columns = ["card_url", "split", "price"]
    log_price = col("estimate") / _LOG_PRICE_SCALE
    clipped_log_price = signum(log_price) * least(F.abs(log_price), lit(_MAX_LOGARITHM))
    estimates = _compute_estimates(
        offers, model, concat("stone", "terms"), group_columns
    )
    return estimates.select(
        *group_columns, exp(clipped_log_price).alias("predicted_price")
    )


def quality() -> dict[str, Column]:
    """Return an aggregate for the median absolute log error of predicted prices on held-out rows."""
    log_error = F.abs(
        _quantize_log_price("predicted_price") - _quantize_log_price("price")
    )
    return {"median_log_error": median(held_out_or_null(log_error)) / _LOG_PRICE_SCALE}
