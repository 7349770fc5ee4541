"""Classify photo colours, using the colours in product names as training labels.

The features are the median RGB values of a centre crop, which are robust to backgrounds and veins.
The model is Gaussian naive Bayes fitted on quartiles instead of moments to tolerate label noise,
since some photos show a different slab.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    log,
    percentile,
    struct,
    transform,
)

from slabworks.functions import pixels
from slabworks.functions.values import sha256
from slabworks.learning.training import get_majority_labels, assign_split
from slabworks.photos.content import extract_photo_fetches, get_active_fetches
from slabworks.photos.decoding import measure_photos
from slabworks.schemas import INT, struct_of

_RGB_SCHEMA = struct_of(red=INT, green=INT, blue=INT)
_IQR_PER_STDDEV = 1.349
# Prior standard deviation and its pseudo-count, which smooth the variance of labels with few photos.
_USUAL_DEVIATION, _USUAL_WEIGHT = 12, 10


def _median_center_color(image: pixels.Picture) -> tuple:
    center_pixels = pixels.middle(pixels.sample(image)).reshape(-1, 3)
    return tuple(np.sort(center_pixels, axis=0)[len(center_pixels) // 2].tolist())


def build_examples(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each decodable photo's RGB features, ``split`` and label (its cards' majority ``color``)."""
    hashed = extract_photo_fetches(fetches).withColumn("digest", sha256("image_bytes"))
    photos = get_active_fetches(
        measure_photos(hashed, _median_center_color, _RGB_SCHEMA)
    ).dropna(subset=["red"])
    return photos.join(
        get_majority_labels(cards, "image_url", "color"), "image_url", "left"
    ).select(
        "image_url",
        assign_split("digest", "label").alias("split"),
        "label",
        *_RGB_SCHEMA.names
    )


def fit(train: DataFrame) -> DataFrame:
    """Compute the photo count and per-channel quartiles for each label.

    Exact percentiles are cheap because a channel has only 256 distinct values.
    """
    quartiles = [
        percentile(channel, [0.25, 0.5, 0.75]) for channel in _RGB_SCHEMA.names
    ]
    return train.groupBy("label").agg(
        count("*").alias("n_photos"), array(*quartiles).alias("quartiles")
    )


def predict(photos: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the RGB columns with a ``predicted`` label. The model has one row per colour keyword."""
    classes = model.agg(collect_list(struct("*"))).scalar()

    def compute_cost(class_stats):
        n = class_stats["n_photos"]
        cost = -2 * log(class_stats["n_photos"])
        for i, channel in enumerate(_RGB_SCHEMA.names):
            q1, median, q3 = (class_stats["quartiles"][i][q] for q in range(3))
            observed_variance = ((q3 - q1) / _IQR_PER_STDDEV) ** 2
            variance = (
                n * observed_variance + _USUAL_WEIGHT * _USUAL_DEVIATION**2
            ) / (n + _USUAL_WEIGHT)
            cost += (col(channel) - median) ** 2 / variance + log(variance)
        return struct(cost, class_stats["label"].alias("label"))

    predicted = array_min(transform("_classes", compute_cost))["label"]
    return (
        photos.withColumn("_classes", classes)
        .withColumn("predicted", predicted)
        .drop("_classes", *_RGB_SCHEMA.names)
    )
