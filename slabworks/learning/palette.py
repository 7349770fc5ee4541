"""Learn a colour palette by k-means clustering on the photos' dominant colours."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count

from slabworks.functions.colors import nearest_anchor
from slabworks.rules import PALETTE, Palette
from slabworks.runtime import materialize, save_with_metrics

N_CENTROIDS = 24

_CHANNELS = ["red", "green", "blue"]
_CENTROID_CHANNELS = [f"anchor_{channel}" for channel in _CHANNELS]
# There are only 256³ colours, so this many partitions suffice for any number of photos. A fixed
# count also makes k-means initialization reproducible, since it depends on the partitioning.
_N_TASKS = 8


def fit_centroids(
    colors: DataFrame, k: int = N_CENTROIDS, seed: int = 0
) -> list[tuple[int, ...]]:
    """Fit up to ``k`` centroids to the ``red``, ``green`` and ``blue`` columns; return them sorted."""
    histogram, metrics = save_with_metrics(
        materialize,
        colors.groupBy(*_CHANNELS)
        .count()
        .repartition(_N_TASKS, *_CHANNELS)
        .sortWithinPartitions(*_CHANNELS),
        colors=count("*"),
    )
    if metrics["colors"] <= k:
        return sorted(map(tuple, histogram.select(*_CHANNELS).take(k)))
    points = histogram.select(
        array_to_vector(array(*_CHANNELS)).alias("features"), "count"
    )
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=15, tol=0.5).fit(points)
    return sorted(
        {tuple(map(round, centroid.tolist())) for centroid in model.clusterCenters()}
    )


def assign_centroids(
    colors: DataFrame, centroids: list[tuple[int, ...]], palette: Palette = PALETTE
) -> DataFrame:
    """Return the index, RGB values and ``palette`` label of each photo's nearest centroid."""
    centroid_palette = {str(i): [centroid] for i, centroid in enumerate(centroids)}
    nearest = col("nearest")
    return (
        colors.withColumn("nearest", nearest_anchor(*_CHANNELS, centroid_palette))
        .select(
            "image_url",
            nearest["position"].alias("anchor_no"),
            *[
                nearest["rgb"][i].cast("double").alias(name)
                for i, name in enumerate(_CENTROID_CHANNELS)
            ],
        )
        .withColumn(
            "anchor_label", nearest_anchor(*_CENTROID_CHANNELS, palette)["label"]
        )
    )


def summarize_palette(assignments: DataFrame) -> DataFrame:
    """Count the photos assigned to each centroid, omitting empty clusters."""
    centroid_columns = ["anchor_no", *_CENTROID_CHANNELS, "anchor_label"]
    return assignments.groupBy(*centroid_columns).agg(count("*").alias("n_photos"))
