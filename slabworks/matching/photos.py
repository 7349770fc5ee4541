"""Near-duplicate detection and visual similarity search for photos.

Identical photos are deduplicated before each search and joined back afterwards, so a placeholder
image with millions of URLs counts as a single point.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from slabworks.functions import pixels
from slabworks.operators.hamming import find_hamming_pairs
from slabworks.operators.joins import skew_aware_join
from slabworks.operators.neighbours import find_nearest_neighbours
from slabworks.photos.decoding import measure_current
from slabworks.runtime import materialize
from slabworks.schemas import DOUBLE, LONG, struct_of


def compute_perceptual_hashes(fetches: DataFrame) -> DataFrame:
    """Compute a 64-bit perceptual hash (``code``) for each readable, non-uniform photo."""
    hashes = measure_current(
        fetches,
        lambda image: (pixels.fingerprint(pixels.sample(image)),),
        struct_of(code=LONG),
    )
    return hashes.filter(col("code") != 0)


def extract_color_features(fetches: DataFrame) -> DataFrame:
    """Extract a six-dimensional color and contrast vector (``point``) from each readable photo."""
    output_schema = struct_of(point=ArrayType(DOUBLE))
    features = measure_current(
        fetches, lambda image: (pixels.look(pixels.sample(image)),), output_schema
    )
    return features.filter(col("point").isNotNull())


def _smallest_urls_per_key(photos: DataFrame, key: str, n: int) -> DataFrame:
    """Collect the ``n`` smallest ``urls`` per key. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy("image_url"))
    return (
        photos.withColumn("rank", rank)
        .filter(col("rank") <= n)
        .groupBy(key)
        .agg(sort_array(collect_list("image_url")).alias("urls"))
    )


def find_near_duplicates(photos: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return the match count and closest match for each photo that has near-duplicates.

    ``photos`` is the output of :func:`compute_perceptual_hashes`.
    """
    hash_groups = materialize(
        photos.groupBy("code")
        .count()
        .join(_smallest_urls_per_key(photos, "code", 2), "code")
    )
    candidates = hash_groups.selectExpr("code AS other", "count", "urls[0] AS url")
    near_matches = (
        skew_aware_join(
            find_hamming_pairs(hash_groups, max_distance),
            candidates,
            "other",
            spread_by=["code"],
        )
        .groupBy("code")
        .agg(
            F.sum("count").alias("n_nearby"),
            F.min(struct("distance", "url")).alias("closest"),
        )
    )
    matched = (
        hash_groups.join(near_matches, "code", "left")
        .withColumn("n_matches", expr("count - 1 + coalesce(n_nearby, 0)"))
        .filter(col("n_matches") > 0)
    )
    return skew_aware_join(photos, matched, "code", spread_by=["image_url"]).selectExpr(
        "image_url",
        "lpad(bin(code), 64, '0') AS fingerprint",
        "n_matches",
        "if(count > 1, array_remove(urls, image_url)[0], closest.url) AS closest_url",
        "if(count > 1, 0, closest.distance) AS n_differences",
    )


def find_similar_photos(photos: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` approximate nearest neighbours of each photo.

    ``photos`` is the output of :func:`extract_color_features`.
    """
    # Identify each vector by its first top_n + 1 URLs, so enough remain after removing a self-match.
    points = materialize(
        _smallest_urls_per_key(photos, "point", top_n + 1).withColumnRenamed(
            "urls", "id"
        )
    )
    candidates = expr(
        """flatten(transform(
            array_prepend(coalesce(neighbours, array()), struct(0D AS distance, id)),
            look -> transform(look.id, url -> struct(look.distance AS distance, url AS url))))"""
    )
    shortlists = points.join(
        find_nearest_neighbours(points, top_n, extent=256), "id", "left"
    ).select("point", F.slice(sort_array(candidates), 1, top_n + 1).alias("shortlist"))
    neighbours = F.filter(
        "shortlist", lambda candidate: candidate["url"] != col("image_url")
    )
    return (
        skew_aware_join(photos, shortlists, "point", spread_by=["image_url"])
        .select("image_url", posexplode(F.slice(neighbours, 1, top_n)))
        .selectExpr(
            "image_url",
            "pos + 1 AS similar_rank",
            "col.url AS similar_url",
            "col.distance",
        )
    )
