"""Approximate nearest-neighbour search for low-dimensional points, at linear cost.

Points are sorted along several Z-order curves, each with a different shift (Liao et al.,
"High Dimensional Similarity Search with Space Filling Curves", 2001). Each curve is split into
segments with equal point counts, and each segment is searched independently. Nearby points
separated on one curve tend to share a segment on another, and dense regions get more segments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from slabworks.operators.sequences import with_row_number
from slabworks.runtime import materialize, save_with_metrics
from slabworks.schemas import DOUBLE, struct_of

NUM_CURVES = 8
CURVE_SEGMENT_SIZE = 256


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    extent: float,
    n_curves: int = NUM_CURVES,
    segment_size: int = CURVE_SEGMENT_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest ``neighbours`` of each ``id`` as structs of ``distance`` and ``id``.

    ``points`` has a unique ``id`` and a ``point``, an array of coordinates from 0 to ``extent``.
    Distances are exact, and the result does not depend on how the input is partitioned.
    """
    if segment_size < 2 * (k + 1):
        raise ValueError("a stretch must hold at least 2 * (k + 1) points")

    @arrow_udf("binary")
    def compute_curve_key(point: pa.Array, curve: pa.Array) -> pa.Array:
        coordinates = _to_matrix(point) / extent
        shifts = np.random.default_rng(0).random((n_curves, coordinates.shape[1]))
        return _z_order_keys((coordinates + shifts[curve.to_numpy()]) / 2)

    def search_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("position").combine_chunks()
        sq_distances = sum(
            (axis[:, None] - axis) ** 2
            for axis in _to_matrix(segment["point"].chunk(0)).T
        )
        np.fill_diagonal(sq_distances, np.inf)
        n_neighbours = min(k, len(segment) - 1)
        neighbour_idx = sq_distances.argpartition(n_neighbours, axis=1)[
            :, :n_neighbours
        ]
        query_idx = np.indices(neighbour_idx.shape)[0].ravel()
        neighbour_idx = neighbour_idx.ravel()
        columns = (
            segment["id"].take(query_idx),
            segment["id"].take(neighbour_idx),
            np.sqrt(sq_distances[query_idx, neighbour_idx]),
        )
        return pa.table(list(columns), ["id", "other", "distance"])

    curve_points = points.select(
        "id", "point", explode(lit(list(range(n_curves)))).alias("curve")
    )
    curve_points, metrics = save_with_metrics(
        materialize,
        curve_points.withColumn("key", compute_curve_key("point", "curve")),
        rows=count("*"),
    )
    n_points = max(1, metrics["rows"] // n_curves)
    n_segments = -(-n_points // segment_size)

    # Use range partitions as blocks because they stay balanced regardless of point density.
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    partitioned = curve_points.repartitionByRange("curve", "key", "id")
    partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
    id_type = points.schema["id"].dataType
    candidate_pairs = (
        with_row_number(partitioned, ["curve"], ["key", "id"], col("range"))
        .withColumn("stretch", floor((col("position") - 1) * (n_segments / n_points)))
        .repartition(
            max(parallelism, n_curves * n_segments // 1_000), "curve", "stretch"
        )
        .groupBy("curve", "stretch")
        .applyInArrow(
            search_segment, struct_of(id=id_type, other=id_type, distance=DOUBLE)
        )
    )
    candidates = collect_set(struct("distance", col("other").alias("id")))
    return candidate_pairs.groupBy("id").agg(
        F.slice(sort_array(candidates), 1, k).alias("neighbours")
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)


def _z_order_keys(unit_coordinates: np.ndarray) -> pa.Array:
    """Interleave the bits of coordinates in [0, 1] into binary keys, most significant bit first."""
    quantized = (unit_coordinates * 2**32).clip(0, 2**32 - 1).astype(">u4")
    bits = np.unpackbits(quantized[..., None].view(np.uint8), axis=2)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(quantized), -1), axis=1)
    return pa.array([key.tobytes() for key in keys], pa.binary())
