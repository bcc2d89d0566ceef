"""Lloyd's algorithm for k-means, computing the distances for each batch of points as one matrix product.

MLlib computes distances one point-centroid pair at a time, which is slow for the many centroids of a large index.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewright.functions.vectors import from_matrix, to_matrix
from lakewright.operators.nearest import find_nearest_neighbors

CONVERGENCE_TOLERANCE = 1e-4

_CLUSTER_SUMS_SCHEMA = "cell bigint, weight double, total array<double>"


def _compute_cluster_sums(points_df: DataFrame, centroids: np.ndarray) -> pa.Table:
    """Compute the total weight and weighted sum of each cluster's points. Only per-task partial sums are shuffled."""
    broadcast_centroids = points_df.sparkSession.sparkContext.broadcast(centroids)
    shape = centroids.shape

    def sum_by_cluster(
        chunks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(shape[0])
        totals = np.zeros(shape)
        for cluster_ids, chunk_weights, chunk_totals in chunks:
            np.add.at(weights, cluster_ids, chunk_weights)
            np.add.at(totals, cluster_ids, chunk_totals)
        if len(nonempty_ids := np.flatnonzero(weights)):
            yield pa.record_batch(
                {
                    "cell": nonempty_ids,
                    "weight": weights[nonempty_ids],
                    "total": from_matrix(totals[nonempty_ids]),
                }
            )

    def assign_clusters(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = to_matrix(batch["embedding"])
        weights = batch["weight"].to_numpy()
        return (
            find_nearest_neighbors(vectors, broadcast_centroids.value, 1)[0][:, 0],
            weights,
            vectors * weights[:, None],
        )

    def unpack_sums(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            batch["cell"].to_numpy(),
            batch["weight"].to_numpy(),
            to_matrix(batch["total"]),
        )

    partial_sums_df = points_df.mapInArrow(
        lambda batches: sum_by_cluster(map(assign_clusters, batches)),
        _CLUSTER_SUMS_SCHEMA,
    )
    try:
        return (
            partial_sums_df.repartition("cell")
            .mapInArrow(
                lambda batches: sum_by_cluster(map(unpack_sums, batches)),
                _CLUSTER_SUMS_SCHEMA,
            )
            .toArrow()
        )
    finally:
        broadcast_centroids.destroy()


def refine_centroids(
    points_df: DataFrame, centroids: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Move each centroid to the weighted mean of its cluster, until convergence or ``max_iterations`` is reached.

    ``points_df`` must have an ``embedding`` and a positive ``weight``, and is scanned once per iteration. The centroid
    of an empty cluster is left unchanged.
    """
    for _ in range(max_iterations):
        sums = _compute_cluster_sums(points_df, centroids)
        previous_centroids = centroids
        centroids = centroids.copy()
        centroids[sums["cell"].to_numpy()] = to_matrix(sums["total"]) * (
            1 / sums["weight"].to_numpy()[:, None]
        )
        if (
            np.linalg.norm(centroids - previous_centroids, axis=1).max()
            <= CONVERGENCE_TOLERANCE
        ):
            break
    return centroids
