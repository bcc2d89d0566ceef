"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance is computed in a single scan. Tasks center each batch before multiplying, and the partial moments are
merged by tree aggregation, so the driver receives one matrix regardless of input size. The transform is map-only.

A vector is *valid* if it matches the model's dimensionality and all its elements are finite. Invalid vectors, including
nulls, are excluded from the fit and whitened to null. Vectors are not deduplicated, and ids are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import from_matrix
from lakewright.llm.spectrum import leading_eigenpairs
from lakewright.operators.python_stages import broadcast_with_code

NUM_COMPONENTS = 32
# The covariance matrix takes 128 MB at this size, which bounds the data collected and broadcast.
MAX_DIMENSIONS = 4096

_MERGE_FAN_IN = 64
_MOMENTS_SCHEMA = (
    "count bigint, origin array<double>, total array<double>, scatter array<double>"
)


@dataclass(frozen=True)
class VectorMoments:
    """Mergeable vector statistics: ``count``, ``total`` relative to ``origin``, and ``scatter`` matrix about the mean.

    ``origin`` is one of the vectors. Shifting by it preserves precision for data far from 0 and keeps integers exact.
    """

    count: int
    origin: np.ndarray
    total: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "VectorMoments":
        """Compute the moments of a matrix's rows. The matrix may be empty."""
        origin = vectors[:1].sum(axis=0)
        shifted = vectors - origin
        total = shifted.sum(axis=0)
        shifted -= total / max(1, len(vectors))
        return cls(len(vectors), origin, total, shifted.T @ shifted)

    def merge(self, other: "VectorMoments") -> "VectorMoments":
        """Return the combined moments of both sets of vectors."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        other_total = other.total + other.count * (other.origin - self.origin)
        mean_delta = other_total / other.count - self.total / self.count
        between_scatter = np.outer(mean_delta, mean_delta) * (
            self.count * other.count / count
        )
        return VectorMoments(
            count,
            self.origin,
            self.total + other_total,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix (normalized by ``count``)."""
        return self.scatter / max(1, self.count)


@dataclass(frozen=True)
class WhiteningModel:
    """The training vectors' ``moments``, principal ``components`` (one per row), and per-component ``variances``."""

    moments: VectorMoments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()


def extract_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the valid vectors as a float64 matrix."""
    is_valid = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dimensions
    elements = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = elements.astype(np.float64).reshape(is_valid.sum(), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def expand_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Place ``values`` at the positions of the valid rows and fill the other positions with nulls."""
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def infer_dimensions(df: DataFrame, column: str = "embedding") -> int:
    """Return the most common length among non-empty vectors, or 0 if there are none. Ties go to the larger length."""
    length_counts_df = (
        df.select(F.array_size(column).alias("length"))
        .groupBy("length")
        .count()
        .filter("length > 0")
    )
    most_common = length_counts_df.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common.length if most_common else 0


def compute_vector_moments(
    df: DataFrame, column: str, dimensions: int
) -> VectorMoments:
    """Compute the moments of all valid vectors using tree aggregation."""
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} entries, not {dimensions}")

    def merge_all(partials: Iterable[VectorMoments]) -> VectorMoments:
        return reduce(
            VectorMoments.merge, partials, VectorMoments.of(np.empty((0, dimensions)))
        )

    def merge_and_serialize(
        partials: Iterable[VectorMoments],
    ) -> Iterator[pa.RecordBatch]:
        if (merged := merge_all(partials)).count:
            arrays = {
                name: from_matrix(getattr(merged, name).reshape(1, -1))
                for name in ("origin", "total", "scatter")
            }
            yield pa.record_batch({"count": [merged.count], **arrays})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[VectorMoments]:
        for count, *arrays in (row for batch in batches for row in zip(*batch.columns)):
            origin, total, scatter = (array.values.to_numpy() for array in arrays)
            yield VectorMoments(
                count.as_py(), origin, total, scatter.reshape(dimensions, dimensions)
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            VectorMoments.of(extract_valid_vectors(batch[0], dimensions)[1])
            for batch in batches
        )

    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    partials_df = (
        df.select(column)
        .coalesce(num_partitions)
        .mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), _MOMENTS_SCHEMA
        )
    return merge_all(deserialize(partials_df.toArrow().to_batches()))


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    num_components: int = NUM_COMPONENTS,
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors. ``dimensions`` defaults to the result of ``infer_dimensions``.

    Zero-variance directions cannot be whitened, so rank-deficient data may yield fewer components than requested, and
    empty or constant input yields none. The order of components with equal variance is unspecified.
    """
    moments = compute_vector_moments(
        df, column, infer_dimensions(df, column) if dimensions is None else dimensions
    )
    return WhiteningModel(
        moments, *leading_eigenpairs(moments.covariance, num_components)
    )


def with_whitened(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the mean-centered vector projected onto each component and divided by its standard deviation."""
    origin = model.moments.origin
    mean_offset = model.moments.total / max(1, model.moments.count)
    projection = broadcast_with_code(
        df.sparkSession, model.components.T / np.sqrt(model.variances)
    )

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = extract_valid_vectors(vectors, len(origin))
        return expand_with_nulls(
            from_matrix((matrix - origin - mean_offset) @ projection.value), is_valid
        )

    return df.withColumn("whitened", arrow_function(project, "array<double>")(column))


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    This measures rounding error on the training vectors, and distribution drift on other vectors.
    """
    num_components = len(model.variances)
    covariance = compute_vector_moments(
        with_whitened(df.select(column), model, column), "whitened", num_components
    ).covariance
    return float(abs(covariance - np.eye(num_components)).max(initial=0.0))
