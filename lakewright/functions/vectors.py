"""Expressions over numeric arrays, and conversions to and from NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.numbers import is_finite


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check whether the array has exactly ``dimensions`` values, all non-null and finite. Never returns null."""
    is_valid = (F.size(vector) == dimensions) & F.forall(vector, is_finite)
    return F.coalesce(is_valid, F.lit(False))


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def pack_vector(vector: Column) -> Column:
    """Serialize equal-length vectors as little-endian float32 bytes, a format that ``to_matrix`` also accepts.

    Spark writes, reads and converts arrays element by element, but copies binary values in bulk.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        matrix = np.asarray(vectors.flatten(), "<f4").reshape(len(vectors), -1)
        return pa.array([row.tobytes() for row in matrix], pa.binary())

    return arrow_function(pack, "binary")(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a float64 matrix with one row per vector.

    The vectors must have equal length, and can be lists or the output of ``pack_vector``.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.type in (pa.binary(), pa.large_binary()):
        values = np.frombuffer(b"".join(vectors.to_numpy(zero_copy_only=False)), "<f4")
    else:
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
