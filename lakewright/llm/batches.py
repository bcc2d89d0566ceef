"""Vectorized operations on the text batches that a task processes.

Words repeat heavily in a corpus, so operators split a batch into words without copying it, run expensive computations
once per distinct word, and map the results back to the texts with NumPy.
"""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from lakewright.functions.evaluation import arrow_function

BATCH_BYTES = 7 * 2**20
SLICE_BYTES = 2 * 2**20
MEMO_BYTES = 48 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a limit.

    Spark's default suits narrow rows. With text, each task would hold several off-heap copies of about 64 MB each.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def bounded_slices(values: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each covering at most ``scale * SLICE_BYTES`` bytes.

    A value that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + scale * SLICE_BYTES, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain the memory used for the slices.
    pa.default_memory_pool().release_unused()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to size-bounded slices of a string or binary column, with nulls as empty."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in bounded_slices(values):
                yield func(values[row_slice].fill_null(""))

    limit_arrow_batch_size(SparkSession.active())
    return arrow_function(apply_to_slices, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. This is the inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def gather_and_concat(
    table: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up ``indices`` in ``table`` and concatenate the resulting byte strings within each segment."""
    data, value_offsets = flatten_bytes(table.take(indices))
    return unflatten_bytes(data, value_offsets[offsets])


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as ``indices`` into their ``distinct`` words. Text i is ``indices[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, at_line_breaks: bool = True, marks: bytes = b""
) -> DictionaryEncodedWords:
    """Split texts losslessly before each space or line break that follows a visible character.

    Each word keeps its leading whitespace, as in most tokenizers. Texts are also split between an ASCII letter and any
    of the ASCII characters in ``marks``, which reduces the number of distinct words.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_separator = (
        (data == ord(" ")) | (data == ord("\n")) if at_line_breaks else data == ord(" ")
    )
    splits = np.flatnonzero(is_separator[1:] & (data[:-1] > ord(" "))) + 1
    # In UTF-8, every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
    second_last = data.take(splits - 2, mode="clip")
    third_last = data.take(splits - 3, mode="clip")
    is_boundary[
        splits[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = True
    if marks:
        splits = np.flatnonzero(_byte_mask(data[1:], marks)) + 1
        is_boundary[
            splits[_byte_mask(data[splits - 1], string.ascii_letters.encode())]
        ] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = unflatten_bytes(data, word_offsets, pa.large_string()).dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in target_bytes for byte in range(256))),
        bool,
    )


class WordCache:
    """Memoizes a function per word. Once the cache exceeds ``MEMO_BYTES``, only the latest lookup is retained."""

    def __init__(self, value_type: pa.DataType):
        self.words = pa.chunked_array([], pa.large_string())
        self.values = pa.array([], value_type)

    def look_up(
        self, words: pa.Array, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return the values for an array of distinct words, calling ``compute`` once with all cache misses."""
        positions = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        hit_slots = np.flatnonzero(positions >= 0)
        slots[positions[hit_slots]] = hit_slots
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self.words) + np.arange(len(misses))
        self.values = pa.concat_arrays([self.values, compute(misses.to_pylist())])
        self.words = pa.chunked_array([*self.words.chunks, misses])
        values = self.values.take(slots)
        if self.words.nbytes + self.values.nbytes > MEMO_BYTES:
            self.words, self.values = pa.chunked_array([words]), values
        return values
