"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Standard MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first shuffles the set's
elements across the universe, and coordinate k is the set's minimum under the second, circularly shifted by k positions.
An element's values for all coordinates are therefore one contiguous slice of a lookup table.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size
produces a single shingle, and a text without words produces none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakewright.llm.batches import lengths_to_offsets

SKETCH_SCHEMA = "size bigint, digest binary, buckets array<bigint>"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    product = (hashes ^ values) * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures with ``bands * band_rows`` coordinates.

    With the defaults, the probability that two sets share no LSH band is about 5e-6 at Jaccard similarity 0.75 and
    about 5e-8 at 0.8. Only these parameters are broadcast; each worker generates the permutations from the seed.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    universe_bits: int = 22
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation, and a view of the second one in which column k is shifted by k positions."""
        rng = np.random.default_rng(self.seed)
        universe = np.arange(2**self.universe_bits, dtype=np.uint32)
        initial = rng.permutation(universe)
        second = rng.permutation(universe)
        num_shifts = self.bands * self.band_rows
        return initial, np.lib.stride_tricks.sliding_window_view(
            np.pad(second, (0, num_shifts - 1), "wrap"), num_shifts
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed word shingles of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.cast(pa.large_binary()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )
        word_hashes = vocabulary_hashes[words.indices.to_numpy()[is_word]]
        window_hashes = np.zeros(
            max(0, len(word_hashes) - self.shingle_words + 1), np.uint64
        )
        for offset in range(self.shingle_words):
            window_hashes = _mix_hashes(
                window_hashes, word_hashes[offset : offset + len(window_hashes)]
            )
        for start, stop in pairwise(
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
        ):
            if stop - start >= self.shingle_words:
                hashes = np.sort(window_hashes[start : stop - self.shingle_words + 1])
                yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
            else:
                short_text_hashes = (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:stop])]
                    if stop > start
                    else []
                )
                yield np.array(short_text_hashes, np.uint64)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        initial, shifted = self.permutations
        positions = initial[hashes >> np.uint64(64 - self.universe_bits)]
        min_hashes = np.full(
            self.bands * self.band_rows, np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                shifted[positions[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``size``, 128-bit ``digest`` and LSH band keys (``buckets``) of each text's shingle set."""
        shingle_sets = list(self.shingle_hashes(texts))
        signatures = np.array(
            [self.signature(hashes) for hashes in shingle_sets]
        ).reshape(-1, self.bands, self.band_rows)
        band_keys = np.arange(1, self.bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        for row in range(self.band_rows):
            band_keys = _mix_hashes(band_keys, signatures[:, :, row])
        fields = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": pa.array(list(band_keys.view(np.int64)), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))
