"""Encode whole texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format a trainer memory-maps from disk.
In Python, read a value with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakewright.llm.batches import (
    WordCache,
    gather_and_concat,
    unflatten_bytes,
    split_words,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_TEXTS_PER_CALL = 256
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
# Covers every kind of boundary between words, digits, punctuation and whitespace.
_PROBE_TEXT = "It's one of the  best,\nin a way.\n\n 12 345\n6 ! ?\r\n\tcafé \u0301 's\n't  x-ray f(x) e.g. \n"


def resolve_tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file. Relative names are resolved against the ``TOKENIZER_DIR`` directory."""
    return Path(os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), name)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The encoder is created once and broadcast, at the size of the tokenizer file. Each Python worker then reuses one
    tokenizer and its word cache across all of its tasks.
    """

    def __init__(self, tokenizer: str):
        self.definition = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
        self.memo = WordCache(pa.large_binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_characters(self) -> set[str]:
        return {
            char
            for token in self.tokenizer.get_added_tokens_decoder().values()
            for char in token.content
        }

    @cached_property
    def _marks(self) -> bytes | None:
        """The punctuation before which texts can be split without changing their ids, or None if no split is safe."""
        if not self._added_characters.isdisjoint(" \n"):
            return None
        for delimiters in (
            "".join(set(_PUNCTUATION) - self._added_characters).encode(),
            b"",
        ):
            words = split_words(pa.array([_PROBE_TEXT]), marks=delimiters)
            if gather_and_concat(
                self._each(words.distinct.to_pylist()), *words[1:]
            ) == self._each([_PROBE_TEXT]):
                return delimiters
        return None

    def _each(self, texts: list[str]) -> pa.Array:
        ids, offsets = array("I"), [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return unflatten_bytes(np.array(ids, ID_TYPE), np.array(offsets) * ID_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. If tokens never span word boundaries, only uncached words are encoded."""
        if self._marks is None:
            return self._each(texts.to_pylist())
        words = split_words(texts, marks=self._marks)
        return gather_and_concat(
            self.memo.look_up(words.distinct, self._each), words.indices, words.offsets
        )
