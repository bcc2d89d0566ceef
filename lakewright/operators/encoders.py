"""Text embedding with a built-in encoder or a custom model."""

import hashlib
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakewright.functions.vectors import from_matrix, l2_normalize
from lakewright.operators.python_stages import make_model_udf

# Maps texts to a matrix with one row per text.
Model = Callable[[list[str]], np.ndarray]

HASHED_WORDS = "hashed-words"

_NON_ASCII_WHITESPACE = r"[^\P{Z} ]|\x{85}"


def hashed_word_counts(texts: list[str], slots: int = 384) -> np.ndarray:
    """Count each text's lowercased words by feature hashing into ``slots`` buckets, using the first four MD5 bytes.

    Only the distinct words in a batch are hashed in Python; tokenization and counting are vectorized.
    """
    lowercased = pa.array([text.lower() for text in texts], pa.large_string())
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowercased, _NON_ASCII_WHITESPACE, " ")
    )
    encoded_tokens = pc.dictionary_encode(tokens.flatten())
    vocabulary = encoded_tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    bucket_by_token = (
        np.frombuffer(
            b"".join(hashlib.md5(word).digest() for word in vocabulary), ">u4"
        )[::4]
        % slots
    )
    token_ids = encoded_tokens.indices.to_numpy()
    flat_indices = (
        pc.list_parent_indices(tokens).to_numpy() * slots + bucket_by_token[token_ids]
    )
    is_non_empty = np.array(list(map(bool, vocabulary)), bool)[token_ids]
    return np.bincount(
        flat_indices[is_non_empty], minlength=len(texts) * slots
    ).reshape(len(texts), slots)


@dataclass(frozen=True)
class Encoder:
    """A text encoder identified by name and revision. Each worker loads it once, so no weights pass through the driver.

    The name is either ``hashed-words`` or a ``package.module:function`` path to a factory that takes the revision and
    returns a model. The factory must be importable on the executors.
    """

    name: str = HASHED_WORDS
    revision: str = "1"

    def load(self) -> Model:
        """Load and return the model."""
        if self.name != HASHED_WORDS:
            return pkgutil.resolve_name(self.name)(self.revision)
        if self.revision != "1":
            raise ValueError(f"{HASHED_WORDS} has no revision {self.revision}")
        return hashed_word_counts

    def embed(self, text: Column, unit_length: bool = True) -> Column:
        """Return the embedding of each non-null text, L2-normalized by default."""

        def load_predict_fn() -> Callable[[pa.Array], pa.Array]:
            model = self.load()

            def encode(texts: pa.Array) -> pa.Array:
                vectors = np.asarray(model(texts.to_pylist()), np.float64)
                return from_matrix(
                    (l2_normalize(vectors) if unit_length else vectors).astype(
                        np.float32
                    )
                )

            return encode

        model_name = f"{'unit' if unit_length else 'raw'} vectors of {self.name}"
        return make_model_udf(
            load_predict_fn, "array<float>", 4096, model_name, self.revision
        )(text)


DEFAULT_ENCODER = Encoder()
