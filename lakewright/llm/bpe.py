"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected, ignoring word boundaries, and the leaves are encoded by different tasks. The halves
are then merged bottom-up by re-encoding a window around their boundary. The window doubles in size until the token ids
at both of its ends exactly match those of the halves.

The result is identical to encoding the whole text at once. A BPE token sequence is the encoding of its text if every
adjacent pair is, and every pair in the result comes from either a half or the window. Pre-tokenization needs only a few
characters of context, or the length of a special token, and the spans that must match are longer than that.
"""

import json
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.llm.batches import gather_and_concat, flatten_bytes, sliced_udf
from lakewright.llm.columns import text_or_empty
from lakewright.llm.tokens import ID_BYTES, ID_TYPE, TextEncoder
from lakewright.operators.python_stages import broadcast_with_code, flat_map_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
LEAF_CHARS = 16_384
_MIN_MATCHING_TOKENS = 16


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Unprintable bytes use code points from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }


class ByteCodec(TextEncoder):
    """A lossless byte-level encoder that can also decode and merge token sequences."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        strips_space = any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel"
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or strips_space
        ):
            raise ValueError(
                f"{tokenizer} is not a byte-level tokenizer that keeps its text unchanged"
            )
        self.agreeing_tokens = max(
            [
                _MIN_MATCHING_TOKENS,
                *(len(token["content"].encode()) for token in added_tokens),
            ]
        )

    @cached_property
    def _spellings(self) -> list[bytes]:
        alphabet = _byte_alphabet()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else bytes(map(alphabet.get, token))
            )
        return token_bytes

    @cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to text."""
        data, offsets = flatten_bytes(encoded)
        clamped_ids = np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        text_bytes = gather_and_concat(
            self._spelling_table, clamped_ids, offsets // ID_BYTES
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode(errors="replace") for value in text_bytes.to_pylist()],
                pa.string(),
            )

    def _is_inside_character(self, ids: np.ndarray, index: int) -> bool:
        return 0 < index < len(ids) and self._spellings[ids[index]][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation."""
        overlap = self.agreeing_tokens
        while True:
            start, stop = max(0, len(left) - 2 * overlap), min(len(right), 2 * overlap)
            while self._is_inside_character(left, start):
                start -= 1
            while self._is_inside_character(right, stop):
                stop += 1
            text = b"".join(
                self._spellings[token_id] for token_id in (*left[start:], *right[:stop])
            ).decode()
            window = np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            left_matches = start == 0 or np.array_equal(
                window[:overlap], left[start : start + overlap]
            )
            right_matches = stop == len(right) or np.array_equal(
                window[-overlap:], right[stop - overlap : stop]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[stop:]])
            overlap *= 2

    def join_tree(self, leaves: Sequence[bytes]) -> np.ndarray:
        """Recursively merge the token ids of ordered leaves into the token ids of the full text."""
        if len(leaves) == 1:
            return np.frombuffer(leaves[0], ID_TYPE)
        middle = len(leaves) // 2
        return self.join(
            self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:])
        )


def bisect_text(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively bisect the text and yield leaves of at most ``leaf_chars`` characters, in order."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from bisect_text(text[: len(text) // 2], leaf_chars)
        yield from bisect_text(text[len(text) // 2 :], leaf_chars)


def encode_documents(
    documents: DataFrame, tokenizer: str = BYTE_TOKENIZER, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Tokenize every row, including duplicates and rows with a null id, and return ``doc_id`` and ``ids``.

    Null text produces no tokens, and special token strings are encoded as special tokens. Only texts longer than
    ``leaf_chars`` are shuffled. Their leaves are distributed across the cluster even if a third of them are duplicates.
    """
    codec = broadcast_with_code(documents.sparkSession, ByteCodec(tokenizer))
    encode_udf = sliced_udf(
        lambda texts: codec.value.encode(texts).cast(pa.binary()), "binary"
    )

    def split_into_leaves(
        doc_id: int | None, text_hash: int, text: str
    ) -> Iterator[tuple]:
        return (
            (doc_id, text_hash, index, leaf)
            for index, leaf in enumerate(bisect_text(text, leaf_chars))
        )

    def merge_leaves(trees: pa.Array) -> pa.Array:
        return pa.array(
            [codec.value.join_tree(leaves.as_py()).tobytes() for leaves in trees],
            pa.binary(),
        )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    long_texts_df = texts_df.filter(is_long).select(
        "doc_id", F.xxhash64("text"), "text"
    )
    merged_df = (
        flat_map_rows(
            long_texts_df,
            split_into_leaves,
            "doc_id bigint, text_hash bigint, leaf int, text string",
        )
        .repartition("doc_id", "text_hash", "leaf")
        .withColumn("ids", encode_udf("text"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_set(F.struct("leaf", "ids")))["ids"].alias("leaves"),
            F.count_if(F.col("leaf") == 0).cast("int").alias("rows"),
        )
        .withColumn("ids", arrow_function(merge_leaves, "binary")("leaves"))
    )
    long_encoded_df = merged_df.select(
        "doc_id", F.explode(F.array_repeat("ids", F.col("rows"))).alias("ids")
    )
    return (
        texts_df.filter(~is_long)
        .select("doc_id", encode_udf("text").alias("ids"))
        .unionByName(long_encoded_df)
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    Null ``ids`` decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = broadcast_with_code(encoded_df.sparkSession, ByteCodec(tokenizer))
    return encoded_df.withColumn(
        "text", sliced_udf(lambda ids: codec.value.decode(ids), "string")("ids")
    )
