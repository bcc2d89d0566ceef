"""Small test corpora and pure Python reference implementations of several operators."""

import random
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lakewright.llm.tokens import ID_TYPE, resolve_tokenizer_path
from lakewright.session import create_small_df

# Synthetic edge cases: whitespace variants, special tokens, combining marks, emoji and long runs of one character.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's   they'll 've 'S x'd!!'s  ",
    "no  break  em　 wide\u0085 next\x1c \x00 end",
    "one<|endoftext|>two <|endoftext|> <|startoftext|>.<|endoftext",
    "İstanbul ΟΔΟΣ. Straße ﬁn é ́ a≠",
    "日本語のテキスト。空白なし🙂🙂\U0010ffff",
    "12345 67.89 2024-01-02, ***",
    "=" * 700 + " " * 300 + "z" * 500,
]

_FRAGMENTS = [
    *"ab sté'.,!=1\n\t  ́語🙂Σ",
    "  ",
    "'re",
    "the ",
    " of",
    "ing",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(st.sampled_from(_FRAGMENTS), max_size=150).map(
    "".join
)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame, assigning sequential IDs from 0 unless given an ID-to-text mapping."""
    return create_text_df(
        spark, texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    )


def create_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bdfgklmnprstvaeiou", k=7)) for _ in range(count)]


def sentences(seed: int, count: int, length: int = 6) -> list[str]:
    """Generate random sentences that start with an article."""
    return [
        " ".join(["The", *words(seed * 1000 + i, length)]) + "." for i in range(count)
    ]


def edited(original: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of the word list with `num_edits` randomly chosen words replaced."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(original)), num_edits),
            words(10**6 + seed, num_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def id_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def all_pairs_components(
    sets: Mapping[int, set[Hashable]], threshold_percent: int = 75
) -> dict[int, int]:
    """Compute connected components of similar sets using all-pairs Jaccard similarity."""

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return 100 * intersection_size >= threshold_percent * (
            len(a) + len(b) - intersection_size
        )

    pairs = combinations([(key, value) for key, value in sets.items() if value], 2)
    edges = [(src, dst) for (src, a), (dst, b) in pairs if is_similar(a, b)]
    return reference_components(sets, edges)
