"""Extract terms from texts and select the ones that predict a label.

A *term* is a lower-cased run of letters, such as ``idiot``, or a stem that matches all longer words with that prefix,
such as ``idiot+``. Stems are three to eight letters long, and let one term cover the inflected forms of a word.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import (
    DictionaryEncodedWords,
    bounded_slices,
    lengths_to_offsets,
    sliced_udf,
    split_words,
)
from lakewright.sources.workspace import materialize

STEM_LENGTHS = range(3, 9)
STEM_MARK = "+"
# Minimum number and fraction of positive texts, among those containing a term, for it to count as predictive.
MIN_SUPPORT = 4
MIN_PRECISION = 0.5
# A model's terms are sent to every task. Exceeding this limit raises an error rather than silently dropping terms.
MAX_TERMS = 2**21
# Maximum total number of hits across a model's training examples, equivalent to 32 MB.
MAX_HITS = 2**22


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate format: sorted (text, term) pairs and their occurrence counts."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all terms from the words, returning each term's source word index and the terms themselves."""
    runs = pc.split_pattern_regex(pc.utf8_lower(words.cast(pa.string())), r"[^\pL\pM]+")
    parent_indices = pc.list_parent_indices(runs).to_numpy()
    lengths = pc.utf8_length(runs.values).to_numpy()
    word_ids = [parent_indices[lengths > 0]]
    terms = [runs.values.filter(lengths > 0)]
    for length in STEM_LENGTHS:
        word_ids.append(parent_indices[lengths > length])
        terms.append(
            pc.utf8_replace_slice(
                runs.values.filter(lengths > length), length, 2**31, STEM_MARK
            )
        )
    return np.concatenate(word_ids), pa.concat_arrays(terms)


def _count_terms_per_text(
    words: DictionaryEncodedWords,
    word_ids: np.ndarray,
    term_ids: np.ndarray,
    n_terms: int,
) -> TermCounts:
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(words.distinct)))
    terms_per_word = pa.LargeListArray.from_arrays(
        offsets, term_ids[np.argsort(word_ids, kind="stable")]
    )
    positions = np.flatnonzero((offsets[1:] > offsets[:-1])[words.indices])
    matches = terms_per_word.take(words.indices[positions])
    text_ids = (np.searchsorted(words.offsets, positions, "right") - 1)[
        pc.list_parent_indices(matches).to_numpy()
    ]
    pair_keys, counts = np.unique(
        text_ids * n_terms + matches.values.to_numpy(), return_counts=True
    )
    return TermCounts(*np.divmod(pair_keys, max(1, n_terms)), counts)


def find_terms(texts: pa.Array, vocabulary: Sequence[str]) -> TermCounts:
    """Count the occurrences of each vocabulary term in each text. The vocabulary's terms must be distinct."""
    words = split_words(texts)
    word_ids, terms = _extract_terms(words.distinct)
    term_ids = (
        pc.index_in(terms, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )
    return _count_terms_per_text(
        words, word_ids[term_ids >= 0], term_ids[term_ids >= 0], len(vocabulary)
    )


def _aggregate_term_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[chunk] for batch in batches for chunk in bounded_slices(batch["text"])
    ):
        words = split_words(examples["text"])
        word_ids, terms = _extract_terms(words.distinct)
        terms = terms.dictionary_encode()
        hits = _count_terms_per_text(
            words, word_ids, terms.indices.to_numpy(), len(terms.dictionary)
        )
        positives = np.bincount(
            hits.term, examples["label"].to_numpy()[hits.text]
        ).astype(np.float64)
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                "texts": np.bincount(hits.term),
                "positives": positives,
            }
        )


def select_predictive_terms(examples: DataFrame) -> list[str]:
    """Return all terms that predict a positive label, sorted by descending likelihood ratio and then by name.

    ``examples`` must have a ``text`` column and a ``label`` column with values from 0 to 1.
    """
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    partial_totals = examples.select("text", "label").mapInArrow(
        _aggregate_term_totals, "term string, texts bigint, positives double"
    )
    aggregations = F.sum("texts").alias("texts"), F.round(F.sum("positives"), 6).alias(
        "positives"
    )
    totals = partial_totals.groupBy("term").agg(*aggregations)
    positives = F.col("positives")
    negatives = F.col("texts") - F.col("positives")
    precision = positives / F.col("texts")
    negative_llr = F.when(
        negatives > 0, negatives * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = positives * F.log(precision / base_rate) + negative_llr
    predictive = totals.filter(
        (positives >= MIN_SUPPORT)
        & (precision >= MIN_PRECISION)
        & (precision > base_rate)
    )
    scored_terms = (
        predictive.select("term", log_likelihood_ratio.alias("evidence"))
        .limit(MAX_TERMS + 1)
        .toArrow()
    )
    if len(scored_terms) > MAX_TERMS:
        raise ValueError(
            f"the examples have more than {MAX_TERMS} telling terms; take fewer examples"
        )
    return scored_terms.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def collect_hits(
    examples: DataFrame,
    find_hits: Callable[[pa.Array], TermCounts],
    max_hits: int = MAX_HITS,
) -> tuple[np.ndarray, TermCounts]:
    """Collect the labels and hits of a bounded sample to the driver. The texts stay on the executors.

    An example is either included with all its hits or dropped. If the total exceeds ``max_hits``, examples with more
    hits are less likely to be sampled, so large groups of long near-duplicates are downsampled and the rest are kept.
    """

    def find_hits_per_text(texts: pa.Array) -> pa.Array:
        hits = find_hits(texts)
        entries = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in hits[1:]], ["term", "count"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(hits.text, np.arange(len(texts) + 1)), entries
        )

    hits_col = sliced_udf(find_hits_per_text, "array<struct<term: int, count: int>>")(
        "text"
    )
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(2**40)) / 2**40
    hits_df = examples.select(
        "label", hits_col.alias("hits"), draw.alias("draw")
    ).withColumn("size", F.array_size("hits"))
    prioritized_df = materialize(
        hits_df.withColumn("turn", F.col("draw") * F.col("size"))
    )
    priorities = prioritized_df.select("turn", "size").toArrow().sort_by("turn")
    cutoff = (
        priorities["turn"]
        .to_numpy()[np.cumsum(priorities["size"].to_numpy()) > max_hits]
        .min(initial=np.inf)
    )
    sample = (
        prioritized_df.filter(F.col("turn") < float(cutoff))
        .select("label", "hits")
        .toArrow()
    )
    hits = sample["hits"].combine_chunks()
    term_ids, counts = (field.to_numpy() for field in hits.flatten().flatten())
    return sample["label"].to_numpy(), TermCounts(
        pc.list_parent_indices(hits).to_numpy(), term_ids, counts
    )
