"""Language identification by multinomial naive Bayes over hashed character n-grams.

Features are the 1- to 4-grams of each lowercased run of letters, with a boundary marker at both ends. Spark aggregates
their counts over all labelled texts. The resulting matrix of log-probabilities has a fixed size and is broadcast.

A batch is scored by multiplying that matrix with two sparse ones: texts by distinct words, and words by n-gram buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import (
    bounded_slices,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sliced_udf,
    split_words,
    segment_sums,
)
from lakewright.llm.columns import unique_column_name, with_fields
from lakewright.operators.python_stages import broadcast_with_code

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
# At four bytes per element, this caps the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256
MIN_CONFIDENCE = 0.65

_PREDICTION_SCHEMA = "lang_pred string, score double"
_CHARACTERS_PER_BLOCK = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_ngram_entries(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sparse word-by-bucket matrix in size-bounded blocks, with one (word, bucket) index pair per n-gram."""
    lowercased = pc.utf8_lower(words)
    word_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    text = " ".join(["", *lowercased.to_pylist(), " " * MAX_NGRAM_LENGTH])
    for block_start in range(0, len(text) - MAX_NGRAM_LENGTH, _CHARACTERS_PER_BLOCK):
        block = text[
            block_start : block_start + _CHARACTERS_PER_BLOCK + MAX_NGRAM_LENGTH - 1
        ]
        code_points = np.frombuffer(block.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        symbols = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
        size = len(code_points) - MAX_NGRAM_LENGTH + 1
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.int32),
            np.diff(np.clip(word_offsets - block_start, 0, size)),
        )
        hashes = np.zeros(size, np.uint64)
        interior_is_alpha = np.ones(size, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + symbols[offset : offset + size]) * _HASH_MULTIPLIER
            if offset >= 2:
                interior_is_alpha &= is_letter[offset - 1 : offset - 1 + size]
            ngram_starts = np.flatnonzero(
                interior_is_alpha
                if offset >= 2
                else is_letter[:size] | is_letter[offset : offset + size]
            )
            yield word_ids[ngram_starts], (
                hashes[ngram_starts] >> np.uint64(64 - BUCKET_BITS)
            ).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: the sorted ``languages``, their log-priors and their per-bucket log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its confidence score for each text."""
        words = split_words(texts)
        entries = list(iter_ngram_entries(words.distinct))

        def sum_weights_per_text(weights: np.ndarray) -> np.ndarray:
            word_sums = np.zeros(len(words.distinct))
            for word_ids, buckets in entries:
                word_sums += np.bincount(
                    word_ids, weights.take(buckets), len(word_sums)
                )
            return segment_sums(word_sums[words.indices], words.offsets)

        best_index = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            ngram_counts = sum_weights_per_text(np.ones(NUM_BUCKETS))
            has_ngrams = ngram_counts > 0
            log_joint = (
                np.column_stack(
                    [sum_weights_per_text(row) for row in self.log_probabilities]
                )
                + self.log_priors
            )[has_ngrams]
            # Apply temperature scaling: overlapping n-grams are highly correlated, so the raw posterior would be 1 for
            # almost any text.
            scaled_logits = (
                log_joint - log_joint.max(axis=1, keepdims=True)
            ) / np.sqrt(ngram_counts[has_ngrams])[:, None]
            best_index[has_ngrams], confidence[has_ngrams] = log_joint.argmax(
                axis=1
            ), 1 / np.exp(scaled_logits).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays([labels, confidence], ["lang_pred", "score"])


def _count_ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(NUM_BUCKETS)
            for row_slice in bounded_slices(texts):
                words = split_words(texts[row_slice])
                word_counts = np.bincount(words.indices)
                for word_ids, buckets in iter_ngram_entries(words.distinct):
                    counts += np.bincount(
                        buckets, word_counts.take(word_ids), NUM_BUCKETS
                    )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero].astype(np.int64),
                }
            )


def train_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on all rows with non-null ``text`` and ``lang``. Duplicate rows are counted each time they occur.

    If there are no such rows, the model has no languages. Only counts per language and bucket are shuffled and
    collected.
    """
    labelled_df = documents.select("lang", "text").dropna()
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"column lang has more than {MAX_LANGUAGES} values")
    limit_arrow_batch_size(documents.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngram_buckets, "lang string, bucket bigint, count bigint"
    )
    bucket_counts = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    lang_indices = pc.index_in(
        bucket_counts["lang"], pa.array(doc_counts, pa.string())
    ).to_numpy()
    counts = np.full((len(doc_counts), NUM_BUCKETS), smoothing)
    counts[lang_indices, bucket_counts["bucket"].to_numpy()] += bucket_counts[
        "count"
    ].to_numpy()
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    return LanguageModel(
        tuple(doc_counts),
        log_priors,
        np.log(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32),
    )


def _make_predict_udf(documents: DataFrame, model: LanguageModel):
    broadcast_model = broadcast_with_code(documents.sparkSession, model)
    return sliced_udf(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the text. Ties resolve to the first language.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Each
    row is scored independently, regardless of its id, and no shuffle is needed.
    """
    return with_fields(documents, _make_predict_udf(documents, model)("text"))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` with a score of at least ``min_confidence``.

    ``languages`` defaults to all of the model's languages. Rows whose text is null or has no letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    temp_name = unique_column_name(documents, "prediction")
    prediction = F.col(temp_name)
    is_allowed = prediction["lang_pred"].isin(*(languages or model.languages)) & (
        prediction["lang_pred"] != UNDETERMINED
    )
    predicted_df = documents.withColumn(
        temp_name, _make_predict_udf(documents, model)("text")
    )
    return predicted_df.filter(
        is_allowed & (prediction["score"] >= min_confidence)
    ).drop(temp_name)
