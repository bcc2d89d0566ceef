"""A segmented inverted index.

A *segment* is a bounded-size batch of documents, so posting lists do not grow with the corpus, even for very common
terms. The index is built in a single map over the texts, without a shuffle.

A *term* is a maximal run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.llm.batches import (
    bounded_slices,
    unflatten_bytes,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    sliced_udf,
)
from lakewright.llm.columns import text_or_empty
from lakewright.sources.workspace import materialize

# A posting holds the document's index within its segment and the term frequency.
POSTING_DTYPE = np.dtype([("place", "<i4"), ("count", "<i4")])
# Maximum size of the term filter to broadcast. Above this size, all terms are indexed.
WANTED_TERMS_BYTES = 16 * 2**20

_SEGMENT_SLICES = 4
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "holders": pa.int64(),
        "postings": pa.binary(),
        "total_length": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized postings, with the count of ``documents`` that have any term and their ``total_length`` in terms."""

    rows: DataFrame
    documents: int
    total_length: int

    @property
    def lists(self) -> DataFrame:
        """The packed ``postings`` and document frequency (``holders``) for each ``segment`` and ``term``."""
        return self.rows.where(F.col("term").isNotNull()).select(
            "segment", "term", "holders", "postings"
        )

    @property
    def segments(self) -> DataFrame:
        """The ``doc_ids`` of each ``segment`` in ascending order, and their ``lengths`` in terms."""
        return self.rows.where(F.col("term").isNull()).select(
            "segment", "doc_ids", "lengths"
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return all terms in order, with the index of the text each came from."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    tokens = pc.ascii_split_whitespace(
        unflatten_bytes(normalized, offsets, pa.large_string())
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_term),
        pc.list_parent_indices(tokens).filter(is_term).to_numpy(),
    )


def extract_terms(text: Column | str) -> Column:
    """Return the terms of a text in order. A null text gives an empty array."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms, text_indices = split_terms(texts)
        offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, terms.cast(pa.string()))

    return sliced_udf(tokenize, "array<string>")(text)


def _index_segment(
    segment: int, documents: pa.RecordBatch, term_filter: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    def make_batch(num_rows: int, **columns: object) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA
        }
        return pa.record_batch(
            null_columns | columns | {"segment": np.full(num_rows, segment)}
        ).cast(_INDEX_SCHEMA)

    documents = documents.sort_by("doc_id")
    terms, doc_indices = split_terms(documents["text"])
    lengths = np.bincount(doc_indices, minlength=len(documents))
    doc_ids = pa.ListArray.from_arrays([0, len(documents)], documents["doc_id"])
    yield make_batch(
        1,
        holders=[np.count_nonzero(lengths)],
        total_length=[len(terms)],
        doc_ids=doc_ids,
        lengths=[lengths],
    )

    vocabulary = terms.unique() if term_filter is None else term_filter
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = term_ids >= 0
    term_doc_keys, term_freqs = np.unique(
        term_ids[in_vocab] * np.int64(len(documents)) + doc_indices[in_vocab],
        return_counts=True,
    )
    present_ids, doc_freqs = np.unique(
        term_doc_keys // len(documents), return_counts=True
    )
    postings = np.rec.fromarrays(
        [term_doc_keys % len(documents), term_freqs], POSTING_DTYPE
    ).tobytes()
    packed = unflatten_bytes(
        np.frombuffer(postings, np.uint8),
        lengths_to_offsets(doc_freqs * POSTING_DTYPE.itemsize),
    )
    yield make_batch(
        len(present_ids),
        term=vocabulary.take(present_ids),
        holders=doc_freqs,
        postings=packed,
    )


def build_index(
    documents: DataFrame, term_filter: DataFrame | None = None
) -> InvertedIndex:
    """Index all documents. If ``term_filter`` is given, postings for terms not in its ``term`` column may be omitted.

    Every row counts as a document, even if its id is null or duplicated.
    """
    spark, broadcast_terms = documents.sparkSession, None
    if term_filter is not None:
        vocabulary = term_filter.select("term").distinct()
        if (
            vocabulary.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
        ) <= WANTED_TERMS_BYTES:
            broadcast_terms = spark.sparkContext.broadcast(
                vocabulary.toArrow()["term"].combine_chunks().cast(pa.large_string())
            )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"], _SEGMENT_SLICES)
        )
        for segment_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            yield from _index_segment(
                segment_id, segment, broadcast_terms and broadcast_terms.value
            )

    limit_arrow_batch_size(spark)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    index_df = materialize(
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    doc_count, total_length = (
        index_df.where(F.col("term").isNull())
        .agg(F.sum("holders"), F.sum("total_length"))
        .first()
    )
    return InvertedIndex(index_df, doc_count or 0, total_length or 0)
