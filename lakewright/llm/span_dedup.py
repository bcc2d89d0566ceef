"""Deduplicate passages using a sliding window over sentences.

Spans of consecutive sentences starting and ending at each sentence are hashed. The hashes are matched across the whole
corpus, and every occurrence of a span except the first is removed. The first occurrence is the earliest one in the
document with the smallest id.

Finding duplicates takes one shuffle of 128-bit hashes and ids. Each task deduplicates its own documents first, which
limits skew: even a span shared by a third of the documents sends only a few occurrences per task to the same key.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakewright.functions.evaluation import arrow_function
from lakewright.llm.batches import limit_arrow_batch_size
from lakewright.llm.columns import unique_column_name
from lakewright.sources.workspace import materialize

# Matches a newline or CJK sentence terminator, or another terminator followed by optional closing quotes and whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]{0,3}\s+)"""
)
_WORD = re.compile(r"\s*\S+\s*")
_MAX_CLAUSE_WORDS = 12
# Size limit of the span hash cache, about 50 MB per task.
REMEMBERED_SPANS = 2**19
_OCCURRENCES_SCHEMA = "doc_id bigint, is_repeat boolean, spans array<binary>"
_SPAN_REMOVAL_SCHEMA = "text string, removed array<struct<start: bigint, stop: bigint>>"


def _span_hash(sentences: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(sentences).encode())


def _find_clause_boundaries(sentence: str) -> Iterator[int]:
    """Yield the word offsets at which to split a sentence: inside the bigram with the lowest hash in each window.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003). Apart from their first and last windows, all copies of a
    passage are split identically, regardless of the surrounding text.
    """
    words = sentence.encode().split(b" ")
    bigram_hashes = list(map(crc32, words[1:], map(crc32, words)))
    min_index = -1
    for window_start, window_end in enumerate(
        range(_MAX_CLAUSE_WORDS - 1, len(bigram_hashes))
    ):
        if (
            min_index < window_start
            or bigram_hashes[window_end] < bigram_hashes[min_index]
        ):
            min_index = bigram_hashes.index(
                min(bigram_hashes[window_start : window_end + 1]), window_start
            )
            yield min_index + 1
    yield len(words)


def _split_clauses(
    sentence: str, raw_sentence: str, start: int
) -> Iterator[tuple[str, int, int]]:
    words = sentence.split(" ")
    raw_words = _WORD.findall(raw_sentence)
    for word_start, word_stop in pairwise([0, *_find_clause_boundaries(sentence)]):
        stop = start + len("".join(raw_words[word_start:word_stop]))
        yield " ".join(words[word_start:word_stop]), start, stop
        start = stop


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings. A span covers ``sentences`` sentences and is extended to ``least_chars`` characters.

    The minimum length stops a few short sentences that recur by chance from counting as a duplicate passage. A span
    ends early once it reaches ``enough_chars``, so passages of only two long sentences are also detected. Sentences
    longer than that are split into clauses; otherwise duplicates inside transcripts and other unpunctuated text would
    be missed.
    """

    sentences: int = 3
    least_chars: int = 100
    enough_chars: int = 160

    def split(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield each sentence or clause with normalized whitespace, and its start and stop offsets."""
        boundaries = [
            0,
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        for start, stop in pairwise(boundaries):
            sentence = " ".join(text[start:stop].split())
            if len(sentence) > self.enough_chars:
                yield from _split_clauses(sentence, text[start:stop], start)
            elif sentence:
                yield sentence, start, stop

    def spans(self, text: str) -> Iterator[tuple[bytes, int, int]]:
        """Yield each span's hash, start and stop, in order. Spans that differ only in whitespace have the same hash.

        Only the shortest spans starting and ending at each sentence are emitted. Any longer span is a union of these.
        """
        window = []
        starts = []
        window_chars = 0
        evicted = None
        for sentence, start, stop in self.split(text):
            window.append(sentence)
            starts.append(start)
            window_chars += len(sentence) + 1
            emitted_span = False
            while window and (
                window_chars >= self.enough_chars
                or window_chars >= self.least_chars
                and len(window) >= self.sentences
            ):
                yield _span_hash(window), starts[0], stop
                evicted = window.pop(0)
                evicted_start = starts.pop(0)
                emitted_span = True
                window_chars -= len(evicted) + 1
            if evicted and not emitted_span:
                yield _span_hash([evicted, *window]), evicted_start, stop

    def repeats(self, text: str, seen_hashes: set[bytes]) -> list[tuple[int, int]]:
        """Return the merged ranges covered by spans that are in ``seen_hashes`` or occur earlier in this text."""
        ranges = []
        for span_hash, start, stop in self.spans(text):
            if span_hash not in seen_hashes:
                seen_hashes.add(span_hash)
            elif ranges and start <= ranges[-1][1]:
                ranges[-1] = ranges[-1][0], stop
            else:
                ranges.append((start, stop))
        # Preserve the trailing line break when the start of the line is kept.
        return [
            (
                start,
                (
                    stop
                    if start == 0 or text[start - 1] == "\n"
                    else start + len(text[start:stop].rstrip("\r\n"))
                ),
            )
            for start, stop in ranges
        ]


def _find_span_occurrences(documents: DataFrame, rule: SpanConfig) -> DataFrame:
    """Return each distinct ``span`` per ``doc_id``, with ``is_repeat`` set if the same task saw it under a smaller id.

    A text with internal duplicates also gets a repeat row with a null span. Duplicates missed because a task cleared
    its cache are resolved after the shuffle.
    """
    row_type = to_arrow_type(DataType.fromDDL(_OCCURRENCES_SCHEMA))
    max_cache_size = REMEMBERED_SPANS

    def build_rows(
        doc_id: int, text: str, first_ids: dict[bytes, int]
    ) -> Iterator[tuple]:
        if len(first_ids) > max_cache_size:
            first_ids.clear()
        spans = [span for span, _, _ in rule.spans(text)]
        distinct_spans = dict.fromkeys(spans)
        yield doc_id, False, [span for span in distinct_spans if span not in first_ids]
        yield doc_id, True, [
            span
            for span in distinct_spans
            if first_ids.setdefault(span, doc_id) < doc_id
        ]
        if len(distinct_spans) < len(spans):
            yield doc_id, True, [None]

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids = {}
        for batch in batches:
            distinct_rows = groupby(
                zip(
                    batch["doc_id"].to_pylist(),
                    (text.as_py() for text in batch["text"]),
                )
            )
            rows = [
                row
                for (doc_id, text), _ in distinct_rows
                for row in build_rows(doc_id, text, first_ids)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    limit_arrow_batch_size(documents.sparkSession)
    non_null_docs = documents.select(F.col("doc_id").cast("bigint"), "text").dropna()
    # Sort so that each task sees first occurrences first and task retries are deterministic.
    hashed = non_null_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_texts, _OCCURRENCES_SCHEMA
    )
    return hashed.select("doc_id", "is_repeat", F.explode("spans").alias("span"))


def _find_duplicate_spans(documents: DataFrame, rule: SpanConfig) -> DataFrame:
    """For each document with text to remove, return the span hashes it shares with a document with a smaller id."""
    span_window = Window.partitionBy(
        "span", F.when(F.col("is_repeat"), F.col("doc_id"))
    )
    occurrences = _find_span_occurrences(documents, rule).withColumn(
        "first_id", F.min("doc_id").over(span_window)
    )
    duplicates = occurrences.where(
        F.col("is_repeat") | (F.col("doc_id") > F.col("first_id"))
    )
    return materialize(
        duplicates.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    )


def _with_spans_removed(documents: DataFrame, rule: SpanConfig, name: str) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_SPAN_REMOVAL_SCHEMA))

    def remove_spans(text: str | None, seen_hashes: list[bytes] | None) -> tuple:
        removed = (
            []
            if text is None or seen_hashes is None
            else rule.repeats(text, set(seen_hashes))
        )
        if removed:
            adjacent_ranges = pairwise([(0, 0), *removed, (len(text), len(text))])
            text = "".join(
                text[start:stop] for (_, start), (stop, _) in adjacent_ranges
            )
        return text, removed

    def remove_spans_batch(texts: pa.Array, seen_hashes: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_spans(text.as_py(), hashes.as_py())
                for text, hashes in zip(texts, seen_hashes)
            ],
            arrow_type,
        )

    id_col = unique_column_name(documents, "repeating_id")
    spans_col = unique_column_name(documents, "repeated_spans")
    duplicate_spans = _find_duplicate_spans(documents, rule).toDF(id_col, spans_col)
    joined = documents.join(duplicate_spans, F.col("doc_id") == F.col(id_col), "left")
    seen_hashes = F.when(
        F.col("doc_id").isNull(), F.array().cast("array<binary>")
    ).otherwise(F.col(spans_col))
    return joined.withColumn(
        name,
        arrow_function(remove_spans_batch, _SPAN_REMOVAL_SCHEMA)("text", seen_hashes),
    ).drop(id_col, spans_col)


def cut_repeated_spans(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``removed``, their start and stop offsets in the original text.

    Offsets are zero-based code point indices. Other columns, null texts and texts shorter than a span are unchanged.
    Rows that share an id are not deduplicated against each other. A row with a null id is deduplicated only within its
    own text.
    """
    result_col = unique_column_name(documents, "cut")
    fields = {field: F.col(result_col)[field] for field in ("text", "removed")}
    return (
        _with_spans_removed(documents, rule, result_col)
        .withColumns(fields)
        .drop(result_col)
    )


def drop_repeated_spans(
    documents: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in ``cut_repeated_spans`` and drop documents that the removal leaves blank."""
    result_col = unique_column_name(documents, "cut")
    text = F.col(result_col)["text"]
    removed = F.col(result_col)["removed"]
    should_keep = (F.size(removed) == 0) | text.rlike(r"(?U)\S")
    return (
        _with_spans_removed(documents, rule, result_col)
        .where(should_keep)
        .withColumn("text", text)
        .drop(result_col)
    )
