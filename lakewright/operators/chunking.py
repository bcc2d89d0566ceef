"""Text chunking. Each function returns a text's chunks as an array column, so no shuffle is needed."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.text import has_content, split_on_literal

# Chunk boundaries, in order of preference.
CHUNK_SEPARATORS = ("\n\n", "\n", " ")


def fixed_chunks(text: Column, chunk_size: int) -> Column:
    """Split text into non-overlapping chunks of ``chunk_size`` code points; the last may be shorter.

    Uses a single regex pass, because calling ``substring`` per chunk would rescan the UTF-8 from the start each time.
    """
    if chunk_size < 1:
        raise ValueError("chunks need a size of at least 1")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_size}}}"), 0)


def paragraphs(text: Column, separator: str = "\n\n") -> Column:
    """Split text on ``separator`` and drop blank paragraphs. Whitespace is not trimmed."""
    return F.filter(split_on_literal(text, separator), has_content)


def _split_at_separators(
    text: str, chunk_size: int, overlap: int
) -> list[tuple[int, str]]:
    chunks, start = [], 0
    while len(text) - start > chunk_size:
        matches = (
            (text.rfind(separator, start, start + chunk_size), len(separator))
            for separator in CHUNK_SEPARATORS
        )
        candidate_ends = (
            pos + length
            for pos, length in matches
            if pos >= 0 and pos + length - start > overlap
        )
        end = next(candidate_ends, start + chunk_size)
        chunks.append((start, text[start:end]))
        start = end - overlap
    return [*chunks, (start, text[start:])]


def chunk_by_separators(text: Column, chunk_size: int, overlap: int) -> Column:
    """Split text into non-blank chunks of at most ``chunk_size`` code points, as (start_offset, chunk_text) structs.

    A chunk ends after its last paragraph break, falling back to a line break and then a space. The next chunk starts
    ``overlap`` code points before that end. Each boundary depends on the previous one, so this runs as a Python UDF.
    """
    if not 0 <= overlap < chunk_size:
        raise ValueError("the overlap must be smaller than the chunks")

    def chunk_batch(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct({"start_offset": pa.int32(), "chunk_text": pa.string()})
        return pa.array(
            [
                _split_at_separators(value or "", chunk_size, overlap)
                for value in texts.to_pylist()
            ],
            pa.list_(chunk_type),
        )

    chunks = arrow_function(
        chunk_batch, "array<struct<start_offset:int,chunk_text:string>>"
    )(text)
    return F.filter(chunks, lambda chunk: has_content(chunk["chunk_text"]))
