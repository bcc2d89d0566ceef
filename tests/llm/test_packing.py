"""Tests for sequence packing: token preservation, contiguous offsets and sum-of-squares bin packing."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import packing, queries
from lakewright.llm.tokens import ID_TYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    id_list,
    reference_token_ids,
    load_reference_tokenizer,
    create_text_df,
    words,
)
from tests.support import assert_rows, read_records


def _expected_pieces(rows, capacity):
    tokenizer = load_reference_tokenizer(packing.PACKING_TOKENIZER)
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), packing.END_ID]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ]


def _validate_and_count_sequences(pieces, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_placement_minimises_sum_of_squares(lengths):
    def sum_squared_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    sequences, gaps = packing.OpenSequences(12), []
    for length in lengths:
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        costs = {
            i: (
                sum_squared_counts([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]]),
                gaps[i],
            )
            for i in candidates
        }
        sequence_id, offset = sequences.place(length)
        if candidates:
            assert costs[sequence_id] == min(costs.values())
        else:
            assert sequence_id == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_placement_prefers_frequent_gap_size_over_best_fit():
    sequences = packing.OpenSequences(20)
    for length in (16, 13, 13, 13):
        sequences.place(length)
    assert sequences.place(3) == (3, 13)
    with pytest.raises(ValueError, match="cannot go"):
        sequences.place(21)


def test_packs_edge_case_and_duplicate_rows_without_token_loss(spark):
    at_capacity, over_capacity = "a " * 63, "a " * 64
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, at_capacity, over_capacity, "long text " * 5000]),
        (4, "a"),
        (None, "no id"),
    ]
    packed_df = packing.pack_documents(
        create_text_df(spark, rows), capacity=64, documents_per_pool=6
    )
    pieces = packed_df.collect()
    assert_rows(
        [(*piece[:4], id_list(piece.ids)) for piece in pieces],
        _expected_pieces(rows, 64),
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == _validate_and_count_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert id_list(sequence.ids)[
            piece.offset : piece.offset + piece.length
        ] == id_list(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_placement_is_independent_of_input_partitioning(spark):
    tied_df = documents(spark, [" ".join(words(i % 5, 3 + i % 5)) for i in range(120)])
    baseline_df, coalesced_df = (
        packing.pack_documents(df, capacity=64, documents_per_pool=50)
        for df in (tied_df, tied_df.coalesce(1))
    )
    assert_rows(baseline_df, coalesced_df)


def test_sample_corpus_sequence_count_is_near_optimal(spark, tables):
    pieces = queries.packed_pieces(spark, tables).collect()
    rows = [
        (record["doc_id"], record["text"])
        for record in read_records(tables, "documents")
    ]
    expected = [
        (*piece, zlib.crc32(np.array(ids, ID_TYPE)))
        for *piece, ids in _expected_pieces(rows, 4096)
    ]
    assert_rows([piece[:5] for piece in pieces], expected)
    assert (
        _validate_and_count_sequences(pieces, 4096)
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )
