"""Tests that per-word encoding, merge-tree BPE and unigram token counts match the tokenizer libraries."""

import hashlib
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from lakewright.llm import batches, bpe, queries, token_counts
from lakewright.llm.packing import PACKING_TOKENIZER
from lakewright.llm.tokens import ID_TYPE, TextEncoder, resolve_tokenizer_path
from lakewright.operators.python_stages import broadcast_with_code
from lakewright.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    id_list,
    reference_token_ids,
    load_reference_tokenizer,
    create_text_df,
)
from tests.support import assert_rows, physical_plan, read_records


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteCodec(bpe.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=[bpe.BYTE_TOKENIZER, PACKING_TOKENIZER])
def encoder_and_library(request):
    return TextEncoder(request.param), load_reference_tokenizer(request.param)


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_text_strategy | st.text(max_size=30), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert list(map(id_list, encoded)) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_cannot_encode_per_word(tmp_path):
    tokenizer = load_reference_tokenizer(bpe.BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    text = "one\ntwo, three"
    assert id_list(
        TextEncoder(path).encode(pa.array([text]))[0].as_py()
    ) == reference_token_ids(tokenizer, text)
    with pytest.raises(ValueError, match="keeps its text unchanged"):
        bpe.ByteCodec(path)


def test_broadcast_encoder_works_without_package_installed(spark, tmp_path):
    broadcast_codec = broadcast_with_code(spark, bpe.ByteCodec(bpe.BYTE_TOKENIZER))
    script = f"""import pickle, sys, pyarrow
sys.modules["lakewright"] = None
codec = pickle.load(open({broadcast_codec._path!r}, "rb"))
print(codec.decode(codec.encode(pyarrow.array(["there and back"])))[0])"""
    assert (
        subprocess.check_output([sys.executable, "-c", script], cwd=tmp_path, text=True)
        == "there and back\n"
    )


def test_word_cache_reuses_results_and_respects_size_limit(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 100)
    cache, misses = batches.WordCache(pa.int64()), []

    def get_lengths(*words):
        def compute(uncached_words):
            misses.extend(uncached_words)
            return pa.array(map(len, uncached_words), pa.int64())

        return cache.look_up(pa.array(words, pa.large_string()), compute).to_pylist()

    assert (
        get_lengths("a", "bb") == [1, 2]
        and get_lengths("ccc", "a") == [3, 1]
        and misses == ["a", "bb", "ccc"]
    )
    assert (
        get_lengths("d" * 50, "bb") == [50, 2]
        and len(cache.words) == 2
        and get_lengths("a", "bb") == [1, 2]
    )


def test_slices_are_bounded_and_cover_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["aaaa", None, "bbbbbb", "c" * 30, "", "d"]
    assert [texts[part] for part in batches.bounded_slices(pa.array(texts))] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def _encode_by_merge_tree(codec, text, leaf_chars):
    return codec.join_tree(
        codec.encode(pa.array(bpe.bisect_text(text, leaf_chars))).to_pylist()
    ).tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(edge_case_text_strategy, min_size=3, max_size=6).map("".join),
    st.sampled_from([1, 7, 60, 200]),
)
def test_merge_tree_encoding_matches_full_text_encoding(codec, text, leaf_chars):
    assert _encode_by_merge_tree(codec, text, leaf_chars) == reference_token_ids(
        codec.tokenizer, text
    )


@pytest.mark.parametrize(
    "unit", ["a", "=", " ", "\n", "0", "ab", "'s", "🙂", "語", "<|endoftext|>"]
)
def test_merge_window_expands_when_split_misaligns_repeated_tokens(codec, unit):
    text = "x" + unit * 3001 + " end"
    assert _encode_by_merge_tree(codec, text, 1000) == reference_token_ids(
        codec.tokenizer, text
    )


def test_round_trip_handles_duplicate_and_null_doc_ids(spark, codec):
    long_text = "A long text, cut anywhere: Straße 語 🙂<|endoftext|>\n" * 400
    rows = [
        (50, long_text),
        (50, long_text),
        (50, long_text[7:]),
        (None, long_text),
        (None, "b"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS)
    decoded = bpe.decode_documents(
        bpe.encode_documents(create_text_df(spark, rows), leaf_chars=100)
    ).collect()
    expected = [
        (doc_id, reference_token_ids(codec.tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_rows([(row.doc_id, id_list(row.ids), row.text) for row in decoded], expected)


def test_decoding_invalid_token_ids_matches_reference(spark, codec):
    # Synthetic input: a truncated emoji followed by an out-of-vocabulary token ID.
    invalid_ids = [*reference_token_ids(codec.tokenizer, "a🙂")[:-1], 70_000, 50256]
    encoded_df = create_small_df(
        spark, [(np.array(invalid_ids, ID_TYPE).tobytes(),), (None,)], "ids binary"
    )
    expected = codec.tokenizer.decode(invalid_ids, skip_special_tokens=False)
    assert_rows(bpe.decode_documents(encoded_df).select("text"), [(expected,), ("",)])


def test_round_trip_report_matches_reference(spark, tables, codec):
    def expected_row(record):
        ids = reference_token_ids(codec.tokenizer, record["text"])
        text = record["text"] or ""
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, ID_TYPE).tobytes(), text.encode())
        )
        return record["doc_id"], len(ids), *digests

    assert_rows(
        queries.bpe_round_trip(spark, tables),
        map(expected_row, read_records(tables, "documents")),
    )


def _build_reference_unigram(scores, byte_fallback):
    min_score = min(scores.values())
    byte_pieces = (
        [(f"<0x{byte:02X}>", min_score) for byte in range(256)] if byte_fallback else []
    )
    return Tokenizer(
        models.Unigram(
            [("<unk>", min_score), *byte_pieces, *scores.items()], 0, byte_fallback
        )
    )


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -14.0]),
        min_size=1,
    ),
    st.text("abé語", max_size=25),
    st.booleans(),
)
def test_unigram_counts_match_reference_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(_build_reference_unigram(scores, byte_fallback).encode(text))
    assert token_counts.UnigramCounter(scores, byte_fallback).count(text) == expected


def test_unigram_breaks_ties_by_longest_last_piece():
    char_scores = dict.fromkeys("abcd", -1.0)
    assert (
        token_counts.UnigramCounter(
            char_scores | {"abc": -3.0, "cd": -2.0}, False
        ).count("abcd")
        == 3
    )
    assert (
        token_counts.UnigramCounter(char_scores | {"abc": -3.0}, False).count("abcd")
        == 2
    )


def test_document_token_counts_match_reference_unigram_tokenizer(spark, tiny):
    model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(token_counts.PIECE_VOCABULARY))
    )
    normal_piece_ids = range(3 + 256, len(model))
    tokenizer = _build_reference_unigram(
        {model.id_to_piece(i): model.get_score(i) for i in normal_piece_ids}, True
    )

    def expected_counts(rows):
        return [
            (doc_id, len(tokenizer.encode(model.normalize(text or ""))))
            for doc_id, text in rows
        ]

    texts = [*EDGE_CASE_TEXTS, "a very long text " * 20_000]
    counts_df = token_counts.with_token_counts(documents(spark, texts))
    assert_rows(counts_df.drop("text"), expected_counts(enumerate(texts)))
    source_rows = [
        (record["doc_id"], record["text"]) for record in read_records(tiny, "documents")
    ]
    assert_rows(queries.unigram_token_counts(spark, tiny), expected_counts(source_rows))
    source_df = spark.read.parquet(f"{tiny}/documents.parquet")
    assert "Exchange" not in physical_plan(token_counts.with_token_counts(source_df))
