"""Tests that span deduplication removes repeated sentence spans and preserves all other text."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import queries, span_dedup
from lakewright.llm.span_dedup import (
    SpanConfig,
    cut_repeated_spans,
    drop_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    create_text_df,
    sentences,
    words,
)
from tests.support import assert_rows, read_records


def _collect_texts(df):
    return dict(df.select("doc_id", "text").collect())


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = " ".join(sentences(1, 9))
    long_sentence = sentences(2, 1, 60)[0]
    texts = {
        7: f"First. {passage} Last.",
        9: f"Before.\n{passage.replace(' ', '  ')}\nAfter.",
        12: f"Same line. {passage}\nNext line.",
        13: f"Yes. No. Maybe. {long_sentence}",
        14: f"Yes. No. Maybe. Never. {long_sentence} Done.",
        15: " ".join(sentences(1, 2)),
    }
    expected = texts | {
        9: "Before.\nAfter.",
        12: "Same line. \nNext line.",
        14: "Yes. No. Maybe. Never. Done.",
    }
    deduped_df = cut_repeated_spans(documents(spark, texts))
    assert _collect_texts(deduped_df) == expected
    assert_rows(
        deduped_df.filter("doc_id = 12").select("removed"),
        [([(11, 11 + len(passage))],)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("remembered", [span_dedup.REMEMBERED_SPANS, 20])
def test_span_dedup_matches_sequential_scan(spark, monkeypatch, remembered):
    monkeypatch.setattr(span_dedup, "REMEMBERED_SPANS", remembered)
    rng = random.Random(0)
    pool = sentences(1, 14)
    hot_span = sentences(2, 4)
    corpus = [
        rng.choices(pool, k=rng.randrange(12)) + hot_span * (i % 2) for i in range(400)
    ]
    seen, expected = set(), {}
    for doc_id, doc in enumerate(corpus):
        covered = set()
        for start in range(len(doc) - 2):
            if (span := tuple(doc[start : start + 3])) in seen:
                covered.update(range(start, start + 3))
            seen.add(span)
        expected[doc_id] = "".join(
            f"{sentence} " for i, sentence in enumerate(doc) if i not in covered
        )
    df = documents(
        spark, ["".join(f"{sentence} " for sentence in doc) for doc in corpus]
    )
    assert (
        _collect_texts(
            cut_repeated_spans(df, SpanConfig(3, least_chars=0, enough_chars=10**9))
        )
        == expected
    )


SAMPLE_SENTENCES = [
    f"{sentences(seed, 1, length)[0]} " for seed, length in enumerate([0, 1, 5, 11, 18])
]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(SAMPLE_SENTENCES), max_size=14), max_size=8))
def test_removes_all_repeated_spans_meeting_length_threshold(corpus):
    config = SpanConfig()
    seen_runs = set()
    seen_spans = set()
    for doc in corpus + corpus[:1]:
        expected = set()
        for first, last in combinations(range(len(doc) + 1), 2):
            run = "".join(doc[first:last])
            start = len("".join(doc[:first]))
            if run in seen_runs and len(run) >= (
                config.least_chars if last - first >= 3 else config.enough_chars
            ):
                expected.update(range(start, start + len(run)))
            seen_runs.add(run)
        assert {
            offset
            for span in config.repeats("".join(doc), seen_spans)
            for offset in range(*span)
        } == expected


def test_drops_duplicate_including_short_trailing_sentences(spark):
    text = " ".join([*sentences(1, 4, 12), "Yes.", "Indeed."])
    assert _collect_texts(drop_repeated_spans(documents(spark, [text, text]))) == {
        0: text
    }


def test_detects_repeated_passages_in_unpunctuated_text(spark):
    def make_text(doc_id):
        return " ".join(
            words(1000 + doc_id, 30 + doc_id % 7)
            + words(doc_id // 2, 51)
            + words(2000 + doc_id, 40)
        )

    deduped = _collect_texts(
        cut_repeated_spans(documents(spark, map(make_text, range(100))))
    )
    removed_words = {
        i: set(make_text(i).split()).difference(deduped[i].split()) for i in range(100)
    }
    assert all(deduped[i] == make_text(i) for i in range(0, 100, 2))
    assert all(
        removed_words[i] and removed_words[i] <= set(words(i // 2, 51))
        for i in range(1, 100, 2)
    )
    assert sum(map(len, removed_words.values())) > 0.65 * 50 * 51


@given(edge_case_text_strategy)
def test_sentence_and_clause_offsets_match_source_text(text):
    parts = list(SpanConfig(enough_chars=10).split(text))
    assert all(
        part == " ".join(text[start:stop].split()) for part, start, stop in parts
    )
    assert "".join(part for part, _, _ in parts).replace(" ", "") == "".join(
        text.split()
    )


def test_removes_repeated_spans_within_document(spark):
    passage = " ".join(sentences(1, 4)) + " "
    assert _collect_texts(cut_repeated_spans(documents(spark, [passage * 3]))) == {
        0: passage
    }


def test_handles_edge_case_rows(spark):
    passage = " ".join(sentences(1, 4)) + " "
    cjk_text = "".join(f"{'長い文' * 15}{number}。" for number in range(4))
    long_text = " ".join(sentences(3, 20_000))
    unchanged = [
        (20, passage),
        (20, passage),
        (None, passage),
        (22, cjk_text),
        (24, "." * 10**6),
    ]
    unchanged += enumerate(EDGE_CASE_TEXTS)
    changed = [
        (21, f" {passage}"),
        (23, f"前。{cjk_text}"),
        (None, passage * 2),
        (25, f"{long_text} {passage}"),
    ]
    expected = [*unchanged, (23, "前。"), (None, passage), (25, f"{long_text} ")]
    assert_rows(
        drop_repeated_spans(create_text_df(spark, unchanged + changed)), expected
    )


def test_report_accounts_for_every_character(spark, tables):
    originals = {
        record["doc_id"]: record["text"] or ""
        for record in read_records(tables, "documents")
    }
    rows = queries.repeated_passages(spark, tables).collect()
    assert {row.doc_id: len(row.text or "") + row.removed_chars for row in rows} == {
        doc_id: len(text) for doc_id, text in originals.items()
    }
    assert (
        0.6
        < sum((row.text or "") == originals[row.doc_id] for row in rows) / len(rows)
        < 0.95
    )


def _minimal_spans(doc):
    """Return sorted (end, start) pairs for the shortest qualifying spans starting or ending at each sentence."""

    def is_long_enough(first, last):
        size = len(" ".join(doc[first:last])) + 1
        return size >= 160 or (size >= 100 and last - first >= 3)

    ends = range(len(doc) + 1)
    forward = (
        next(
            ((last, first) for last in ends[first:] if is_long_enough(first, last)),
            None,
        )
        for first in ends
    )
    backward = (
        next(
            ((last, first) for first in ends[last::-1] if is_long_enough(first, last)),
            None,
        )
        for last in ends
    )
    return sorted({*forward, *backward} - {None})


def test_report_matches_sequential_scan_of_minimal_spans(spark, tables):
    texts = {
        record["doc_id"]: record["text"] or ""
        for record in read_records(tables, "documents")
    }
    seen, expected = set(), []
    for doc_id in sorted(texts):
        doc, covered = [
            sentence for sentence, _, _ in SpanConfig().split(texts[doc_id])
        ], set()
        for last, first in _minimal_spans(doc):
            if (run := " ".join(doc[first:last])) in seen:
                covered.update(range(first, last))
            seen.add(run)
        expected.append(
            (
                doc_id,
                "".join(part for i, part in enumerate(doc) if i not in covered).replace(
                    " ", ""
                ),
            )
        )
    actual = queries.repeated_passages(spark, tables).collect()
    assert_rows(
        [(row.doc_id, "".join((row.text or "").split())) for row in actual], expected
    )
