"""Tests for BM25 search against a brute-force reference that scores every document for every query item."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm import postings
from lakewright.llm.lexical_search import Bm25, search
from lakewright.llm.queries import benchmark_matches
from lakewright.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, edge_case_text_strategy, create_text_df
from tests.support import assert_matches_sql, assert_rows, physical_plan


def _terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def _reference_bm25(
    documents: list[tuple],
    items: list[tuple],
    top_k: int = 10,
    k1: int = 8,
    b: int = 90,
) -> list:
    doc_term_counts = [
        (doc_id, Counter(_terms(text))) for doc_id, text in documents if _terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(_terms(text))

    def compute_idf(term: str) -> int:
        return math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freq[term] + 1))
        )

    def score_document(terms: set, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * len(doc_term_counts) // total_terms
        return sum(
            compute_idf(term)
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms
        )

    rows = []
    for item_id, terms in query_terms.items():
        scores = [
            (doc_id, score_document(terms & counts.keys(), counts))
            for doc_id, counts in doc_term_counts
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[
            :top_k
        ]
        rows += [
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1]
        ]
    return rows


def _create_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def _zipf_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(1500)]
    weights = [1 / rank for rank in range(1, 1501)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@given(st.lists(edge_case_text_strategy | st.text(), max_size=6))
def test_split_terms_matches_reference_regex(texts):
    terms, row_indices = postings.split_terms(pa.array(texts, pa.string()))
    expected = [(i, term) for i, text in enumerate(texts) for term in _terms(text)]
    assert list(zip(row_indices.tolist(), terms.to_pylist())) == expected


def test_report_matches_reference_sql(spark, tables):
    assert assert_matches_sql(spark, benchmark_matches, tables)


def test_accumulator_pruning_preserves_top_k_in_every_query_batch(spark, as_if_large):
    texts = _zipf_texts(1, 600, 60)
    documents = list(enumerate(texts + [texts[7]] * 300))
    items = list(enumerate([*_zipf_texts(2, 40, 12), texts[7]]))
    index = postings.build_index(create_text_df(spark, documents))
    hits_df = search(
        index, _create_items_df(spark, items), 3, Bm25(12, 75), bundle_items=8
    )
    assert_rows(hits_df, _reference_bm25(documents, items, 3, 12, 75))
    plan = physical_plan(hits_df)
    assert (
        "FlatMapCoGroupsInArrow" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )


def test_edge_case_rows_match_reference_bm25(spark, monkeypatch):
    monkeypatch.setattr(postings, "WANTED_TERMS_BYTES", 10)
    tied_rows = (None, "tie"), (-5, "Tie!"), (70, "tie"), (70, "tie")
    documents = [*enumerate(EDGE_CASE_TEXTS), *tied_rows, (80, "x " * 10**6 + "end")]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "TIE tie"),
        (50, "end"),
        (None, "tie"),
        (None, "a"),
        (60, "unheard"),
    ]
    conflicting_exprs = "*", "1 AS score", "2 AS term", "3 AS segment", "4 AS rank"
    hits_df = search(
        create_text_df(spark, documents).selectExpr(*conflicting_exprs),
        _create_items_df(spark, items).selectExpr(*conflicting_exprs),
    )
    assert_rows(hits_df, _reference_bm25(documents, items))


def test_empty_documents_or_items_return_no_hits(spark):
    assert (
        search(
            create_text_df(spark, []), _create_items_df(spark, [(1, "word")])
        ).collect()
        == []
    )
    assert (
        search(
            create_text_df(spark, [(1, "word")]), _create_items_df(spark, [])
        ).collect()
        == []
    )
