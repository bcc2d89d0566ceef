"""Tests for circulant MinHash, connected components and near-duplicate clustering against all-pairs references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm import near_dedup, queries, set_join
from lakewright.llm.components import connected_components
from lakewright.llm.minhash import CirculantMinHash
from lakewright.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    all_pairs_components,
    documents,
    edited,
    create_text_df,
    reference_components,
    words,
)
from tests.support import assert_matches_sql, assert_rows


def _shingles(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


@settings(deadline=None)
@given(st.lists(st.text("aAéÉ \t\n\x0b\x1c ", max_size=40), min_size=1, max_size=5))
def test_hashed_and_literal_shingle_counts_match_reference(texts):
    minhash = CirculantMinHash()
    expected_counts = [len(_shingles(text)) for text in texts]
    assert (
        list(map(len, minhash.shingle_hashes(pa.array(["skipped", *texts])[1:])))
        == expected_counts
    )
    assert [len(minhash.shingles(text.encode())) for text in texts] == expected_counts


def test_signature_contains_minimum_for_each_circular_shift():
    minhash = CirculantMinHash(bands=5, band_rows=3, universe_bits=6)
    initial_perm = minhash.permutations[0]
    circulant_perm = minhash.permutations[1][:, 0]
    elements = np.array([3, 17, 40, 63], np.uint64)
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(64))
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[elements]].min()
        for shift in range(15)
    ]
    assert minhash.signature(elements << np.uint64(58)).tolist() == expected


def test_signatures_estimate_jaccard_and_lsh_bands_collide_at_threshold():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(1)
    unions = rng.integers(0, 2**64, (2000, 80), np.uint64)
    matches = np.array(
        [
            minhash.signature(union[:70]) == minhash.signature(union[10:])
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        matches.reshape(-1, minhash.bands, minhash.band_rows)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(-40, 40)]
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)),
        (7, 7),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint"), "a", "b"
    )
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def _build_near_duplicate_corpus():
    """Build a dense cluster with outliers, a chain, a shared passage, and pairs at and just below the threshold."""
    base = words(1, 120)
    passage = words(2, 50)
    chain = words(3, 200)
    borderline = words(4, 44)
    texts = [edited(base, seed, 1 + seed % 6) for seed in range(150)]
    texts += [passage + words(100 + seed, seed % 25) for seed in range(60)]
    texts += [chain[start : start + 80] for start in range(0, 120, 8)]
    texts += [
        borderline,
        borderline[:34],
        words(5, 44),
        words(5, 33),
        words(6, 30_000),
        edited(words(6, 30_000), 0, 200),
    ]
    texts = [
        *map(" ".join, texts),
        "Few Words",
        "few\twords",
        "few words more",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_TILE_SIDE", 10)
    monkeypatch.setattr(set_join, "PAIRS_PER_TASK", 40)
    texts = _build_near_duplicate_corpus()
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in all_pairs_components(shingle_sets).items()
    ]
    assert_rows(near_dedup.near_duplicates(documents(spark, texts)), expected)


def test_avoids_pair_explosion_for_dense_clusters_shared_passages_and_templates(
    spark, monkeypatch
):
    pair_counts = []
    original_with_both = set_join.with_both

    def spy_with_both(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_both(pairs_df, *args)

    monkeypatch.setattr(set_join, "with_both", spy_with_both)
    cluster_docs = [edited(words(1, 150), seed, 1) for seed in range(1000)]
    shared_passage_docs = [words(2, 60) + words(100 + seed, 30) for seed in range(1000)]
    assert (
        near_dedup.near_duplicates(
            documents(spark, map(" ".join, cluster_docs + shared_passage_docs))
        )
        .filter("kept")
        .count()
        == 1001
    )
    assert sum(pair_counts) < 10_000

    # Each variant is similar to a template outside the corpus, but nearly all pairs fall just below the threshold.
    variants = dict(
        enumerate(" ".join(edited(words(3, 600), seed, 15)) for seed in range(600))
    )
    expected = all_pairs_components(
        {doc_id: _shingles(text) for doc_id, text in variants.items()}
    )
    actual_df = near_dedup.near_duplicates(documents(spark, variants))
    assert_rows(actual_df.select("doc_id", "component_id"), expected.items())
    assert pair_counts[-1] < 600


def test_handles_null_ids_and_duplicate_rows(spark):
    text = " ".join(words(1, 50))
    other_text = " ".join(words(2, 50))
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, other_text),
        (5, "a second text"),
    ]
    df = create_text_df(spark, [*expected, (2, f"{text} more"), (2, f"{text} more")])
    assert_rows(near_dedup.drop_near_duplicates(df), expected)


def test_report_matches_reference_sql(spark, tables):
    assert assert_matches_sql(spark, queries.near_copies, tables) > 0
