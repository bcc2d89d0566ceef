"""Tests for the label model, voters and weakly supervised toxicity classifier. All toxic texts are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import queries, toxicity, voters
from lakewright.llm.label_model import fit_label_model
from lakewright.llm.terms import (
    MIN_SUPPORT,
    collect_hits,
    find_terms,
    select_predictive_terms,
)
from lakewright.llm.voters import LEXICONS, PATTERNS, VoterEnsemble
from lakewright.session import create_small_df
from lakewright.sources.tables import load_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, edited, create_text_df, words
from tests.support import assert_rows, read_records, write_tables


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.15
    rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.5, 0.8, 0.6, 0.5, 0.1],
        [0.01, 0.02, 0.01, 0.05, 0.01, 0.08, 0.1],
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = [
        votes[:, 5] ^ (rng.random(len(y_true)) < 0.01) for _ in range(2)
    ]
    votes = np.column_stack([votes, *correlated_votes])
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.02
    )
    assert model.correlations[5, 7] > 0.85 and abs(model.correlations[0, 1]) < 0.05
    correlated_only = np.array([[0, 0, 0, 0, 0, 1, 0, 1, 1]], bool)
    assert model.posterior(correlated_only)[0] < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.98


def test_find_terms_matches_words_and_stems_ignoring_case_and_punctuation():
    texts = pa.array(["", "Idiot!!! idiots,IDIOT ridiot", "so blöd$$$ blöder", "12"])
    hits = zip(
        *(
            column.tolist()
            for column in find_terms(texts, ["idiot", "idiot+", "blö+", "absent"])
        )
    )
    assert list(hits) == [(1, 0, 2), (1, 1, 1), (2, 2, 2)]


def test_voters_fire_only_on_matching_terms_and_patterns():
    ensemble = VoterEnsemble(LEXICONS, PATTERNS)
    votes = ensemble.votes(
        pa.array(["You are a moron, a stupid loser. Shut up", "A pleasant day", ""])
    )
    fired = {name for name, vote in zip(ensemble.names, votes[0]) if vote}
    assert (
        fired
        == {"insults, 1+", "insults, 2+", "contempt, 1+", "name calling", "dismissal"}
        and not votes[1:].any()
    )


def _scores(spark, model, texts):
    return [
        row.score
        for row in toxicity.with_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_classifier_learns_out_of_lexicon_terms_without_labels(spark):
    insults = [
        "you idiot, pathetic grobnik",
        "stupid worthless moron grobnik",
        "shut up, vile scum, grobnik loser",
    ]
    texts = [
        " ".join([*words(i, 20), insults[i % 3] * (i % 7 == 0)]) for i in range(700)
    ]
    model = toxicity.train_toxicity_model(documents(spark, texts))
    clean_score, new_term_score, lexicon_score = _scores(
        spark, model, ["a pleasant day", "grobnik grobnik", insults[0]]
    )
    assert clean_score < 0.02 and new_term_score > 0.5 and lexicon_score > 0.9
    assert model.voter_accuracies()["insults, 1+"] > 0.95


def test_mines_lexicons_for_new_language_and_scores_edge_cases(spark):
    def make_text(number):
        insults = (
            [f"zorv{suffix}" for suffix in words(-number, 2)] if number % 8 == 0 else []
        )
        return " ".join(words(number + 1000, 20) + insults)

    rows = [(i, make_text(i)) for i in range(400)]
    labels = [
        *((i, int(i % 8 == 0)) for i in range(200)),
        (0, 1),
        (None, 1),
        (201, None),
        (999, 1),
    ]
    corpus_df = create_text_df(
        spark, [*rows, rows[0], (None, make_text(8)), *enumerate(EDGE_CASE_TEXTS, 500)]
    )
    labels_df = create_small_df(spark, labels, "doc_id bigint, toxic int")
    model = toxicity.train_toxicity_model(corpus_df, labels_df, most_examples=150)
    variant_score, long_text_score, *edge_scores = _scores(
        spark,
        model,
        ["Zorvish zorvy", "fine " * 10**6 + make_text(16), *EDGE_CASE_TEXTS],
    )
    assert (
        min(variant_score, long_text_score) > 0.5
        and max(edge_scores) < 0.05
        and edge_scores[0] == edge_scores[1]
    )


def _multilingual_toxic_text(number):
    insults = (
        [("zorvak", "quenthy", "wyxcho")[number % 3]] * 2 if number % 5 == 0 else []
    )
    return " ".join(words(number, 20) + insults)


def _train_with_duplicates(spark, num_copies, edits=0, shuffled=False, **train_kwargs):
    """Train a model on 400 short texts plus duplicates of one long toxic text, all labelled."""
    variants = [edited(words(-1, 800), seed, edits) for seed in range(num_copies)]
    if shuffled:
        variants = [
            random.Random(seed).sample(variant, len(variant))
            for seed, variant in enumerate(variants)
        ]
    duplicates = [" ".join([*variant, "you idiot"]) for variant in variants]
    texts = [*map(_multilingual_toxic_text, range(400)), *duplicates]
    labels = [(i, int(i >= 400 or i % 5 == 0)) for i in range(len(texts))]
    labels_df = create_small_df(spark, labels, "doc_id bigint, toxic int")
    return toxicity.train_toxicity_model(
        documents(spark, texts), labels_df, **train_kwargs
    )


@pytest.mark.parametrize("edits", [0, 2], ids=["exact", "near"])
def test_heavily_duplicated_long_text_does_not_mask_other_toxic_terms(spark, edits):
    model = _train_with_duplicates(spark, 200, edits)
    held_out = range(1000, 1150)
    scores = _scores(spark, model, map(_multilingual_toxic_text, held_out))
    assert [score >= toxicity.TOXICITY_THRESHOLD for score in scores] == [
        i % 5 == 0 for i in held_out
    ]


def test_near_duplicate_cluster_keeps_one_example_per_label(spark):
    near_duplicates = [
        (i, " ".join(edited(words(-1, 800), i, 2)), float(i < 90)) for i in range(100)
    ]
    unique_rows = [(i, " ".join(words(i, i - 100)), 1.0) for i in range(100, 130)]
    df = create_small_df(
        spark, near_duplicates + unique_rows, "digest bigint, text string, label double"
    ).repartition(3)
    assert sorted(
        row.digest for row in toxicity.drop_near_duplicate_examples(df).collect()
    ) == [0, 90, *range(100, 130)]


def test_neutral_words_in_near_duplicates_are_not_learned_as_toxic(spark):
    model = _train_with_duplicates(spark, 200, 2)
    assert not set(words(-1, 800)) & set(model.features.terms)
    assert _scores(spark, model, [" ".join(words(-1, 800))])[0] < 0.05


def test_long_texts_with_shared_vocabulary_respect_collected_hits_limit(
    spark, monkeypatch
):
    def collect_hits_spy(*args):
        samples.append(collect_hits(*args))
        return samples[-1]

    samples = []
    for module in (toxicity, voters):
        monkeypatch.setattr(module, "collect_hits", collect_hits_spy)
    model = _train_with_duplicates(spark, 200, 2, shuffled=True, most_hits=60_000)
    held_out = range(1000, 1150)
    assert (
        all(
            400 < len(labels) < 420 and len(hits.term) <= 60_000
            for labels, hits in samples
        )
        and len(samples) == 2
    )
    assert set(words(-1, 800)) <= set(model.features.terms)
    scores = _scores(spark, model, map(_multilingual_toxic_text, held_out))
    assert [score >= toxicity.TOXICITY_THRESHOLD for score in scores] == [
        i % 5 == 0 for i in held_out
    ]


def test_scores_match_dense_logistic_regression_on_posteriors(spark):
    insults = [
        "you idiot, pathetic grobnik",
        "stupid stupid moron grobnik",
        "shut up, vile scum",
    ]
    texts = [
        " ".join([*words(i, 8), insults[i % 3] * (i % 5 == 0)]) for i in range(200)
    ]
    model = toxicity.train_toxicity_model(documents(spark, texts))

    def extract_features(text):
        tokens = re.findall(r"[^\W\d_]+", text.lower())
        counts = Counter(
            tokens
            + [
                f"{word[:size]}+"
                for word in tokens
                for size in range(3, min(9, len(word)))
            ]
        )
        matches = (bool(re.search(pattern, text)) for pattern in PATTERNS.values())
        return [
            *(np.log2(1 + counts[term]) for term in model.features.terms),
            *matches,
            1,
        ]

    design = np.array(list(map(extract_features, texts)))
    posteriors = model.label_model.posterior(
        model.features.panel.votes(pa.array(texts))
    )
    weights = design[0] * 0
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - posteriors) + 0.1 * weights
        )
    assert _scores(spark, model, texts) == pytest.approx(probabilities, abs=1e-4)


def test_exact_duplicates_do_not_change_model(spark):
    baseline, with_duplicates = (
        _train_with_duplicates(spark, num_copies) for num_copies in (1, 200)
    )
    assert with_duplicates.features.terms == baseline.features.terms
    assert with_duplicates.weights == pytest.approx(baseline.weights, abs=1e-6)


def test_selects_all_predictive_terms(spark):
    toxic_terms = words(0, 3000)
    rows = [(" ".join(toxic_terms), 1.0), ("a pleasant day", 0.0)] * MIN_SUPPORT
    assert set(toxic_terms) <= set(
        select_predictive_terms(
            create_small_df(spark, rows, "text string, label double")
        )
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tables, tmp_path):
    labels = read_records(tables, "labels")
    docs = read_records(tables, "documents")
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    }
    rows = queries.toxicity_scores(spark, tables).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id for row in rows if row.held_out} == held_out
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    flipped = [
        label | {"toxic": 1} if label["doc_id"] in held_out else label
        for label in labels
    ]
    assert_rows(
        queries.toxicity_scores(
            spark, write_tables(tmp_path, documents=docs, labels=flipped)
        ),
        rows,
        1e-6,
    )


def test_held_out_precision_and_recall(spark, data_root):
    source = str(data_root / "sf0.1")
    labels = {
        record["doc_id"]: record["toxic"] for record in read_records(source, "labels")
    }
    rows = queries.toxicity_scores(spark, source).filter("held_out").collect()
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels],
        bool,
    ).T
    assert actual[predicted].mean() > 0.9 and predicted[actual].mean() > 0.9


def test_held_out_precision_and_recall_without_builtin_voters(spark, data_root):
    corpus_df, labels_df = (
        load_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(
        corpus_df.repartition(8), labels_df.filter(~queries.is_held_out()), {}, {}
    )
    scored_df = toxicity.with_toxicity(
        corpus_df.filter(queries.is_held_out()), model
    ).join(labels_df.dropna(), "doc_id")
    predicted, actual = np.array(
        scored_df.select("predicted", "toxic").collect(), bool
    ).T
    print(
        f"precision {actual[predicted].mean():.3f}, recall {predicted[actual].mean():.3f}"
    )
    assert actual[predicted].mean() > 0.85 and predicted[actual].mean() > 0.85
