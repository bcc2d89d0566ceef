"""Tests for language identification: n-gram features, scoring and accuracy on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import language, queries
from lakewright.session import create_small_df
from tests.llm.support import documents
from tests.support import assert_rows, read_records, write_tables

TRAINING_ROWS = [
    ("en", "the weather is fine and the children are playing outside"),
    ("en", "what they thought of the other thing"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen"),
    ("ru", "погода хорошая и дети играют на улице"),
]


def _train(spark, rows):
    return language.train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return _train(spark, [*TRAINING_ROWS, (None, "unlabelled"), ("xx", None)])


def _count_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_extracts_ngrams_per_word_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(language, "_CHARACTERS_PER_BLOCK", 5)
    words = [" Banana", "12", "\nre-use,", "x", "語語"]
    actual = [Counter() for _ in words]
    for word_index, bucket in np.concatenate(
        list(language.iter_ngram_entries(pa.array(words))), axis=1
    ).T:
        actual[word_index][bucket] += 1
    assert [sorted(counts.values()) for counts in actual] == [
        sorted(_count_ngrams(word).values()) for word in words
    ]


def test_scores_match_reference_naive_bayes(spark, model):
    counts_by_lang = {
        label: _count_ngrams(
            " ".join(text for lang, text in TRAINING_ROWS if lang == label)
        )
        for label in model.languages
    }

    def predict_reference(text):
        ngrams, log_joint = _count_ngrams(text), {}
        for label, counts in counts_by_lang.items():
            likelihoods = {
                ngram: (counts[ngram] + 0.1)
                / (counts.total() + 0.1 * language.NUM_BUCKETS)
                for ngram in ngrams
            }
            prior = sum(lang == label for lang, _ in TRAINING_ROWS) / len(TRAINING_ROWS)
            log_joint[label] = math.log(prior) + sum(
                count * math.log(likelihoods[ngram]) for ngram, count in ngrams.items()
            )
        best_lang = max(log_joint, key=log_joint.get)
        return best_lang, 1 / sum(
            math.exp((log_prob - log_joint[best_lang]) / math.sqrt(ngrams.total()))
            for log_prob in log_joint.values()
        )

    texts = ["the thing", "DIE KINDER", "дети", "is ist"]
    predictions_df = language.with_language(documents(spark, texts), model).drop(
        "doc_id"
    )
    assert_rows(
        predictions_df,
        [(text, *predict_reference(text)) for text in texts],
        tolerance=1e-4,
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    df = documents(
        spark,
        [
            None,
            "",
            " 12 ! 🙂 ½",
            "the other children " * 100_000,
            "die Kinder spielen",
            "ฌ",
        ],
    )
    predictions = language.with_language(df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [
        ("und", 0.0)
    ] * 3 + [("en", 1.0)]
    assert_rows(language.filter_by_language(df, model).select("doc_id"), [(3,), (4,)])
    assert_rows(
        language.filter_by_language(df, model, languages=("de",)).select("doc_id"),
        [(4,)],
    )


def test_handles_ties_empty_model_and_language_limit(spark):
    df = documents(spark, ["same", "1"])
    tied_df = language.with_language(df, _train(spark, [("b", "same"), ("a", "same")]))
    assert_rows(tied_df, [(0, "same", "a", 0.5), (1, "1", "und", 0.0)])
    empty_model = _train(spark, [(None, "text")])
    assert_rows(
        language.with_language(df, empty_model).select("lang_pred"),
        [("und",), ("und",)],
    )
    assert_rows(language.filter_by_language(df, empty_model), [(0, "same")])
    with pytest.raises(ValueError, match="more than"):
        _train(spark, [(str(i), "text") for i in range(language.MAX_LANGUAGES + 1)])


def test_classifies_held_out_documents_without_label_leakage(spark, tables, tmp_path):
    records = read_records(tables, "documents")
    held_out = {
        record["doc_id"]: record
        for record in records
        if zlib.crc32(str(record["doc_id"]).encode()) % 4 == 2
    }
    rows = queries.document_languages(spark, tables).collect()
    assert len(rows) == len(records) and {
        row.doc_id for row in rows if row.held_out
    } == set(held_out)
    eval_pairs = [(row, held_out[row.doc_id]) for row in rows if row.held_out]
    assert (
        np.mean(
            [
                row.lang_pred == record["lang"]
                for row, record in eval_pairs
                if record["lang"] and record["text"]
            ]
        )
        > 0.96
    )
    mislabelled = [
        record | {"lang": "xx"} if record["doc_id"] in held_out else record
        for record in records
    ]
    assert_rows(
        queries.document_languages(
            spark, write_tables(tmp_path, documents=mislabelled)
        ),
        rows,
    )
