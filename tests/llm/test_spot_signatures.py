"""Tests for spot signature extraction and matching against a pure Python reference."""

import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lakewright.llm import queries, spot_signatures, successors
from lakewright.llm.spot_signatures import (
    ANTECEDENTS,
    STOPWORDS,
    SpotSignatureConfig,
    with_fingerprints,
)
from lakewright.session import create_small_df
from lakewright.sources.tables import load_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    all_pairs_components,
    documents,
    edited,
    create_text_df,
    sentences,
    words,
)
from tests.support import assert_rows, physical_plan, read_records


def _reference_signatures(text, config=SpotSignatureConfig()):
    tokens = [
        word
        for word in re.findall(r"[^\W_]+", (text or "").lower())
        if word not in STOPWORDS
    ]
    content = [
        (previous, word)
        for previous, word in zip([None, *tokens], tokens)
        if word not in ANTECEDENTS
    ]
    starts = [i for i, (previous, _) in enumerate(content) if previous in ANTECEDENTS]
    max_gap = config.longest_frame if len(starts) >= config.least_spots else 0
    for start, end in pairwise([0, *starts, len(content)]):
        starts += range(start, end) if end - start > max_gap else []
    window_size = config.chain_length * config.distance
    chains = {
        (
            content[i][0],
            *(word for _, word in content[i : i + window_size : config.distance]),
        )
        for i in starts
    }
    return chains or ({text} if text else set())


@pytest.mark.parametrize(
    "rule", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=2, distance=2)]
)
def test_signature_similarity_matches_reference_jaccard(spark, rule):
    article = " ".join(sentences(1, 12))
    texts = [
        article,
        article.upper(),
        article[:300],
        article[60:],
        "It is the end of a tale",
        "no anchor here at all",
    ]
    pairs = list(
        combinations([*texts, "no anchor here", "the of", "?!", "?!", "", None], 2)
    )
    left_sigs = rule.signatures(F.col("one"))
    right_sigs = rule.signatures(F.col("other"))
    df = create_small_df(spark, pairs, "one string, other string").select(
        "*", left_sigs.alias("a"), right_sigs.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    metrics = (
        spot_signatures.signature_similarity(a, b),
        spot_signatures.signature_similarity(a, b, 75),
        spot_signatures.is_match(a, b),
    )

    def expected_row(*pair):
        left, right = (_reference_signatures(text, rule) for text in pair)
        jaccard = len(left & right) / len(left | right) if left or right else 1.0
        passes_length_filter = min(len(left), len(right)) >= 0.75 * max(
            len(left), len(right)
        )
        return (
            *pair,
            len(left),
            jaccard,
            jaccard * passes_length_filter,
            jaccard >= 0.75,
        )

    assert_rows(
        df.select("one", "other", F.size(a), *metrics),
        [expected_row(*pair) for pair in pairs],
    )


def test_fingerprint_ignores_boilerplate_without_antecedents(spark):
    article = " ".join(sentences(1, 5))
    texts = [
        article,
        f"Home | News | Contact\n{article}\nImprint | Privacy",
        " ".join(sentences(2, 5)),
        None,
        "",
    ]
    df = with_fingerprints(documents(spark, texts))
    original, with_boilerplate, different, null, empty = (
        row.fingerprint for row in df.orderBy("doc_id").collect()
    )
    assert (
        original == with_boilerplate != different
        and re.fullmatch("5:[0-9A-F]{80}", original)
        and null == empty == "0:"
    )
    assert "Python" not in physical_plan(df)


def test_lengths_within_threshold_map_to_same_or_adjacent_partitions(spark):
    sizes_df = spark.range(1, 200_000).select(
        F.col("id").alias("size"), F.floor(F.col("id") * 4 / 3).alias("longest")
    )
    partition_gap = spot_signatures.length_partition(
        F.col("longest")
    ) - spot_signatures.length_partition(F.col("size"))
    assert sizes_df.agg(F.max(partition_gap)).first()[0] == 1


def _expected_classes(texts):
    signatures = {doc_id: _reference_signatures(text) for doc_id, text in texts.items()}
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in all_pairs_components(signatures).items()
    ]


def test_signature_classes_match_all_pairs_comparison(spark):
    base_words = " ".join(sentences(1, 20)).split()
    base_sentences = sentences(2, 40)
    near_duplicates = [
        " ".join(edited(base_words, seed, seed % 9)) for seed in range(120)
    ]
    prefixes = [" ".join(base_sentences[:length]) for length in range(1, 40, 3)]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *prefixes,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(sentences(3, 20_000)),
            ]
        )
    )
    classes_df = spot_signatures.signature_classes(
        create_text_df(spark, [*texts.items(), (0, texts[0]), (None, texts[0])])
    )
    assert_rows(
        classes_df.drop("n_signatures"),
        [*_expected_classes(texts), (0, 0, True), (None, None, True)],
    )


def test_report_matches_reference_on_sample_corpus(spark, tiny):
    texts = {
        record["doc_id"]: record["text"] for record in read_records(tiny, "documents")
    }
    assert_rows(
        queries.spot_signature_classes(spark, tiny).drop("n_signatures"),
        _expected_classes(texts),
    )


def test_shared_footer_does_not_cluster_texts_without_antecedents(spark):
    footers = {
        25: "This site uses cookies.",
        2000: "This site is a place that has an archive for the reader.",
    }
    texts = [
        " ".join([*words(seed + size, size), footer])
        for size, footer in footers.items()
        for seed in (0, 1)
    ]
    classes_df = spot_signatures.signature_classes(
        documents(spark, [*texts, texts[-1].partition("This")[0]])
    )
    assert_rows(
        classes_df.select("doc_id", "component_id"),
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)],
    )


def _jaccard(left_text, right_text):
    left = _reference_signatures(left_text)
    right = _reference_signatures(right_text)
    return len(left & right) / len(left | right) if left or right else 1.0


def test_similarity_to_edited_and_next_document_matches_reference(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(successors, "_BYTES_PER_TASK", 100_000)
    texts = sorted(
        (record["doc_id"], record["text"] or "")
        for record in read_records(tables, "documents")
    )
    partitioned_df = successors.partition_by_id_range(
        load_table(spark, tables, "documents")
    )
    compared_df = successors.compare_fingerprints(
        partitioned_df.withColumn("edited", F.expr("substr(text, 200)"))
    )
    pairs = zip(texts, [*texts[1:], texts[0]])
    similarities = [
        (doc_id, _jaccard(text, text[199:]), _jaccard(text, next_text))
        for (doc_id, text), (_, next_text) in pairs
    ]
    actual_df = compared_df.select(
        "doc_id", "near_edited", "near_next", "matches_edited", "matches_next"
    )
    assert_rows(
        actual_df, [(*row, row[1] >= 0.75, row[2] >= 0.75) for row in similarities]
    )


def test_next_document_value_handles_duplicate_and_null_ids(spark):
    rows = [(None, "n"), (1, "b"), (1, "a"), (5, None), (7, "z"), (7, "z")]
    partitioned_df = successors.partition_by_id_range(create_text_df(spark, rows))
    actual_df = (
        partitioned_df.withColumn("next", successors.next_document_value("text"))
        .filter("is_copy = 0")
        .select("text", "next")
    )
    assert_rows(
        actual_df,
        [("n", "a"), ("a", "b"), ("b", ""), ("", "z"), ("z", "z"), ("z", "a")],
    )
