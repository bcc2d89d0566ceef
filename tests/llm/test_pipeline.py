"""End-to-end pipeline tests, plus empty input and column name conflict checks for every operator and stage."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakewright.llm import (
    bpe,
    exact_dedup,
    language,
    near_dedup,
    packing,
    sharding,
    span_dedup,
    spot_signatures,
    token_counts,
    toxicity,
)
from lakewright.sources.tables import load_table
from tests.llm.support import (
    id_list,
    reference_token_ids,
    load_reference_tokenizer,
    sentences,
)
from tests.support import assert_rows, started_together, write_tables

STORY, PASSAGE, OWN, OTHER = (
    " ".join(sentences(seed, count)) for seed, count in enumerate([40, 9, 20, 20], 1)
)
TEXTS = {
    1: STORY,
    2: STORY,
    3: f"{STORY} And one more remark.",
    4: f"{OWN}\n{PASSAGE}",
    5: f"{PASSAGE}\n{OTHER}",
    6: PASSAGE,
    7: "12345 !!!",
    8: None,
    9: "",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    record prediction values rank columns copies local_group text_hash dropped_id dropped_hash sketch size digest bucket
    component span spans cut repeating_id repeated_spans group_key load row label pattern length ids leaf count elements
    _salt _row _range""".split()


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    records = [
        {"doc_id": doc_id, "text": text, "lang": "en", "n_chars": len(text or "")}
        for doc_id, text in TEXTS.items()
    ]
    edge_case_records = [records[3], {"text": "A short text without an id."}]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=records + edge_case_records
    )


def test_long_text_is_not_truncated(spark, tmp_path):
    text = " ".join(sentences(9, 25_000))
    source = write_tables(
        tmp_path, documents=[{"doc_id": 1, "text": text, "lang": "en"}]
    )
    pieces = corpus_pipeline.run(spark, source).orderBy("piece").collect()
    expected_ids = reference_token_ids(
        load_reference_tokenizer("word_bpe_49k.json"), text
    )
    assert len(text) > 10**6 and [
        token for piece in pieces for token in id_list(piece.ids)
    ] == [*expected_ids, 1]


def test_each_stage_drops_expected_documents(spark, source):
    docs_df, ids_by_stage = load_table(spark, source, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, source)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(result_df.toArrow())
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())
    assert ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 4, 5, 6],
        "exact_dedup": [0, 2, 3, 4, 5, 6],
        "near_dedup": [0, 2, 4, 5, 6],
        "substring_dedup": [0, 2, 4, 5],
    }
    assert_rows(
        docs_df.filter("doc_id = 5").select("text", "n_chars"), [(OTHER, len(OTHER))]
    )


def test_full_pipeline_packs_retained_documents(spark, source):
    tokenizer = load_reference_tokenizer(packing.PACKING_TOKENIZER)
    retained_texts = {
        2: STORY,
        4: TEXTS[4],
        5: OTHER,
        None: "A short text without an id.",
    }
    packed = {
        row.doc_id: id_list(row.ids)
        for row in corpus_pipeline.run(spark, source).collect()
    }
    assert packed == {
        doc_id: [*reference_token_ids(tokenizer, text), packing.END_ID]
        for doc_id, text in retained_texts.items()
    }


OPERATORS = {
    "token_counts": token_counts.with_token_counts,
    "toxicity": lambda df: toxicity.with_toxicity(
        df, toxicity.train_toxicity_model(df)
    ),
    "exact_duplicates": exact_dedup.exact_duplicates,
    "fingerprints": spot_signatures.with_fingerprints,
    "signature_classes": spot_signatures.signature_classes,
    "near_duplicates": near_dedup.near_duplicates,
    "repeated_spans": span_dedup.cut_repeated_spans,
    "language": lambda df: language.with_language(
        df, language.train_language_model(df)
    ),
    "bpe": lambda df: bpe.decode_documents(bpe.encode_documents(df, leaf_chars=500)),
    "shards": sharding.assign_shards,
}
NON_PASSTHROUGH_OPERATORS = {"signature_classes", "near_duplicates", "bpe", "packing"}


@pytest.fixture(scope="module")
def checked(request, spark, source):
    transforms = OPERATORS | {
        name: partial(stage, spark, sf_dir=source)
        for name, stage in corpus_pipeline.STAGES
    }
    docs_df = load_table(spark, source, "documents")
    edge_case_columns = {
        "a.b": F.create_map(F.lit("k"), F.lit(Decimal("1.5"))),
        "with space": F.lit(date(2024, 1, 2)),
    }
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS
    } | edge_case_columns

    def check_transform(name):
        baseline_df = transforms[name](docs_df)
        empty_df = transforms[name](docs_df.filter("doc_id < 0"))
        assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()
        stale_output_columns = {
            column: F.lit("old")
            for column in baseline_df.columns
            if column not in docs_df.columns
        }
        actual_df = transforms[name](
            docs_df.withColumns(extra_columns | stale_output_columns)
        )
        expected_df = (
            baseline_df
            if name in NON_PASSTHROUGH_OPERATORS
            else baseline_df.withColumns(extra_columns)
        )
        assert sorted(actual_df.columns) == sorted(expected_df.columns)
        assert_rows(
            actual_df.select(*(f"`{column}`" for column in expected_df.columns)),
            expected_df,
        )

    with started_together(request, check_transform) as futures:
        yield futures


@pytest.mark.parametrize("name", [*OPERATORS, *dict(corpus_pipeline.STAGES)])
def test_handles_empty_input_and_conflicting_columns(checked, name):
    checked[name].result()
