"""Tests for embedding and vector search, validated against brute-force reference implementations."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lakewright.functions.vectors import to_matrix, l2_normalize
from lakewright.operators.encoders import Encoder, hashed_word_counts
from lakewright.operators.nearest import KnnSearch, find_nearest_neighbors
from lakewright.plans.vectors import corpus_index, retrieval, search
from lakewright.sources.commits import CommittedTable, read_committed_table
from tests import brute_force, support
from tests.support import (
    assert_rows,
    physical_plan,
    read_records,
    create_table_df,
    write_tables,
)


def brute_force_knn(
    queries: dict, vectors: dict, k: int, exclude_self: bool = False
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    hits = []
    for query_id, query in queries.items():
        ranked = sorted(
            zip(((matrix - np.array(query)) ** 2).sum(axis=1).tolist(), ids)
        )
        neighbors = [
            (vec_id, distance)
            for distance, vec_id in ranked
            if not (exclude_self and vec_id == query_id)
        ]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(neighbors[:k], 1)]
    return hits


def load_sample_vectors(source):
    return {
        row["vec_id"]: row["embedding"]
        for row in read_records(source, "embeddings")
        if row["embedding"]
    }


@pytest.fixture(scope="module")
def lumpy():
    """Return binary vectors that produce distance ties; a third are duplicates and one is an extreme outlier."""
    matrix = np.random.default_rng(4).integers(0, 2, (300, 64)).astype(float)
    matrix[::3], matrix[1] = matrix[0], 2.0**100
    return {1000 - 7 * index: row for index, row in enumerate(matrix.tolist())}


def to_embedding_records(vectors):
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aBßΣİ𝒵 \t\n\v\f\r\x1c\x85\xa0\u200b\u2028\u3000"),
            max_size=20,
        ),
        min_size=1,
    )
)
def test_hashed_word_counts_match_brute_force(texts):
    assert hashed_word_counts(texts).tolist() == list(
        map(brute_force.word_counts, texts)
    )


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_broadcast_and_tiled_exact_search_match_brute_force(
    spark, lumpy, broadcast_values
):
    vectors_df = create_table_df(
        spark, "embeddings", to_embedding_records(lumpy)
    ).repartition(3)
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        hits_df = KnnSearch(5, ["vec_id"], tile_rows=70).exact(
            queries_df, vectors_df, broadcast_values
        )
        assert_rows(
            hits_df.select("query_id", "hit_rank", "vec_id", "distance"),
            brute_force_knn(lumpy, lumpy, 5),
        )
    assert ("CoGroups" in physical_plan(hits_df)) == (broadcast_values == 0)


def test_exact_search_skips_invalid_vectors_and_can_return_fewer_than_k_hits(
    spark, tmp_path
):
    vectors = [[0.0, 2.0], [0.0, -2.0], [0.0], [0.0, None], [0.0, math.inf], None]
    records = [
        {"vec_id": 9 - i, "embedding": vector, "label": 3}
        for i, vector in enumerate(vectors)
    ]
    hits_df = search.knn_exact(
        spark, write_tables(tmp_path, embeddings=records), dimensions=2
    )
    assert_rows(hits_df, [(3, 1, 8, 3, 4.0), (3, 2, 9, 3, 4.0)])


def test_vector_index_assigns_each_vector_to_nearest_cell(spark, tables, tmp_path):
    vectors = load_sample_vectors(tables)
    search.vector_index_build(spark, tables, output=str(tmp_path), cells=2)
    assignments_df = search.vector_index_build(spark, tables, output=str(tmp_path))
    index = search.VectorIndex(spark, str(tmp_path))
    centroids = dict(enumerate(index.centroids()))
    assert_rows(
        assignments_df,
        [
            (vec_id, cell, distance)
            for vec_id, _, cell, distance in brute_force_knn(vectors, centroids, 1)
        ],
    )
    assert 64 <= assignments_df.select("cell").distinct().count() <= 128
    assert_rows(index.stored.read().select("vec_id", "embedding"), vectors.items())
    assert index.rejected.read().count() == len(
        read_records(tables, "embeddings")
    ) - len(vectors)

    exact_hits = brute_force_knn(vectors, vectors, 5, exclude_self=True)
    ann_hits = search.vector_index_search(
        spark, tables, index_root=str(tmp_path)
    ).collect()
    assert len(
        {(hit[0], hit[2]) for hit in ann_hits}
        & {(hit[0], hit[2]) for hit in exact_hits}
    ) >= 0.6 * len(exact_hits)
    assert index.stored.count() == 2


def test_probing_all_cells_matches_brute_force_with_duplicates(spark, lumpy, tmp_path):
    hits_df = search.vector_index_search(
        spark,
        write_tables(tmp_path, embeddings=to_embedding_records(lumpy)),
        probes=128,
    )
    assert_rows(hits_df, brute_force_knn(lumpy, lumpy, 5, exclude_self=True))


def test_duplicates_and_outliers_do_not_cause_cluster_collapse(spark, tmp_path):
    matrix = np.random.default_rng(8).normal(size=(3000, 64))
    matrix[300:] = matrix[299]
    matrix[:3] *= np.array([[1e10], [1e20], [1e30]])
    source = write_tables(
        tmp_path, embeddings=to_embedding_records(dict(enumerate(matrix.tolist())))
    )
    assignments_df = search.vector_index_build(spark, source)
    assert assignments_df.select("cell").distinct().count() >= 100
    assert assignments_df.filter("vec_id >= 299").select("cell").distinct().count() == 1


def test_train_centroids_matches_mllib_with_fewer_tasks_than_centroids(spark):
    matrix = np.random.default_rng(2).normal(size=(2000, 16))
    matrix[1500:] = matrix[:500]
    vectors_df = create_table_df(
        spark, "embeddings", to_embedding_records(dict(enumerate(matrix.tolist())))
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "centroids")
    try:
        centroids = search.train_centroids(vectors_df, 16, cells=300, passes=3, seed=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("centroids")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        < 300
    )
    features_df = (
        vectors_df.groupBy("embedding")
        .count()
        .select(array_to_vector(F.col("embedding")).alias("features"), "count")
    )
    k_means = KMeans(k=300, initMode="random", weightCol="count", maxIter=3, seed=1)
    np.testing.assert_allclose(
        centroids, k_means.fit(features_df).clusterCenters(), atol=1e-12
    )


def test_float32_candidate_selection_distinguishes_near_identical_centroids():
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(200, 384)))
    centroids = np.repeat(vectors[:30] / 2, 10, axis=0) + rng.normal(
        scale=1e-10, size=(300, 384)
    )
    expected = [((centroids - vector) ** 2).sum(axis=1).argmin() for vector in vectors]
    assert (
        find_nearest_neighbors(vectors, centroids, 1, unit_length=True)[0][
            :, 0
        ].tolist()
        == expected
    )


def split_at_separators(text):
    start = 0
    while start < len(text):
        window = text[start : start + 1000]
        if len(text) - start <= 1000:
            yield start, window
            return
        split_points = (
            end
            for sep in ("\n\n", "\n", " ", "")
            for end in range(1000, 10, -1)
            if window.endswith(sep, 0, end)
        )
        yield start, window[: (length := next(split_points))]
        start += length - 10


def test_incremental_corpus_build_stores_each_chunk_once(spark, tables, tmp_path):
    edge_cases = [
        "x" * 2500,
        "a\n\n" + "b" * 1200,
        " " * 1500 + "é",
        "𝒵" * 1000,
        "w " * 499 + "\n\n" + "v" * 20,
        "",
    ]
    documents = read_records(tables, "documents") + [
        {"doc_id": -i, "text": text} for i, text in enumerate(edge_cases, 1)
    ]
    output = str(tmp_path / "corpus")
    retrieval.vector_corpus_build(
        spark, write_tables(tmp_path, documents=documents[::2]), output=output
    )
    corpus_df = retrieval.vector_corpus_build(
        spark, write_tables(tmp_path, documents=documents), output=output
    )
    expected = []
    for document in documents:
        nonblank_chunks = [
            chunk
            for chunk in split_at_separators(document["text"] or "")
            if brute_force.split_words(chunk[1])
        ]
        expected += [
            (document["doc_id"], chunk_no, *chunk)
            for chunk_no, chunk in enumerate(nonblank_chunks)
        ]
    assert_rows(corpus_df.drop("embedding"), expected)
    for text, embedding in corpus_df.select("chunk_text", "embedding").collect():
        counts = np.array(brute_force.word_counts(text))
        np.testing.assert_allclose(
            embedding, counts / np.linalg.norm(counts), atol=1e-6
        )
    with pytest.raises(ValueError, match="was built with"):
        retrieval.vector_corpus_build(spark, tables, output=output, size=500)


def test_interrupted_corpus_build_preserves_committed_batches(
    spark, tmp_path, monkeypatch
):
    for doc_id in range(40):
        source = support.add_file(
            tmp_path, "documents", [{"doc_id": doc_id, "text": f"text {doc_id}"}]
        )
    half_input_bytes = (
        sum(path.stat().st_size for path in tmp_path.glob("documents.parquet/*")) // 2
        + 1
    )
    options = {"output": f"{tmp_path}/corpus", "bytes_per_commit": half_input_bytes}
    original_append = CommittedTable.append

    def append_then_interrupt(*args, **kwargs):
        original_append(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommittedTable, "append", append_then_interrupt)
        retrieval.vector_corpus_build(spark, source, **options)
    assert 0 < read_committed_table(spark, options["output"]).count() < 40
    assert_rows(
        retrieval.vector_corpus_build(spark, source, **options).select("doc_id"),
        spark.range(40),
    )


def test_loads_encoder_by_name_and_revision(spark, tmp_path):
    module_path = tmp_path / "letter_encoder.py"
    module_path.write_text(
        "def load(revision):\n    return lambda texts: [[t.count(c) for c in revision] for t in texts]\n"
    )
    spark.sparkContext.addPyFile(str(module_path))
    source = write_tables(tmp_path, documents=[{"doc_id": 1, "text": "aaa bbbb"}])
    retrieval.vector_corpus_build(
        spark,
        source,
        output=f"{tmp_path}/out",
        encoder=Encoder("letter_encoder:load", "ab"),
    )
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/out").select("embedding"),
        [([0.6, 0.8],)],
        tolerance=1e-6,
    )


def test_retrieval_prompts_match_brute_force(spark, tables, tmp_path):
    questions = [
        *read_records(tables, "benchmark"),
        {"item_id": -1, "text": " "},
        {"item_id": -2, "text": "{context}"},
    ]
    duplicates = [
        {"doc_id": -i, "text": questions[0]["text"].upper()} for i in range(1, 7)
    ]
    documents = read_records(tables, "documents") + duplicates
    (tmp_path / "prompt.txt").write_text("<{context}|{question}>")
    source = write_tables(tmp_path, documents=documents, benchmark=questions)
    prompts_df = retrieval.retrieval_prompts(
        spark, source, template_path=str(tmp_path / "prompt.txt")
    )

    texts = {row["doc_id"]: row["text"] or "" for row in documents}
    chunks = [
        (doc_id, start // 500, text[start : start + 500])
        for doc_id, text in texts.items()
        for start in range(0, len(text), 500)
    ]
    chunks = [chunk for chunk in chunks if brute_force.split_words(chunk[2])]
    matrix = np.array([brute_force.word_counts(text) for *_, text in chunks])
    expected = []
    for question in questions:
        if (counts := np.array(brute_force.word_counts(question["text"]))).any():
            similarity = (
                matrix
                @ counts
                / np.linalg.norm(matrix, axis=1)
                / np.linalg.norm(counts)
            ).round(9)
            top_chunks = [chunk for _, chunk in sorted(zip(-similarity, chunks))[:4]]
            sources = ",".join(
                f"{doc_id}:{chunk_no}" for doc_id, chunk_no, _ in top_chunks
            )
            context = "\n\n".join(text for *_, text in top_chunks)
            prompt = f"<{context}|{question['text']}>"
            expected.append(
                (question["item_id"], sources, similarity.max(), context, prompt)
            )
    assert expected[0][1] == "-6:0,-5:0,-4:0,-3:0"
    assert_rows(prompts_df, expected)


def test_retrieval_answers_passes_prompts_to_model(spark, tiny):
    answers_df = retrieval.retrieval_answers(spark, tiny, load_model=lambda: list)
    assert_rows(
        answers_df.drop("error"),
        retrieval.retrieval_prompts(spark, tiny).select("item_id", "sources", "prompt"),
    )


def test_default_model_extracts_answer_without_echoing_question(spark, tiny, tmp_path):
    answer_doc = {
        "doc_id": -1,
        "text": "It rained all week. The lighthouse of Varn was built in 1831. Boats are red.",
    }
    questions = [
        *read_records(tiny, "benchmark"),
        {"item_id": -1, "text": "When was the lighthouse of Varn built?"},
    ]
    source = write_tables(
        tmp_path,
        documents=[*read_records(tiny, "documents"), answer_doc],
        benchmark=questions,
    )
    answers = dict(
        retrieval.retrieval_answers(spark, source).select("item_id", "answer").collect()
    )
    assert answers[-1].startswith("The lighthouse of Varn was built in 1831.")
    assert not any("Question:" in answer for answer in answers.values())


def test_corpus_index_meets_recall_target_within_comparison_budget(
    spark, tables, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_records(tables, "documents")
    }
    chunks = {
        (doc_id, start // 500): text[start : start + 500]
        for doc_id, text in texts.items()
        for start in range(0, len(text), 500)
    }
    chunks = {
        key: text for key, text in chunks.items() if brute_force.split_words(text)
    }
    chunk_vectors = l2_normalize(
        np.array(list(map(brute_force.word_counts, chunks.values())))
    )
    questions = {
        row["item_id"]: row["text"] for row in read_records(tables, "benchmark")
    }
    query_vectors = l2_normalize(
        np.array(list(map(brute_force.word_counts, questions.values())))
    )
    similarities = {
        item_id: dict(zip(chunks, row))
        for item_id, row in zip(questions, query_vectors @ chunk_vectors.T)
    }
    top_k_thresholds = {
        item_id: sorted(row.values())[-4] for item_id, row in similarities.items()
    }

    def validate_and_compute_recall(hits):
        assert sorted((hit.item_id, hit.hit_rank) for hit in hits) == sorted(
            product(questions, range(1, 5))
        )
        for hit in hits:
            assert hit.chunk_text == chunks[hit.doc_id, hit.chunk_no]
            assert hit.similarity == pytest.approx(
                similarities[hit.item_id][hit.doc_id, hit.chunk_no], abs=1e-6
            )
        return np.mean(
            [hit.similarity >= top_k_thresholds[hit.item_id] - 1e-6 for hit in hits]
        )

    hits = corpus_index.indexed_retrieval(spark, tables, output=str(tmp_path)).collect()
    assert (
        validate_and_compute_recall(hits) >= 0.9
        and max(hit.compared for hit in hits) <= 5 * len(chunks) ** 0.75
    )
    assert read_committed_table(spark, f"{tmp_path}/prompts").count() == len(questions)
    benchmark_only_source = write_tables(
        tmp_path, benchmark=read_records(tables, "benchmark")
    )
    exact_hits = corpus_index.indexed_retrieval(
        spark, benchmark_only_source, output=str(tmp_path), breadth=math.inf
    ).collect()
    assert validate_and_compute_recall(exact_hits) == 1 and {
        hit.compared for hit in exact_hits
    } == {len(chunks)}


def test_corpus_index_round_trips_embeddings_as_packed_float32(spark, tmp_path):
    documents = [
        {"doc_id": doc_id, "text": f"word {doc_id} and {doc_id % 7} and more"}
        for doc_id in range(50)
    ]
    index = corpus_index.ChunkIndex(spark, str(tmp_path))
    index.build(create_table_df(spark, "documents", documents))
    chunks_df = spark.read.parquet(f"{index.versions.get().folder}/chunks")
    assert dict(chunks_df.dtypes)["embedding"] == "binary"
    expected = l2_normalize(
        np.array([brute_force.word_counts(document["text"]) for document in documents])
    )
    assert (
        to_matrix(chunks_df.toArrow().sort_by("doc_id")["embedding"]).tolist()
        == expected.astype(np.float32).tolist()
    )


def test_corpus_index_respects_comparison_budget_with_duplicates(spark, tmp_path):
    documents = [
        {
            "doc_id": doc_id,
            "text": "the same words" if doc_id % 5 else f"own {doc_id} words",
        }
        for doc_id in range(5000)
    ]
    source = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[{"item_id": 1, "text": "The same words"}],
    )
    hits = corpus_index.indexed_retrieval(spark, source).collect()
    assert [hit.similarity for hit in hits] == pytest.approx([1] * 4) and hits[
        0
    ].compared <= 5 * 5000**0.75
