"""Tests for vector search with a recall target against brute-force k-NN."""

from statistics import fmean

import numpy as np
import pytest

from lakewright.operators.cell_probing import CellIndex
from lakewright.plans.vectors.recall_search import (
    RecallIndex,
    min_threshold_for_recall,
    recall_target_search,
)
from lakewright.session import create_small_df
from tests.support import assert_rows, parquet_file_mtimes, read_records


def _exact_knn(vectors, queries, k, exclude_self):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id, query in queries.items():
        distances = ((matrix - query) ** 2).sum(axis=1)
        nearest = [
            idx
            for idx in np.lexsort((ids, distances))[: k + 1]
            if not exclude_self or ids[idx] != query_id
        ]
        yield from (
            (query_id, rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest[:k], 1)
        )


def _create_embeddings_df(spark, vectors, key):
    return create_small_df(
        spark, vectors.items(), f"{key} bigint, embedding array<double>"
    )


def test_alignment_is_at_most_one_for_cells_with_vector_in_range():
    rng = np.random.default_rng(0)
    for dimensions, cell_size in [(1, 3), (2, 1), (2, 20), (16, 5)]:
        vectors = rng.normal(1000, 1, (cell_size, dimensions))
        queries = rng.normal(1000, 3, (500, dimensions))
        centroid = vectors.mean(axis=0, keepdims=True)
        queries = np.vstack([queries, vectors, centroid])
        radii = np.linalg.norm(vectors - centroid, axis=1)
        index = CellIndex(
            centroid,
            radii.min(keepdims=True),
            radii.max(keepdims=True),
            np.zeros(1),
            np.zeros(1),
        )
        min_sq_distances = ((queries[:, None] - vectors) ** 2).sum(axis=2).min(axis=1)
        assert index.measure(queries, min_sq_distances)[1].max() <= 1
        assert index.measure(queries + 100, min_sq_distances)[1].min() > 1


def test_recall_threshold_is_conservative_for_sample_size():
    required_thresholds = np.random.default_rng(0).uniform(0, 0.5, (256, 5))
    assert (
        0.45 < min_threshold_for_recall(required_thresholds, 0.9) < 0.48
        and min_threshold_for_recall(required_thresholds, 0.999)
        == min_threshold_for_recall(required_thresholds[:9], 0.9)
        == 1
    )


def test_search_meets_recall_target_and_reuses_persisted_index(spark, tables, tmp_path):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_records(tables, "embeddings")
    }
    vectors = {
        key: vec
        for key, vec in embeddings.items()
        if vec and np.isfinite(np.array(vec, float)).all()
    }
    exact = list(_exact_knn(vectors, vectors, 5, exclude_self=True))
    hits = recall_target_search(spark, tables, index_root=str(tmp_path)).collect()
    assert sorted(row[:2] for row in hits) == sorted(row[:2] for row in exact)
    assert len(
        {(row.query_id, row.vec_id) for row in hits}
        & {(row[0], row[2]) for row in exact}
    ) >= 0.9 * len(exact)
    assert fmean(row.compared for row in hits) < 0.8 * len(vectors)
    expected_distances = [
        ((np.array(vectors[row.query_id]) - vectors[row.vec_id]) ** 2).sum()
        for row in hits
    ]
    assert [row.distance for row in hits] == pytest.approx(expected_distances)
    mtimes_before = parquet_file_mtimes(tmp_path)
    assert_rows(
        recall_target_search(spark, tables, index_root=str(tmp_path), recall=1).drop(
            "compared"
        ),
        exact,
    )
    assert parquet_file_mtimes(tmp_path) == mtimes_before


def test_exact_search_prunes_most_comparisons_on_clustered_data(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 30, (40, 6))[rng.integers(0, 40, 3000)] + rng.normal(
        size=(3000, 6)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -7))
    queries = {key: vectors[key] for key in range(-7, 900, 4)} | {5000: [999.0] * 6}
    index = RecallIndex(spark, str(tmp_path))
    index.build(
        _create_embeddings_df(spark, vectors | {9000: None, 9001: [1.0]}, "vec_id"),
        6,
        block_rows=97,
    )
    hits = index.search(
        _create_embeddings_df(spark, queries | {9002: [np.nan] * 6}, "query_id"),
        3,
        1,
        exclude_self=True,
    ).collect()
    assert_rows(
        [row[:4] for row in hits], _exact_knn(vectors, queries, 3, exclude_self=True)
    )
    assert fmean(row.compared for row in hits) < 0.05 * len(vectors)


def test_search_returns_all_vectors_when_fewer_than_k(spark, tmp_path):
    vectors = {1: [0.0], 2: [0.0], 3: [2.0]}
    queries = {1: [0.5]}
    index = RecallIndex(spark, str(tmp_path))
    index.build(_create_embeddings_df(spark, vectors, "vec_id"), 1)
    expected = [
        (*row, 3) for row in _exact_knn(vectors, queries, 5, exclude_self=False)
    ]
    assert_rows(
        index.search(_create_embeddings_df(spark, queries, "query_id")), expected
    )
    assert index.search(_create_embeddings_df(spark, {}, "query_id")).collect() == []
