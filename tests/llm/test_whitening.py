"""Tests for whitening and its eigensolver against LAPACK and exact arithmetic."""

import math

import numpy as np
import pytest

from lakewright.llm import spectrum, whitening
from lakewright.llm.queries import whitened_embeddings
from lakewright.session import create_small_df
from tests.support import read_records, write_tables

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "falling fast": 0.5 ** np.arange(30),
    "all equal": np.ones(12),
    "pairs": np.repeat([5.0, 3.0, 1.0], 2),
    "close": 1 + 1e-11 * np.arange(20),
    "closer than rounding": 1 + 3e-15 * np.arange(50),
    "low rank": np.array([4.0, 2.0, 0, 0, 0, 0]),
    "single": np.array([7.0]),
    "large": np.linspace(1e150, 3e150, 9),
}


def _matrix_with_spectrum(eigenvalues: np.ndarray, seed: int | None) -> np.ndarray:
    if seed is None:
        return np.diag(eigenvalues)
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def _create_vectors_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    ).repartition(5)


@pytest.mark.parametrize("kind", SPECTRA)
def test_leading_eigenpairs_are_accurate_to_double_precision(kind):
    expected = np.sort(SPECTRA[kind][SPECTRA[kind] > 0])[::-1][:32]
    for seed in (None, *range(5)):
        matrix = _matrix_with_spectrum(SPECTRA[kind], seed)
        eigenvalues, eigenvectors = spectrum.leading_eigenpairs(matrix, 32)
        assert abs(eigenvalues - expected).max() < 1e-12 * expected[0]
        assert (
            abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            < 1e-12 * expected[0]
        )
        assert abs(eigenvectors @ eigenvectors.T - np.eye(len(expected))).max() < 1e-13


def test_inertia_counts_bracket_eigenvalues_and_verify_ranks():
    eigenvalues = np.linspace(0.05, 0.9, 18)
    matrix, _ = spectrum.tridiagonalize(_matrix_with_spectrum(eigenvalues, 1))
    shifts = np.linspace(-1, 1, 77) + 1e-4
    assert matrix.count_above(shifts).tolist() == [
        (eigenvalues > shift).sum() for shift in shifts
    ]
    for eigenvalue, low, high in zip(
        eigenvalues[::-1], *spectrum.bracket_eigenvalues(matrix, 18)
    ):
        assert [x for x in eigenvalues if low + 1e-12 < x < high - 1e-12] in (
            [eigenvalue],
            [],
        )
        assert low - 1e-12 <= eigenvalue <= high + 1e-12
    assert spectrum.has_correct_eigenvalue_ranks(matrix, eigenvalues[::-1][:5])
    assert not spectrum.has_correct_eigenvalue_ranks(
        matrix, eigenvalues[::-1][[0, 1, 3]]
    )


def test_report_matches_exact_arithmetic_and_lapack(spark, tables):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_records(tables, "embeddings")
    }
    valid = {
        key: vec
        for key, vec in embeddings.items()
        if vec and all(c is not None and math.isfinite(c) for c in vec)
    }
    x = np.array(
        [[math.floor(64 * c) + 10**6 for c in valid[key]] for key in sorted(valid)]
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / len(x) ** 3
    )
    expected = (scaled_deviations / len(x) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-33:-1
    ]

    report = (
        whitened_embeddings(spark, tables)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    actual = {
        name: report[name].to_numpy().reshape(-1, 32) for name in report.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == sorted(valid)
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (
        actual["deviation"] == (scaled_deviations**2).sum(axis=1, keepdims=True)
    ).all()
    assert (
        abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-10
    )
    assert np.allclose(
        actual["explained"],
        eigenvalues[:-33:-1] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"].max() < 1e-12
    )


def test_covariance_is_numerically_stable_with_large_offset_and_duplicates(spark):
    vectors = np.random.default_rng(0).integers(-9, 9, (60, 4))
    vectors[:20] = vectors[0]
    model = whitening.fit_whitening(
        _create_vectors_df(spark, (vectors + 1e14).tolist())
    )
    assert abs(model.moments.covariance - np.cov(vectors.T, bias=True)).max() < 1e-12


def test_invalid_vectors_yield_null_and_other_columns_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1.0, 2.0, 3.0],
    ]
    df = _create_vectors_df(
        spark, [[0.0, 1.0], [2.0, 1.0], [2.0, 1.0], [0.0, 1.0], *invalid_vectors]
    )
    df = df.selectExpr("*", "'old' AS whitened", "5 AS length", "6 AS count")
    model = whitening.fit_whitening(df)
    result = sorted(
        whitening.with_whitened(df, model).collect(), key=lambda row: row.vec_id
    )
    assert [row.whitened for row in result] == [[-1.0], [1.0], [1.0], [-1.0]] + [
        None
    ] * len(invalid_vectors)
    assert {(row["length"], row["count"]) for row in result} == {(5, 6)}
    assert model.explained.tolist() == [1.0]
    assert whitening.identity_error(
        _create_vectors_df(spark, [[-1.0, 0.0], [3.0, 0.0]]), model
    ) == pytest.approx(3)


@pytest.mark.parametrize("embeddings", [[], [None, [0.5, 1.0], [0.5, 1.0]]])
def test_zero_variance_yields_no_components(spark, tmp_path, embeddings):
    source = write_tables(
        tmp_path,
        embeddings=[{"vec_id": 1, "embedding": embedding} for embedding in embeddings],
    )
    assert whitened_embeddings(spark, source).collect() == []


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    source = write_tables(
        tmp_path,
        embeddings=[{"embedding": [3e38]}, {"vec_id": 1, "embedding": [-3e38]}],
    )
    rows = whitened_embeddings(spark, source).collect()
    assert {(row.vec_id, row.deviation, round(row.whitened, 9)) for row in rows} == {
        (None, None, 1),
        (1, None, -1),
    }
