"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the number of eigenvalues of a symmetric matrix above a shift equals the number of
positive pivots in the LDLᵀ factorisation of the shifted matrix. Bisection on these counts isolates each requested
eigenvalue. Rayleigh quotient iteration then converges to it cubically, and two more counts verify its rank. The matrix
is first reduced to tridiagonal form, which preserves its inertia and makes each factorisation linear in its size.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix of norm at most 1, stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def resolution(self) -> float:
        """The tolerance below which two eigenvalues are numerically indistinguishable."""
        return 8 * _EPSILON * np.sqrt(len(self.diagonal))

    def count_above(self, shifts: np.ndarray | float) -> np.ndarray:
        """Count the eigenvalues above each shift, as the positive pivots of the shifted matrix's LDLᵀ factors."""
        counts = np.zeros(np.shape(shifts), int)
        pivot = np.ones(np.shape(shifts))
        for diag_entry, off_diag_squared in zip(
            self.diagonal, np.append(0.0, self.beside**2)
        ):
            pivot = diag_entry - shifts - off_diag_squared / pivot
            pivot = np.where(abs(pivot) < _EPSILON**4, -(_EPSILON**4), pivot)
            counts += pivot > 0
        return counts

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        upper_terms = self.beside * vector[1:]
        lower_terms = self.beside * vector[:-1]
        return (
            self.diagonal * vector
            + np.append(upper_terms, 0.0)
            + np.append(0.0, lower_terms)
        )

    def solve_shifted(self, shift: float, vector: np.ndarray) -> np.ndarray:
        """Solve (matrix - shift) x = vector with partial pivoting. At an eigenvalue, x is a large-norm eigenvector."""
        off_diag = self.beside.tolist()
        rows = zip(
            [0.0, *off_diag],
            (self.diagonal - shift).tolist(),
            [*off_diag, 0.0],
            vector.tolist(),
        )
        _, diag, superdiag, rhs = next(rows)
        triangular_rows = []
        for row in rows:
            pivot_row, other_row = sorted(
                [(diag, superdiag, 0.0, rhs), row], key=lambda r: -abs(r[0])
            )
            factor = other_row[0] / pivot_row[0] if pivot_row[0] else 0.0
            diag, superdiag, rhs = (
                x - factor * y for x, y in zip(other_row[1:], pivot_row[1:])
            )
            triangular_rows.append(pivot_row)
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, row_rhs in reversed(
            [*triangular_rows, (diag, 0.0, 0.0, rhs)]
        ):
            numerator = row_rhs - superdiag1 * solution[-1] - superdiag2 * solution[-2]
            solution.append(numerator / (pivot if abs(pivot) > _EPSILON else _EPSILON))
        return np.array(solution[:1:-1])


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return the tridiagonal form of a symmetric matrix and the unit Householder vectors used to reduce it."""
    work, reflectors = matrix.copy(), []
    for start in range(1, len(work) - 1):
        column = work[start:, start - 1]
        block = work[start:, start:]
        if np.linalg.norm(column[1:]) > _EPSILON**2:
            signed_norm = np.copysign(np.linalg.norm(column), column[0])
            reflector = column.copy()
            reflector[0] += signed_norm
            reflector /= np.linalg.norm(reflector)
            update = 2 * (block @ reflector)
            update -= (reflector @ update) * reflector
            block -= np.column_stack([reflector, update]) @ np.vstack(
                [update, reflector]
            )
            column[0] = -signed_norm
            reflectors.append(reflector)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def bracket_eigenvalues(
    matrix: Tridiagonal, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bounds that isolate each of the ``count`` largest eigenvalues. Equal eigenvalues share a bracket."""
    ranks = np.arange(1, count + 1)
    low = np.full(count, -2.0)
    high = np.full(count, 2.0)
    n_above_low = np.full(count, len(matrix.diagonal))
    n_above_high = np.zeros(count, int)
    while (
        unresolved := (n_above_low - n_above_high > 1)
        & (high - low > matrix.resolution)
    ).any():
        midpoint = (low + high) / 2
        n_above = matrix.count_above(midpoint)
        update_low = unresolved & (n_above >= ranks)
        update_high = unresolved & (n_above < ranks)
        low[update_low], n_above_low[update_low] = (
            midpoint[update_low],
            n_above[update_low],
        )
        high[update_high], n_above_high[update_high] = (
            midpoint[update_high],
            n_above[update_high],
        )
    return low, high


def _find_next_eigenpair(
    matrix: Tridiagonal, low: float, high: float, basis: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration within a bracket, orthogonalising against the earlier eigenvectors in ``basis``.

    A quotient outside the bracket is converging to a different eigenvalue, so the midpoint is used as the shift
    instead. Every step halves the bracket, so this bisection fallback would also converge on its own.
    """
    rank = len(basis) + 1
    tolerance = matrix.resolution
    vector = np.random.default_rng(rank).normal(size=len(matrix.diagonal))
    shift = (low + high) / 2
    was_converged = False
    for _ in range(_MAX_ITERATIONS):
        # Perturb the shift so that the solution does not favour one of several equal eigenvalues.
        vector = matrix.solve_shifted(shift + tolerance, vector)
        for _ in range(2):
            vector -= basis.T @ (basis @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        quotient = vector @ product
        residual = product - quotient * vector - basis.T @ (basis @ product)
        midpoint = (low + high) / 2
        low, high = (
            (midpoint, high)
            if matrix.count_above(midpoint) >= rank
            else (low, midpoint)
        )
        in_bracket = low - 4 * tolerance <= quotient <= high + 4 * tolerance
        is_converged = in_bracket and np.linalg.norm(residual) <= 4 * tolerance
        if is_converged and was_converged:
            return quotient, vector
        shift = quotient if in_bracket else (low + high) / 2
        was_converged = is_converged
    raise ArithmeticError(f"eigenvalue {rank} did not converge")


def has_correct_eigenvalue_ranks(matrix: Tridiagonal, values: np.ndarray) -> bool:
    """Check with inertia counts that the k-th value is within a small margin of the k-th largest eigenvalue."""
    ranks = np.arange(1, len(values) + 1)
    margin = 16 * matrix.resolution
    return all(
        (matrix.count_above(values - margin) >= ranks)
        & (matrix.count_above(values + margin) < ranks)
    )


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, and their unit eigenvectors as rows.

    The largest-magnitude entry of each eigenvector is positive. Numerically zero eigenvalues are omitted. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    scale = abs(covariance).sum(axis=1).max(initial=0.0)
    if not np.isfinite(scale):
        raise OverflowError("the covariance is beyond the range of doubles")
    if not scale:
        return np.empty(0), np.empty((0, len(covariance)))
    matrix, reflectors = tridiagonalize(covariance / scale)
    count = min(count, int(matrix.count_above(64 * matrix.resolution)))
    values = np.empty(count)
    vectors = np.empty((count, len(covariance)))
    for index, bracket in enumerate(zip(*bracket_eigenvalues(matrix, count))):
        values[index], vectors[index] = _find_next_eigenpair(
            matrix, *bracket, vectors[:index]
        )
    if not has_correct_eigenvalue_ranks(matrix, values):
        raise ArithmeticError(
            "the inertia counts contradict the order of the eigenvalues"
        )
    for reflector in reversed(reflectors):
        trailing_columns = vectors[:, -len(reflector) :]
        trailing_columns -= 2 * np.outer(trailing_columns @ reflector, reflector)
    signs = np.sign(vectors[np.arange(count), abs(vectors).argmax(axis=1)])
    return np.minimum.accumulate(values) * scale, vectors * signs[:, None]
