"""Cell pruning and probing for an inverted-file (IVF) vector index.

A cell's members lie between an inner and an outer radius around its centroid. By the law of cosines, a member can be as
close to a query as its k-th nearest hit only if the angle between the two, measured at the centroid, is small enough.
The minimum cosine required is the cell's *alignment*. A cosine above 1 is impossible (the triangle inequality), so
probing every cell with alignment up to 1 gives exact results. High cosines are rare in high dimensions, so a lower
alignment threshold loses little recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakewright.functions.vectors import to_matrix
from lakewright.operators.nearest import find_nearest_neighbors

_MAX_MATRIX_ELEMENTS = 2**20
# Well above the relative rounding error of a squared distance computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-10


def _split_into_chunks(rows: np.ndarray, num_cols: int) -> list[np.ndarray]:
    return np.array_split(
        rows,
        max(1, min(len(rows), math.ceil(len(rows) * num_cols / _MAX_MATRIX_ELEMENTS))),
    )


def _approx_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise squared distances and a rounding error bound for each row of ``left``."""
    left_sq_norms = (left**2).sum(axis=1, keepdims=True)
    right_sq_norms = (right**2).sum(axis=1)
    return left_sq_norms - 2 * left @ right.T + right_sq_norms, _ROUNDING_TOLERANCE * (
        left_sq_norms + right_sq_norms.max()
    )


def _group_into_lists(
    parent_indices: np.ndarray, num_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group ``values``, which must be sorted by parent index, into ``num_lists`` lists."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


@dataclass(frozen=True)
class CellIndex:
    """Per-cell metadata: the centroid, the min and max member distance from it, and the range of storage blocks."""

    centroids: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def measure(
        self, queries: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared centroid distance and alignment per query and cell, given squared distance ``bounds``."""
        distances, error = _approx_squared_distances(queries, self.centroids)
        distances = np.maximum(distances, 0)
        excess = distances - bounds[:, None] * (1 + _ROUNDING_TOLERANCE) - error
        radius = np.clip(np.sqrt(np.maximum(excess, 0)), self.inner, self.outer)
        with np.errstate(divide="ignore", invalid="ignore"):
            return distances, np.nan_to_num(
                (excess + radius**2) / (2 * np.sqrt(distances) * radius), nan=-1.0
            )

    def route(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        probed: pa.Array,
        max_alignment: float,
        max_cells: int,
    ) -> pa.Array:
        """Select each query's ``max_cells`` nearest unprobed cells within ``max_alignment``, as ``cells`` per ``block``."""
        routes = []
        for chunk in _split_into_chunks(np.arange(len(queries)), len(self.centroids)):
            distances, alignment = self.measure(queries[chunk], bounds[chunk])
            probed_cells = probed.take(chunk)
            distances[
                (alignment > max_alignment) | (self.last_block < self.first_block)
            ] = np.inf
            distances[
                pc.list_parent_indices(probed_cells).to_numpy(),
                probed_cells.flatten().to_numpy(),
            ] = np.inf
            np.put_along_axis(
                distances, np.argsort(distances, axis=1)[:, max_cells:], np.inf, axis=1
            )
            routes.append(
                self._by_block(*np.nonzero(np.isfinite(distances)), len(chunk))
            )
        return pa.concat_arrays(routes)

    def _by_block(
        self, query_idx: np.ndarray, cell_idx: np.ndarray, num_queries: int
    ) -> pa.Array:
        block_counts = (self.last_block - self.first_block + 1)[cell_idx]
        query_idx = np.repeat(query_idx, block_counts)
        cell_idx = np.repeat(cell_idx, block_counts)
        block_idx = (
            self.first_block[cell_idx]
            + np.arange(len(cell_idx))
            - np.repeat(np.cumsum(block_counts) - block_counts, block_counts)
        )
        is_group_start = (np.diff(query_idx, prepend=-1) != 0) | (
            np.diff(block_idx, prepend=-1) != 0
        )
        cells = _group_into_lists(
            np.cumsum(is_group_start) - 1,
            is_group_start.sum(),
            pa.array(cell_idx, pa.int32()),
        )
        probes = pa.StructArray.from_arrays(
            [pa.array(block_idx[is_group_start], pa.int32()), cells], ["block", "cells"]
        )
        return _group_into_lists(query_idx[is_group_start], num_queries, probes)


def order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Return a cell ordering that keeps nearby cells together, by recursively bisecting along the widest direction."""
    if len(centroids) <= 2:
        return np.arange(len(centroids))
    centered = centroids - centroids.mean(axis=0)
    direction = centered[(centered**2).sum(axis=1).argmax()]
    for _ in range(4):
        direction = centered.T @ np.sign(centered @ direction)
    halves = np.array_split(np.argsort(centered @ direction, kind="stable"), 2)
    return np.concatenate([half[order_by_locality(centroids[half])] for half in halves])


def _group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def search_block(query_table: pa.Table, block_table: pa.Table, k: int) -> pa.Table:
    """Search each query's ``cells`` in one block, returning up to ``k`` ``hits`` and the number of vectors ``compared``.

    Exact distances to a cell's nearest members are computed only if the cell may hold one within the query's ``bound``.
    """
    block_table = block_table.sort_by("vec_id")
    probe_cells = query_table["cells"].combine_chunks()
    queries = to_matrix(query_table["embedding"]) if len(query_table) else []
    bounds = query_table["bound"].to_numpy()
    rows_by_cell = dict(_group_indices_by_label(block_table["cell"].to_numpy()))
    query_by_probe = pc.list_parent_indices(probe_cells).to_numpy()
    num_compared = np.zeros(len(queries), np.int64)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for cell, probe_idx in _group_indices_by_label(probe_cells.flatten().to_numpy()):
        if cell not in rows_by_cell:
            continue
        vectors = to_matrix(block_table["embedding"].take(rows_by_cell[cell]))
        num_compared[query_by_probe[probe_idx]] += len(vectors)
        for chunk in _split_into_chunks(query_by_probe[probe_idx], len(vectors)):
            distances, error = _approx_squared_distances(queries[chunk], vectors)
            if len(
                candidate_queries := chunk[
                    distances.min(axis=1) - error[:, 0] <= bounds[chunk]
                ]
            ):
                neighbors, exact_distances = find_nearest_neighbors(
                    queries[candidate_queries], vectors, k
                )
                candidate_idx, rank = np.nonzero(
                    exact_distances <= bounds[candidate_queries, None]
                )
                matches.append(
                    (
                        candidate_queries[candidate_idx],
                        rows_by_cell[cell][neighbors[candidate_idx, rank]],
                        exact_distances[candidate_idx, rank],
                    )
                )
    query_idx, row_idx, distance = map(np.concatenate, zip(*matches))
    order = np.lexsort((row_idx, distance, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    vec_ids = block_table["vec_id"].take(row_idx[top_k]).combine_chunks()
    hits = _group_into_lists(
        query_idx[top_k],
        len(queries),
        pa.StructArray.from_arrays([distance[top_k], vec_ids], ["distance", "vec_id"]),
    )
    return pa.table(
        {"query_id": query_table["query_id"], "hits": hits, "compared": num_compared}
    )
