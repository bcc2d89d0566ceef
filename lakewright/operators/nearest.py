"""Nearest-neighbour search.

Spark groups queries and vectors into blocks of bounded size. Distances within a block are computed with one matrix
multiplication, and each task emits only the top k per query, so the cross join is never materialized as rows.

Queries have the columns ``query_id`` and ``embedding``. Vectors have ``embedding``, and their other columns are passed
through to the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import to_matrix, l2_normalize
from lakewright.operators.ordering import top_n_per_group
from lakewright.sources.workspace import checkpoint, materialize

# Query sets with up to this many embedding values (16 MB as doubles) are broadcast.
MAX_BROADCAST_VALUES = 2_000_000
TILE_ROWS = 16_384
COSINE_DECIMAL_PLACES = 9

_MAX_MATRIX_CELLS = 2**21
_NUM_STRIPES = 128


def _limit_duplicate_vectors(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` occurrences of each vector. Later duplicates can never be in the top k."""
    values = pa.Array.from_buffers(
        pa.binary(vectors[0].nbytes), len(vectors), [None, pa.py_buffer(vectors)]
    )
    codes = pd.Series(values.dictionary_encode().indices.to_numpy())
    return np.flatnonzero(codes.groupby(codes).cumcount() < k)


def _find_candidate_pairs(
    queries: np.ndarray, augmented: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, vector) index pairs, sorted by query, guaranteed to include each query's ``k`` nearest neighbours.

    ``augmented`` holds each vector followed by its squared norm, so one matrix multiplication gives all squared
    distances up to a per-query constant. These are split into stripes, and the k-th smallest stripe minimum is a cheap
    upper bound on the k-th smallest distance. The bound is padded by more than the multiplication's rounding error.
    """
    approx_distances = (
        np.column_stack([-2 * queries, np.ones(len(queries))]).astype(augmented.dtype)
        @ augmented.T
    )
    stripes = min(len(augmented), max(_NUM_STRIPES, 8 * k))
    minima = (
        approx_distances[:, : len(augmented) // stripes * stripes]
        .reshape(len(queries), -1, stripes)
        .min(axis=1)
    )
    bound = np.partition(minima, k - 1, axis=1)[:, k - 1]
    bound += (
        16
        * augmented.shape[1]
        * np.finfo(augmented.dtype).eps
        * ((queries**2).sum(axis=1) + abs(bound))
    )
    return np.divmod(np.flatnonzero(approx_distances <= bound[:, None]), len(augmented))


def find_nearest_neighbors(
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
    cosine: bool = False,
    unit_length: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest vectors, breaking ties by lowest index.

    The distance is squared Euclidean or, with ``cosine``, the negated cosine similarity rounded to nine decimals.
    Candidate pairs are rescored individually in double precision, so results do not depend on the rest of the batch.
    Set ``unit_length`` if queries have unit norm and no vector is longer; single precision then suffices to select
    candidates.
    """
    k, rows = min(k, len(vectors)), _limit_duplicate_vectors(vectors, k)
    if cosine:
        queries, vectors = l2_normalize(queries), l2_normalize(vectors[rows])
        augmented = np.column_stack([vectors, np.ones(len(rows))]).astype(np.float32)
    else:
        vectors = vectors[rows]
        augmented = np.column_stack([vectors, (vectors**2).sum(axis=1)]).astype(
            np.float32 if unit_length else float
        )

    def compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            -(left * right).sum(axis=1).round(COSINE_DECIMAL_PLACES)
            if cosine
            else ((left - right) ** 2).sum(axis=1)
        )

    neighbor_indices, neighbor_distances = [], []
    for block in np.array_split(
        queries,
        min(len(queries), math.ceil(len(queries) * len(rows) / _MAX_MATRIX_CELLS)),
    ):
        query_idx, vector_idx = _find_candidate_pairs(block, augmented, k)
        chunks = np.array_split(
            np.arange(len(vector_idx)),
            math.ceil(len(vector_idx) * vectors.shape[1] / _MAX_MATRIX_CELLS),
        )
        distances = np.concatenate(
            [
                compute_distances(block[query_idx[chunk]], vectors[vector_idx[chunk]])
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((distances, query_idx))[
            np.searchsorted(query_idx, np.arange(len(block)))[:, None] + np.arange(k)
        ]
        neighbor_indices.append(rows[vector_idx[top_k]])
        neighbor_distances.append(distances[top_k])
    return np.concatenate(neighbor_indices), np.concatenate(neighbor_distances)


def find_nearest_centroids(
    vector: Column, centroids: np.ndarray, k: int, unit_length: bool = False
) -> Column:
    """Return the ``k`` nearest of a small, fixed set of centroids as structs of ``cell`` and ``distance``."""

    def assign_centroids(vectors: pa.Array) -> pa.Array:
        cells, distances = find_nearest_neighbors(
            to_matrix(vectors), centroids, k, unit_length=unit_length
        )
        pairs = pa.StructArray.from_arrays(
            [cells.ravel().astype(np.int32), distances.ravel()], ["cell", "distance"]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], pairs
        )

    return arrow_function(assign_centroids, "array<struct<cell:int,distance:double>>")(
        vector
    )


@dataclass(frozen=True)
class KnnSearch:
    """Search for the ``k`` nearest vectors per query.

    Results contain ``query_id``, the vector's non-embedding columns, ``distance`` and a 1-based ``hit_rank``.
    Equidistant vectors are ordered by their ``tie_break`` columns.
    """

    k: int
    tie_break: Sequence[str]
    cosine: bool = False
    tile_rows: int = TILE_ROWS

    def exact(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        broadcast_threshold: int = MAX_BROADCAST_VALUES,
    ) -> DataFrame:
        """Run a brute-force search over all vectors.

        A query set with at most ``broadcast_threshold`` embedding values is broadcast, so the vectors are scanned once
        without a shuffle. Larger query sets fall back to a tiled search.
        """
        queries = checkpoint(queries.select("query_id", "embedding"))
        if (
            not 0
            < (queries.agg(F.sum(F.size("embedding"))).first()[0] or 0)
            <= broadcast_threshold
        ):
            return self.in_cells(
                queries.withColumn("cell", F.lit(0)),
                vectors.withColumn("cell", F.lit(0)),
            )
        queries_bc = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = []
            for batch in batches:
                top_hits = [
                    self._keep_best(
                        pa.concat_tables(
                            [*top_hits, self._hits(queries_bc.value, pa.table(batch))]
                        )
                    )
                ]
            for hits in top_hits:
                yield from hits.to_batches()

        return self._rank(
            vectors.mapInArrow(search_partition, self._schema(queries, vectors))
        )

    def in_cells(self, probes: DataFrame, vectors: DataFrame) -> DataFrame:
        """Search only the vectors in the same ``cell`` as a query. ``probes`` has one row per query and cell.

        Cells with many vectors or queries are split into a grid of tiles, so a task holds at most about ``tile_rows``
        of either, regardless of skew.
        """

        def count_parts(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.tile_rows).alias(output_col)
            )

        grid = materialize(
            count_parts(probes, "query_parts").join(
                count_parts(vectors, "vector_parts"), "cell"
            )
        )

        def group_by_tile(
            df: DataFrame, id_cols: Sequence[str], side: str, other_side: str
        ):
            return (
                df.join(grid, "cell")
                .withColumn(
                    f"{side}_part", F.pmod(F.xxhash64(*id_cols), F.col(f"{side}_parts"))
                )
                .withColumn(
                    f"{other_side}_part",
                    F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
                )
                .select(*df.columns, "query_part", "vector_part")
                .groupBy("cell", "query_part", "vector_part")
            )

        schema = self._schema(probes, vectors.drop("cell"))
        empty_hits = to_arrow_schema(schema).empty_table()
        vector_columns = vectors.drop("cell").columns

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            if not len(tile_queries) or not len(tile_vectors):
                return empty_hits
            return self._hits(tile_queries, tile_vectors.select(vector_columns))

        query_tiles = group_by_tile(probes, ["query_id"], "query", "vector")
        vector_tiles = group_by_tile(vectors, self.tie_break, "vector", "query")
        return self._rank(
            query_tiles.cogroup(vector_tiles).applyInArrow(search_tile, schema)
        )

    @staticmethod
    def _schema(queries: DataFrame, vectors: DataFrame) -> StructType:
        fields = [
            queries.schema["query_id"],
            *vectors.drop("embedding").schema,
            StructField("distance", DoubleType()),
        ]
        return StructType(fields).toNullable()

    def _hits(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by([(name, "ascending") for name in self.tie_break])
        indices, distances = find_nearest_neighbors(
            to_matrix(queries["embedding"]),
            to_matrix(vectors["embedding"]),
            self.k,
            self.cosine,
        )
        query_ids = queries["query_id"].take(
            np.repeat(np.arange(len(indices)), indices.shape[1])
        )
        hits = vectors.drop_columns("embedding").take(indices.ravel())
        return hits.add_column(0, "query_id", query_ids).append_column(
            "distance", pa.array(distances.ravel())
        )

    def _keep_best(self, hits: pa.Table) -> pa.Table:
        hits = hits.sort_by(
            [(name, "ascending") for name in ("query_id", "distance", *self.tie_break)]
        )
        query_ids = hits["query_id"].to_numpy()
        is_top_k = np.ones(len(hits), bool)
        is_top_k[self.k :] = query_ids[self.k :] != query_ids[: -self.k]
        return hits.filter(is_top_k)

    def _rank(self, hits: DataFrame) -> DataFrame:
        return top_n_per_group(
            hits, ["query_id"], ["distance", *self.tie_break], self.k, "hit_rank"
        )
