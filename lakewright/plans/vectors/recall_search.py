"""Approximate nearest-neighbour search with a target recall instead of a fixed number of probes.

The search is iterative. In each round a query probes more of its nearest cells, and its current hits are used to prune
the rest (see ``cell_probing``). A query with no cells left is complete and drops out, so the cost adapts to each
query's difficulty. The alignment threshold needed for the target recall is calibrated on a sample of the queries.

Neighbouring cells are co-located in *blocks* of bounded size. A query is shuffled once per round to each block it
needs, regardless of how many cells it probes there, and only those blocks are read.
"""

import logging
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import is_valid_vector, to_matrix
from lakewright.operators.cell_probing import CellIndex, order_by_locality, search_block
from lakewright.operators.joins import look_up
from lakewright.operators.layout import repartition_for_write
from lakewright.operators.nearest import TILE_ROWS, KnnSearch, find_nearest_centroids
from lakewright.operators.ordering import top_n_per_group, with_row_number
from lakewright.operators.python_stages import broadcast_with_code
from lakewright.plans.vectors.search import (
    DIMENSIONS,
    train_centroids,
    load_centroids,
    save_centroids,
)
from lakewright.session import create_small_df
from lakewright.sources.commits import CommitLog, CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

CELLS_PER_SQRT_N = 3
# Centroids are broadcast to every task, so cap their total number of values (64 MB as doubles).
MAX_CENTROID_VALUES = 2**23
# Approximate number of distinct training vectors per centroid. All vectors are still indexed.
SAMPLES_PER_CELL = 64
# The threshold is calibrated on this many queries, so their recall exceeds the target by RECALL_Z_SCORE standard errors.
QUERY_SAMPLE_SIZE = 256
RECALL_Z_SCORE = 3
INITIAL_PROBE_CELLS = 4
PROBE_GROWTH_FACTOR = 8

_HITS_TYPE = "array<struct<distance:double,vec_id:bigint>>"
_PROBES_TYPE = "array<struct<block:int,cells:array<int>>>"
_RESULT_SCHEMA = (
    "query_id bigint, hit_rank int, vec_id bigint, distance double, compared bigint"
)


def min_threshold_for_recall(required_thresholds: np.ndarray, recall: float) -> float:
    """Return the smallest alignment threshold whose lower confidence bound on recall meets the target.

    ``required_thresholds`` has one row per sampled query, holding the threshold needed to find each true neighbour.
    An extra zero-recall query is added so that a small sample cannot overstate the recall.
    """
    for threshold in np.unique(
        np.maximum(required_thresholds[required_thresholds < 1], -1.0)
    ):
        recalls = np.append((required_thresholds <= threshold).mean(axis=1), 0.0)
        if (
            recalls.mean()
            - RECALL_Z_SCORE * recalls.std() / math.sqrt(len(required_thresholds))
            >= recall
        ):
            return float(threshold)
    return 1.0


class RecallIndex:
    """Vectors partitioned by block, with each cell's centroid and radii. The cell count grows as sqrt(n)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stored = CommittedTable(spark, f"{root}/vectors")
        self._cells = CommitLog(spark, f"{root}/cells")

    def build(
        self,
        vectors: DataFrame,
        dimensions: int,
        block_rows: int = TILE_ROWS,
        seed: int = 1,
    ) -> None:
        """Index rows of ``vec_id`` and ``embedding`` with ``dimensions`` finite values, replacing any existing index.

        Duplicate vectors are numbered in id order, so a search reads only the duplicates that can be in the top k.
        """
        valid_df = vectors.where(is_valid_vector(F.col("embedding"), dimensions))
        valid_df = valid_df.select(F.col("vec_id").cast("bigint"), "embedding")
        numbered_df = materialize(
            with_row_number(valid_df, ["vec_id"], ["embedding"], "copy_no")
        )
        is_first = F.col("copy_no") == 0
        vector_hash = F.xxhash64("embedding", F.lit(seed))
        num_distinct = numbered_df.where(is_first).count()
        num_cells = max(
            1,
            min(
                round(CELLS_PER_SQRT_N * math.sqrt(num_distinct)),
                MAX_CENTROID_VALUES // dimensions,
            ),
        )
        sample_df = numbered_df.where(
            is_first
            & (
                F.pmod(vector_hash, F.lit(num_distinct + 1))
                < SAMPLES_PER_CELL * num_cells
            )
        )
        centroids = train_centroids(sample_df, dimensions, num_cells, 5, seed)
        centroids = centroids[order_by_locality(centroids)]

        assigned_df = materialize(
            numbered_df.select(
                "*", F.inline(find_nearest_centroids(F.col("embedding"), centroids, 1))
            )
        )
        radii = F.sqrt(F.min("distance")).alias("inner"), F.sqrt(
            F.max("distance")
        ).alias("outer")
        extents = assigned_df.groupBy("cell").agg(
            F.count_if(is_first).alias("size"), *radii
        )
        with self._cells.publish() as commit:
            save_centroids(self.spark, centroids, f"{commit.folder}/centroids")
            start_offset = F.sum("size").over(Window.orderBy("cell")) - F.col("size")
            extents.withColumn("start", start_offset).write.parquet(
                f"{commit.folder}/extents"
            )
        block_id = (
            F.floor((F.col("start") + F.pmod(vector_hash, "size")) / block_rows)
            .cast("int")
            .alias("block")
        )
        joined_df = look_up(
            assigned_df, self.spark.read.parquet(f"{commit.folder}/extents"), ["cell"]
        )
        index_df = repartition_for_write(
            joined_df.select("vec_id", "embedding", "cell", "copy_no", block_id),
            ["block"],
        )
        metadata = {"cells": commit.number, "block_rows": block_rows}
        self.stored.replace(
            index_df.sortWithinPartitions("block", "copy_no"), ["block"], **metadata
        )

    def _load_cells(self, metadata: dict) -> CellIndex:
        """Load each cell's centroid, radii and block range. Empty cells get an empty block range."""
        cells_dir = self._cells.get(metadata["cells"]).folder
        centroids = load_centroids(self.spark, f"{cells_dir}/centroids")
        extents = (
            self.spark.read.parquet(f"{cells_dir}/extents")
            .toArrow()
            .to_pandas()
            .set_index("cell")
        )
        inner, outer, start, size = extents.reindex(range(len(centroids)))[
            ["inner", "outer", "start", "size"]
        ].T.values
        first_row = np.nan_to_num(start)
        last_row = np.nan_to_num(start + size - 1, nan=-1)
        block_bounds = (
            offsets.astype(np.int64) // metadata["block_rows"]
            for offsets in (first_row, last_row)
        )
        return CellIndex(
            centroids, np.nan_to_num(inner), np.nan_to_num(outer), *block_bounds
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.9,
        exclude_self: bool = False,
    ) -> DataFrame:
        """Return each query's top ``k`` hits by squared distance, then id, with the number scanned in ``compared``.

        ``queries`` must have a unique integer ``query_id`` and an ``embedding``; invalid embeddings get no hits. With
        high probability, the recall over all queries is at least ``recall``, and a value of 1 gives an exact search.
        Calibrating the threshold takes one extra index scan, which is not counted in ``compared``. With
        ``exclude_self``, the vector whose vec_id equals the query_id is excluded.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "a search needs at least one hit, and a recall above 0 and up to 1"
            )
        commit = self.stored.get()
        fetch_k = k + exclude_self
        if not commit.facts["total_rows"]:
            return create_small_df(self.spark, [], _RESULT_SCHEMA)
        cells = self._load_cells(commit.facts)
        vectors = self.stored.read(commit.number).where(f"copy_no < {fetch_k}")
        valid_df = queries.where(
            is_valid_vector(F.col("embedding"), cells.centroids.shape[1])
        )
        query_df = valid_df.select(F.col("query_id").cast("bigint"), "embedding")
        threshold = (
            1.0
            if recall == 1
            else min_threshold_for_recall(
                _sample_required_thresholds(query_df, vectors, cells, k, exclude_self),
                recall,
            )
        )
        logger.info("searching the cells up to an alignment of %.3f", threshold)

        searcher = _IterativeSearch(
            vectors,
            broadcast_with_code(self.spark, cells),
            fetch_k,
            threshold,
            commit.facts["block_rows"],
        )
        hits_col = (
            F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id"))
            if exclude_self
            else F.col("hits")
        )
        hits_df = searcher.settle(query_df).select(
            "query_id", "compared", F.posexplode(F.slice(hits_col, 1, k))
        )
        return hits_df.select(
            "query_id",
            (F.col("pos") + 1).alias("hit_rank"),
            "col.vec_id",
            "col.distance",
            "compared",
        )


def _sample_required_thresholds(
    queries: DataFrame, vectors: DataFrame, cells: CellIndex, k: int, exclude_self: bool
) -> np.ndarray:
    """For a sample of the queries, return the threshold that guarantees each true neighbour is found.

    This is the alignment of the neighbour's cell at the true k-th distance, since the distance bound used during a
    search is never tighter than that.
    """
    sample = (
        queries.orderBy(F.xxhash64("query_id"), "query_id")
        .limit(QUERY_SAMPLE_SIZE)
        .toArrow()
        .sort_by("query_id")
    )
    sample_df = queries.sparkSession.createDataFrame(sample)
    exact_df = KnnSearch(k + exclude_self, ["vec_id"]).exact(
        sample_df, vectors.select("vec_id", "embedding", "cell")
    )
    exact_df = exact_df.withColumn(
        "bound", F.max("distance").over(Window.partitionBy("query_id"))
    )
    filtered_df = (
        exact_df.where(F.col("vec_id") != F.col("query_id"))
        if exclude_self
        else exact_df
    )
    ground_truth = (
        top_n_per_group(filtered_df, ["query_id"], ["hit_rank"], k)
        .toArrow()
        .sort_by("query_id")
    )
    if not len(sample) or len(ground_truth) < k * len(sample):
        return np.empty((0, k))
    cell_ids, bounds = (
        ground_truth[name].to_numpy().reshape(-1, k) for name in ("cell", "bound")
    )
    distances, alignment = cells.measure(to_matrix(sample["embedding"]), bounds[:, 0])
    np.put_along_axis(
        alignment, np.argsort(distances, axis=1)[:, :INITIAL_PROBE_CELLS], -1.0, axis=1
    )
    return np.take_along_axis(alignment, cell_ids, axis=1)


class _IterativeSearch:
    """Multi-round search that probes cells up to an alignment threshold (``reach``).

    Each query's state is its ``hits``, the number of vectors ``compared``, the cells ``probed`` and its next ``probes``.
    """

    def __init__(
        self,
        vectors: DataFrame,
        cells: Broadcast,
        k: int,
        threshold: float,
        tile_rows: int,
    ):
        self.vectors = vectors
        self.cells = cells
        self.k = k
        self.reach = threshold
        self.tile_rows = tile_rows

    def _bound(self) -> Column:
        return F.coalesce(F.get("hits", self.k - 1)["distance"], F.lit(math.inf)).alias(
            "bound"
        )

    def _route(self, queries: DataFrame, max_cells: int) -> DataFrame:
        cells, threshold = self.cells, self.reach

        def route_queries(
            vectors: pa.Array, bounds: pa.Array, probed: pa.Array
        ) -> pa.Array:
            return cells.value.route(
                to_matrix(vectors), bounds.to_numpy(), probed, threshold, max_cells
            )

        routed_df = queries.withColumn(
            "probes",
            arrow_function(route_queries, _PROBES_TYPE)(
                "embedding", self._bound(), "probed"
            ),
        )
        active_only_cols = {
            name: F.when(F.array_size("probes") > 0, F.col(name))
            for name in ("embedding", "probed")
        }
        return materialize(routed_df.withColumns(active_only_cols))

    def _probe(self, queries: DataFrame) -> DataFrame:
        """Run one round of probes and merge the new hits into each query's state.

        Hot blocks are salted and replicated, so no task holds more than about ``tile_rows`` queries.
        """
        probes_df = queries.select(
            "query_id", "embedding", self._bound(), F.inline("probes")
        )
        k = self.k
        salt_counts = probes_df.groupBy("block").agg(
            F.ceil(F.count("*") / self.tile_rows).alias("parts")
        )
        # A filter on this side of the join triggers dynamic partition pruning, so unprobed blocks are not read.
        salt_counts = materialize(salt_counts).where(F.col("parts") > 0)
        salted_df = look_up(probes_df, salt_counts, ["block"]).withColumn(
            "part", F.pmod(F.xxhash64("query_id"), "parts")
        )
        replicated_df = self.vectors.join(salt_counts, "block").withColumn(
            "part", F.explode(F.expr("sequence(0L, parts - 1)"))
        )

        def search_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return search_block(query_batch, block, k)

        grouped = (
            df.toDF(*df.columns).groupBy("block", "part")
            for df in (salted_df, replicated_df)
        )
        new_hits = (
            next(grouped)
            .cogroup(next(grouped))
            .applyInArrow(
                search_tile, f"query_id bigint, hits {_HITS_TYPE}, compared bigint"
            )
        )
        top_k_hits = F.slice(
            F.sort_array(F.flatten(F.collect_list("hits"))), 1, k
        ).alias("hits")
        all_hits = new_hits.union(queries.select(new_hits.columns))
        merged_df = all_hits.groupBy("query_id").agg(
            top_k_hits, F.sum("compared").alias("compared")
        )
        probed = F.concat("probed", F.flatten("probes.cells")).alias("probed")
        return queries.select("query_id", "embedding", probed).join(
            merged_df, "query_id"
        )

    def settle(self, queries: DataFrame) -> DataFrame:
        """Iterate until no query has cells left to probe, and return each query's final state.

        The probe limit grows exponentially, so few rounds are needed.
        """
        initial_state = {
            "hits": F.array().cast(_HITS_TYPE),
            "compared": F.expr("0L"),
            "probed": F.array().cast("array<int>"),
        }
        states = [self._route(queries.withColumns(initial_state), INITIAL_PROBE_CELLS)]
        is_active = F.array_size("probes") > 0
        while not (active_df := states[-1].where(is_active)).isEmpty():
            states.append(
                self._route(
                    self._probe(active_df),
                    INITIAL_PROBE_CELLS * PROBE_GROWTH_FACTOR ** len(states),
                )
            )
        return reduce(DataFrame.unionByName, states).where(~is_active)


def recall_target_search(
    spark: SparkSession,
    source: str,
    *,
    index_root: str | None = None,
    queries: DataFrame | None = None,
    k: int = 5,
    recall: float = 0.9,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Search the index at ``index_root`` with a target recall, building it from the embeddings if it is missing.

    If ``queries`` is omitted, find the nearest neighbours of every embedding, excluding itself.
    """
    embeddings = load_table(spark, source, "embeddings")
    index = RecallIndex(spark, index_root or new_workspace(spark, "recall_index"))
    if not index.stored.exists():
        index.build(embeddings, dimensions)
    query_df = (
        embeddings.withColumnRenamed("vec_id", "query_id")
        if queries is None
        else queries
    )
    return index.search(query_df, k, recall, exclude_self=queries is None)
