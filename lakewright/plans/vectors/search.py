"""Exact k-nearest-neighbour search, and an inverted-file (IVF) index that probes only the nearest cells."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.vectors import from_matrix, is_valid_vector, to_matrix
from lakewright.operators.aggregates import mean_vectors
from lakewright.operators.k_means import refine_centroids
from lakewright.operators.layout import repartition_for_write, spread
from lakewright.operators.nearest import KnnSearch, find_nearest_centroids
from lakewright.operators.ordering import top_n_per_group
from lakewright.sources.commits import CommitLog, CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

DIMENSIONS = 64


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.filter(is_valid_vector(F.col("embedding"), dimensions))


def knn_exact(
    spark: SparkSession,
    source: str,
    *,
    queries: DataFrame | None = None,
    k: int = 5,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the ``k`` nearest stored vectors to each query, ordered by squared distance, then id.

    ``queries`` must have query_id and embedding columns. It defaults to the mean vector of each label.
    """
    vectors = _filter_valid_vectors(load_table(spark, source, "embeddings"), dimensions)
    if queries is None:
        labelled_df = vectors.filter(F.col("label").isNotNull()).withColumnRenamed(
            "label", "query_id"
        )
        queries = mean_vectors(labelled_df, "query_id", "embedding")
    hits_df = KnnSearch(k, ["vec_id"]).exact(
        _filter_valid_vectors(queries, dimensions), vectors
    )
    return hits_df.select(
        F.col("query_id").alias("query_label"),
        "hit_rank",
        "vec_id",
        F.col("label").alias("hit_label"),
        "distance",
    )


def train_centroids(
    vectors: DataFrame, dimensions: int, cells: int, passes: int, seed: int
) -> np.ndarray:
    """Run k-means on deduplicated vectors weighted by count, so duplicates cannot dominate the initial centroids."""
    if (
        cells == 1
        or len(vectors.select(F.xxhash64("embedding")).distinct().take(2)) < 2
    ):
        return np.zeros((1, dimensions))
    weighted_df = vectors.groupBy("embedding").agg(F.count("*").alias("weight"))
    features_df = weighted_df.select(
        array_to_vector(F.col("embedding")).alias("features"), "weight"
    )
    initial_model = KMeans(
        k=cells, initMode="random", weightCol="weight", maxIter=0, seed=seed
    ).fit(features_df)
    return refine_centroids(
        materialize(weighted_df), np.array(initial_model.clusterCenters()), passes
    )


def save_centroids(spark: SparkSession, centroids: np.ndarray, path: str) -> None:
    """Write centroids as a Parquet table with ``cell`` and ``centroid`` columns."""
    table = pa.table(
        {"cell": np.arange(len(centroids)), "centroid": from_matrix(centroids)}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_centroids(spark: SparkSession, path: str) -> np.ndarray:
    """Load saved centroids as a matrix with one row per cell."""
    return to_matrix(spark.read.parquet(path).toArrow().sort_by("cell")["centroid"])


class VectorIndex:
    """An IVF index that stores vectors unmodified, partitioned by the cell of their nearest centroid.

    Each commit of the vectors records the centroid version used to assign them, so a rebuild replaces both atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.stored = CommittedTable(spark, f"{root}/vectors")
        self.rejected = CommittedTable(spark, f"{root}/rejected")
        self._centroids = CommitLog(spark, f"{root}/centroids")

    def centroids(self, version: int | None = None) -> np.ndarray:
        """Return the centroids of the given index version, by default the latest."""
        commit = self._centroids.get(self.stored.get(version).facts["centroids"])
        return load_centroids(self.stored.spark, commit.folder)

    def build(
        self,
        vectors: DataFrame,
        dimensions: int,
        cells: int = 128,
        passes: int = 10,
        seed: int = 1,
    ) -> None:
        """Index rows of vec_id, embedding and any payload. Incomplete or non-finite vectors go to ``rejected``."""
        rejected_commit = self.rejected.replace(
            vectors.filter(~is_valid_vector(F.col("embedding"), dimensions))
        )
        if rejected_commit.facts["total_rows"]:
            logger.warning(
                "%d vectors are not indexed; see %s",
                rejected_commit.facts["total_rows"],
                self.rejected.root,
            )
        valid_df = _filter_valid_vectors(vectors, dimensions)
        centroids = train_centroids(valid_df, dimensions, cells, passes, seed)
        assigned_df = valid_df.select(
            "*", F.inline(find_nearest_centroids(F.col("embedding"), centroids, 1))
        )
        with self._centroids.publish() as commit:
            save_centroids(vectors.sparkSession, centroids, commit.folder)
        self.stored.replace(
            repartition_for_write(assigned_df, ["cell"]),
            ["cell"],
            centroids=commit.number,
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, exclude_self: bool = False
    ) -> DataFrame:
        """Return the ``k`` nearest vectors in each query's ``probes`` nearest cells. Probing all cells is exact.

        With ``exclude_self``, the vector whose vec_id equals the query_id is excluded.
        """
        commit = self.stored.get()
        centroids = self.centroids(commit.number)
        fetch_k = k + exclude_self
        nearest_cells = find_nearest_centroids(F.col("embedding"), centroids, probes)[
            "cell"
        ].alias("cells")
        query_df = spread(_filter_valid_vectors(queries, centroids.shape[1]))
        routed_df = materialize(query_df.select("query_id", "embedding", nearest_cells))
        # Among duplicate vectors only the lowest ids can be in the top k, so drop the rest before computing distances.
        vectors = self.stored.read(commit.number).drop("distance")
        candidates_df = top_n_per_group(
            vectors, ["cell", "embedding"], ["vec_id"], fetch_k, "copy_no"
        ).drop("copy_no")
        probes_df = routed_df.select(
            "query_id", "embedding", F.explode("cells").alias("cell")
        )
        hits_df = KnnSearch(fetch_k, ["vec_id"]).in_cells(
            probes_df, materialize(candidates_df)
        )
        if exclude_self:
            filtered_df = hits_df.filter(F.col("vec_id") != F.col("query_id"))
            hits_df = top_n_per_group(
                filtered_df, ["query_id"], ["distance", "vec_id"], k, "hit_rank"
            )
        return hits_df


def vector_index_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cells: int = 128,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Index the embeddings and return each vector's stored cell and squared distance to its centroid."""
    index = VectorIndex(spark, output or new_workspace(spark, "vector_index"))
    index.build(load_table(spark, source, "embeddings"), dimensions, cells)
    return index.stored.read().select("vec_id", "cell", "distance")


def vector_index_search(
    spark: SparkSession,
    source: str,
    *,
    index_root: str | None = None,
    queries: DataFrame | None = None,
    k: int = 5,
    probes: int = 16,
    cells: int = 128,
) -> DataFrame:
    """Search the index at ``index_root``, building it first if it is missing.

    If ``queries`` is omitted, find the nearest neighbours of every embedding, excluding itself. Each query scans about
    ``probes / cells`` of the collection, so ``cells`` should grow roughly as the square root of the collection size.
    """
    embeddings = load_table(spark, source, "embeddings")
    index = VectorIndex(spark, index_root or new_workspace(spark, "vector_index"))
    if not index.stored.exists():
        index.build(embeddings, DIMENSIONS, cells)
    if queries is None:
        hits_df = index.search(
            embeddings.withColumnRenamed("vec_id", "query_id"),
            k,
            probes,
            exclude_self=True,
        )
    else:
        hits_df = index.search(queries, k, probes)
    return hits_df.select("query_id", "hit_rank", "vec_id", "distance")
