"""Build and query a persistent inverted-file (IVF) index of embedded chunks that scales with the corpus size.

A corpus of n chunks gets about sqrt(n) centroids. Their cells are split into inverted lists of at most about
2 * sqrt(n) chunks, so list sizes stay bounded even if a third of the corpus is duplicates. A query probes the lists of
its nearest centroids, scanning up to ``breadth * n^0.75`` chunks, a fraction that shrinks as the corpus grows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.text import has_content
from lakewright.functions.vectors import pack_vector, to_matrix
from lakewright.operators.encoders import DEFAULT_ENCODER, Encoder
from lakewright.operators.joins import look_up
from lakewright.operators.layout import with_size_statistics, spread
from lakewright.operators.nearest import KnnSearch, find_nearest_centroids
from lakewright.plans.documents.chunks import chunk_documents
from lakewright.plans.documents.prompts import get_or_create_template
from lakewright.plans.vectors.retrieval import ANSWER_TEMPLATE, CHUNK_KEY, build_prompts
from lakewright.plans.vectors.search import (
    train_centroids,
    load_centroids,
    save_centroids,
)
from lakewright.sources.commits import CommitLog, store
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import cached, materialize, new_workspace

# Centroids are trained on a sample and broadcast to every task. At 384 dimensions, this many take 100 MB.
MAX_CENTROIDS = 32_768
SAMPLES_PER_CENTROID = 64
SEARCH_BREADTH = 5.0


class ChunkIndex:
    """Chunks, centroids and list sizes under one root path. They share a commit, so a rebuild replaces all three."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = CommitLog(spark, root)

    def build(
        self,
        documents: DataFrame,
        encoder: Encoder = DEFAULT_ENCODER,
        chunk_size: int = 500,
    ) -> None:
        """Chunk and embed the documents, and write the non-blank chunks sorted by inverted list.

        Embeddings are serialized with ``pack_vector`` because Spark transfers packed vectors faster than arrays.
        """
        text_df = spread(documents.select("doc_id", "text"))
        raw_chunks = chunk_documents(text_df, chunk_size).filter(
            has_content(F.col("chunk_text"))
        )
        chunks = materialize(
            raw_chunks.withColumn("embedding", encoder.embed(F.col("chunk_text")))
        )
        num_chunks = chunks.count()
        num_cells = min(MAX_CENTROIDS, math.isqrt(num_chunks) + 1)
        sample_modulus = max(1, num_chunks // (num_cells * SAMPLES_PER_CENTROID))
        dimensions = len(chunks.select("embedding").first()[0]) if num_chunks else 1
        sample_df = chunks.filter(
            F.pmod(F.xxhash64(*CHUNK_KEY), F.lit(sample_modulus)) == 0
        )
        with cached(sample_df.select("embedding")) as vectors:
            centroids = train_centroids(
                vectors, dimensions, num_cells, passes=10, seed=1
            )

        cell_id = find_nearest_centroids(
            F.col("embedding"), centroids, 1, unit_length=True
        )[0].cell
        assigned_df = materialize(
            chunks.withColumns(
                {"centroid": cell_id, "embedding": pack_vector(F.col("embedding"))}
            )
        )
        list_counts = assigned_df.groupBy("centroid").agg(
            F.ceil(F.count("*") / (2 * (num_chunks // num_cells + 1))).alias("lists")
        )
        list_id = F.shiftleft(F.col("centroid").cast("bigint"), 32) + F.pmod(
            F.xxhash64(*CHUNK_KEY), "lists"
        )
        indexed_df = look_up(
            assigned_df, with_size_statistics(list_counts), ["centroid"]
        ).select(*chunks.columns, list_id.alias("cell"))
        with self.versions.publish(
            encoder=encoder.name, revision=encoder.revision, chunks=num_chunks
        ) as commit:
            indexed_df.orderBy("cell").write.parquet(f"{commit.folder}/chunks")
            list_sizes = (
                self.spark.read.parquet(f"{commit.folder}/chunks")
                .groupBy("cell")
                .count()
            )
            list_sizes.write.parquet(f"{commit.folder}/lists")
            save_centroids(self.spark, centroids, f"{commit.folder}/centroids")

    def search(
        self, questions: DataFrame, top_k: int = 4, breadth: float = SEARCH_BREADTH
    ) -> DataFrame:
        """Return each question's ``top_k`` chunks by cosine similarity, with the number scanned in ``compared``.

        ``questions`` must have item_id and text columns, and is embedded with the encoder that built the index. An
        infinite ``breadth`` gives an exact search.
        """
        commit = self.versions.get()
        encoder = Encoder(commit.facts["encoder"], commit.facts["revision"])
        scan_budget = breadth * commit.facts["chunks"] ** 0.75
        # Safe to collect: there are at most 1.5 times as many lists as centroids.
        list_stats = (
            self.spark.read.parquet(f"{commit.folder}/lists").toArrow().sort_by("cell")
        )
        centroids = load_centroids(self.spark, f"{commit.folder}/centroids")
        index_bc = self.spark.sparkContext.broadcast(
            (centroids, list_stats["cell"].to_numpy(), list_stats["count"].to_numpy())
        )

        def route_queries(embeddings: pa.Array) -> pa.Array:
            centroid_matrix, list_ids, list_sizes = index_bc.value
            half_sq_norms = (centroid_matrix**2).sum(axis=1) / 2
            routes = []
            for query_vector in to_matrix(embeddings):
                order = np.argsort(
                    (half_sq_norms - centroid_matrix @ query_vector)[list_ids >> 32],
                    kind="stable",
                )
                cum_sizes = np.cumsum(list_sizes[order])
                selected = order[
                    : max(
                        np.searchsorted(cum_sizes, scan_budget, "right"),
                        np.searchsorted(cum_sizes, top_k) + 1,
                    )
                ]
                routes.append((list_ids[selected], list_sizes[selected].sum()))
            return pa.array(
                routes,
                pa.struct({"cells": pa.list_(pa.int64()), "compared": pa.int64()}),
            )

        query_df = spread(
            questions.filter(has_content(F.col("text")) & F.lit(len(list_stats) > 0))
        )
        embedded_df = query_df.select(
            F.col("item_id").alias("query_id"),
            encoder.embed(F.col("text")).alias("embedding"),
        )
        route_col = arrow_function(
            route_queries, "cells array<bigint>, compared bigint"
        )("embedding")
        routed_df = materialize(embedded_df.withColumn("route", route_col))
        chunks = self.spark.read.parquet(f"{commit.folder}/chunks")
        probes_df = routed_df.select(
            "query_id", "embedding", F.explode("route.cells").alias("cell")
        )
        knn_df = KnnSearch(top_k, CHUNK_KEY, cosine=True).in_cells(
            probes_df, chunks.drop("chunk_text")
        )
        hits_df = materialize(
            knn_df.join(routed_df.select("query_id", "route.compared"), "query_id")
        )
        return hits_df.join(chunks.select(*CHUNK_KEY, "chunk_text"), CHUNK_KEY).select(
            F.col("query_id").alias("item_id"),
            "hit_rank",
            *CHUNK_KEY,
            "chunk_text",
            (-F.col("distance")).alias("similarity"),
            "compared",
        )


def indexed_retrieval(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    top_k: int = 4,
    breadth: float = SEARCH_BREADTH,
) -> DataFrame:
    """Retrieve chunks for each benchmark question from the index at ``output/index``, building it if it is missing.

    The template at ``output/prompt.txt`` is rendered with each question and its hits, and the resulting prompts are
    written to ``output/prompts``.
    """
    output = output or new_workspace(spark, "indexed_retrieval")
    index = ChunkIndex(spark, f"{output}/index")
    if not index.versions.exists():
        index.build(load_table(spark, source, "documents"), encoder)
    questions = load_table(spark, source, "benchmark")
    hits_df = store(index.search(questions, top_k, breadth), f"{output}/hits")
    template = get_or_create_template(spark, f"{output}/prompt.txt", ANSWER_TEMPLATE)
    store(build_prompts(questions, hits_df, template), f"{output}/prompts")
    return hits_df
