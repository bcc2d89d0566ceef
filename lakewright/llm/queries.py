"""Queries that run each operator with default parameters over its full input table in a source.

Where an operator outputs texts or token ids, the query reports their digests.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import from_matrix
from lakewright.llm import (
    bpe,
    exact_dedup,
    language,
    lexical_search,
    near_dedup,
    packing,
    sharding,
    span_dedup,
    spot_signatures,
    style_tree,
    token_counts,
    toxicity,
    whitening,
)
from lakewright.llm.columns import text_or_empty
from lakewright.llm.tokens import ID_BYTES
from lakewright.operators.layout import spread
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize


def _load_texts(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "documents").select("doc_id", "text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan if it is small and has fewer input files than there are cores."""
    repartitioned = spread(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if repartitioned is df or len(df.inputFiles()) >= num_cores
        else repartitioned
    )


def is_held_out() -> Column:
    """Return whether a row is in the holdout set: the 25% of ids whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    documents = _load_texts(spark, source)
    pieces = (
        packing.split_into_pieces(repartition_if_small(documents))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, packing.count_pools(documents))


def unigram_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return token_counts.with_token_counts(
        repartition_if_small(_load_texts(spark, source))
    ).select("doc_id", "n_tokens")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = repartition_if_small(_load_texts(spark, source))
    model = toxicity.train_toxicity_model(
        documents, load_table(spark, source, "labels").filter(~is_held_out())
    )
    scored = toxicity.with_toxicity(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates and mark the document with the largest id in each group as kept."""
    documents = _load_texts(spark, source).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    flagged = exact_dedup.exact_duplicates(documents, keep="largest")
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def spot_signature_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents that have nearly identical spot signatures."""
    return spot_signatures.signature_classes(
        repartition_if_small(_load_texts(spark, source))
    )


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return near_dedup.near_duplicates(repartition_if_small(_load_texts(spark, source)))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each text with duplicate passages removed, along with their offsets and total length."""
    deduplicated = span_dedup.cut_repeated_spans(
        repartition_if_small(_load_texts(spark, source))
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = load_table(spark, source, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(
        repartition_if_small(documents.filter(~is_held_out()))
    )
    predicted = language.with_language(repartition_if_small(documents), model)
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    return bpe.decode_documents(
        bpe.encode_documents(repartition_if_small(_load_texts(spark, source)))
    ).select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing criterion. ``grown_shard`` is null because it applies only to key-based sharding.
    """
    sized = _load_texts(spark, source).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        sharding.text_group().alias("text_group"),
    )
    sharded = sharding.assign_shards(
        materialize(sized), group="text_group", size="size"
    )
    criterion = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", criterion, "shard", "slot", grown_shard
    )


def _to_fixed_point(
    vector_col: str, dimensions: int, scale: int = 64, zero_point: int = 1_000_000
) -> Column:
    """Quantize each valid vector to ``floor(scale * x) + zero_point``, stored as doubles."""

    def quantize(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = whitening.extract_valid_vectors(vectors, dimensions)
        return whitening.expand_with_nulls(
            from_matrix(np.floor(scale * matrix) + zero_point), is_valid
        )

    return arrow_function(quantize, "array<double>")(vector_col)


def _scaled_squared_deviation(
    vector_col: str, moments: whitening.VectorMoments
) -> Column:
    """Return the exact squared norm of ``count * vector - sum(vectors)`` for integer vectors. Null on int64 overflow."""
    count = moments.count
    origin = moments.origin
    total = moments.total

    def compute_deviation(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = whitening.extract_valid_vectors(vectors, len(origin))
        deviations = count * (matrix - origin) - total
        overflows = (deviations**2).sum(axis=1) >= 2.0**63 * (1 - 1e-12)
        squares = np.where(overflows[:, None], 0, deviations).astype(np.int64) ** 2
        return whitening.expand_with_nulls(
            pa.array(squares.sum(axis=1), mask=overflows), is_valid
        )

    return arrow_function(compute_deviation, "bigint")(vector_col)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Quantize each valid embedding to fixed point and whiten it along the top 32 principal components.

    ``n`` and ``deviation`` are exact checksums of the fitted vectors. ``identity_error`` validates the whitening on
    those vectors.
    """
    embeddings = load_table(spark, source, "embeddings")
    dimensions = whitening.infer_dimensions(embeddings)
    vectors = embeddings.select(
        "vec_id", _to_fixed_point("embedding", dimensions).alias("embedding")
    )
    model = whitening.fit_whitening(vectors, dimensions=dimensions)
    whitened = whitening.with_whitened(vectors, model).withColumn(
        "deviation", _scaled_squared_deviation("embedding", model.moments)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other site boilerplate."""
    pages = repartition_if_small(
        load_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return style_tree.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return lexical_search.search(
        repartition_if_small(_load_texts(spark, source)),
        load_table(spark, source, "benchmark"),
    )
