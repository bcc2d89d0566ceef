"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Sketch every text in one pass and deduplicate documents with identical shingle sets.
2. Bucket the sets by band key. Only the texts of candidates that share a bucket are read again.
3. Verify each candidate against the pivots of its buckets, and compute connected components over the matches.
4. For buckets that still span several components, apply exact filters to the full sets to find the remaining candidate
   pairs. Verify these too, and merge the components of those that match.

Every match is verified on the unhashed shingles, so hash collisions cannot add false matches.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.llm import set_join
from lakewright.llm.batches import sliced_udf
from lakewright.llm.columns import unique_column_name
from lakewright.llm.components import connected_components, merge_components
from lakewright.llm.id_filter import might_contain_id
from lakewright.llm.minhash import SKETCH_SCHEMA, CirculantMinHash
from lakewright.operators.python_stages import broadcast_with_code
from lakewright.sources.workspace import materialize


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, hasher: Broadcast, percent: int
) -> DataFrame:
    def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        left = hasher.value.shingles(text.as_py())
        right = hasher.value.shingles(other_text.as_py())
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    def is_similar_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(map(is_similar, left_texts, right_texts), pa.bool_())

    is_match = arrow_function(is_similar_batch, "boolean")(
        F.col("text").cast("binary"), F.col("other_text").cast("binary")
    )
    return (
        set_join.with_both(pairs, texts, "text")
        .select(*pairs.columns, is_match.alias("is_link"))
        .filter("is_link")
    )


def _find_duplicate_components(
    distinct_sketches: DataFrame, texts: DataFrame, hasher: Broadcast, percent: int
) -> DataFrame:
    def hash_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in hasher.value.shingle_hashes(values)],
            pa.list_(pa.int64()),
        )

    bucket_members = set_join.with_pivots(
        distinct_sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    )
    candidate_keys = materialize(
        distinct_sketches.select("doc_id", "text_hash").join(
            bucket_members.select("doc_id").distinct(), "doc_id"
        )
    )
    candidate_texts = texts.filter(might_contain_id(candidate_keys)).join(
        candidate_keys, candidate_keys.columns, "left_semi"
    )
    candidates = materialize(candidate_texts.dropDuplicates(candidate_keys.columns))

    edges = _verify_pairs(
        set_join.pivot_pairs(bucket_members, percent), candidates, hasher, percent
    )
    components = connected_components(edges, "doc_id", "other_id")

    unresolved_members = (
        set_join.find_unresolved_members(bucket_members, components)
        .select("doc_id", "component")
        .distinct()
    )
    unresolved_texts = candidates.join(unresolved_members, "doc_id")
    elements = sliced_udf(hash_shingles, "array<bigint>")("text").alias("elements")
    shingle_sets = materialize(unresolved_texts.select("doc_id", "component", elements))
    if shingle_sets.isEmpty():
        return components
    pairs = set_join.find_cross_component_pairs(
        set_join.prefix_entries(shingle_sets, percent), shingle_sets, percent
    )
    return merge_components(
        components,
        _verify_pairs(pairs, candidates, hasher, percent),
        "component",
        "other_component",
    )


def _cluster_documents(
    documents: DataFrame, percent: int, minhash: CirculantMinHash
) -> DataFrame:
    hasher = broadcast_with_code(documents.sparkSession, minhash)
    sketch_udf = sliced_udf(lambda texts: hasher.value.sketch(texts), SKETCH_SCHEMA)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = materialize(
        texts.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "text_hash", "sketch.*"
        )
    )
    return set_join.with_clusters(
        sketches,
        lambda distinct_sketches: _find_duplicate_components(
            distinct_sketches, texts, hasher, percent
        ),
    )


def near_duplicates(
    documents: DataFrame,
    percent: int = set_join.SIMILARITY_PERCENT,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``percent``. ``component_id`` is
    the smallest id in the connected component, and that document is kept. Rows with a null id, a null text or a text
    without words match nothing and are kept. Duplicate rows count as one document and get the same result. If several
    texts share an id, only one takes part in the similarity search; the others match only identical shingle sets.
    """
    clusters = _cluster_documents(documents, percent, minhash)
    return clusters.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = set_join.SIMILARITY_PERCENT,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return the input rows that ``near_duplicates`` marks as ``kept``, unchanged."""
    id_col = unique_column_name(documents, "dropped_id")
    hash_col = unique_column_name(documents, "dropped_hash")
    duplicate_keys = (
        _cluster_documents(documents, percent, minhash)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash")
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    return documents.join(
        materialize(duplicate_keys.toDF(id_col, hash_col)), join_condition, "left_anti"
    )
