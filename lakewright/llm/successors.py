"""Pair each document with the next one by id, using only built-in DataFrame functions and no global window.

The last document wraps around to the first. Rows with the same id are ordered by text. Rows with a null id sort before
the first document and are never the successor of a document.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm import spot_signatures
from lakewright.llm.columns import text_or_empty
from lakewright.operators.layout import estimate_size_bytes

_BYTES_PER_TASK = 64 * 2**20
_RANGES_PER_TASK = 16
# The range boundaries are embedded in the query plan as a literal; this limit keeps it to about 20 MB.
_MAX_RANGES = 2**20


def partition_by_id_range(documents: DataFrame) -> DataFrame:
    """Assign ids and texts to an id ``range``. Each range ends with a copy of the next range's first document.

    Range boundaries are sampled from the ids, and the number of ranges grows with the input size.
    """
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    input_bytes = estimate_size_bytes(documents) if documents.inputFiles() else 0
    num_tasks = min(
        max(shuffle_partitions, input_bytes // _BYTES_PER_TASK), _MAX_RANGES
    )
    ids = documents.select("doc_id").dropna()
    sampled_rows = ids.orderBy(F.xxhash64("doc_id")).take(
        min(_RANGES_PER_TASK * num_tasks, _MAX_RANGES)
    )
    boundaries = sorted(
        {row[0] for row in [*ids.orderBy("doc_id").take(1), *sampled_rows]}
    )
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step) <= F.col("doc_id"), index + step
        ).otherwise(index)

    step_sizes = F.lit(
        [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    assigned = texts.withColumn(
        "own", F.aggregate(step_sizes, F.lit(0), binary_search_step)
    )
    current = F.col("own")
    previous = F.pmod(F.col("own") - 1, F.lit(max(1, len(boundaries))))
    ranges = F.when(
        F.get(boundary_array, current) == F.col("doc_id"), F.array(current, previous)
    ).otherwise(F.array(current))
    exploded = assigned.select(
        "doc_id", "text", F.posexplode(ranges).alias("is_copy", "range")
    )
    return (
        exploded.repartition(num_tasks, "range")
        if num_tasks > shuffle_partitions
        else exploded
    )


def next_document_value(column: str) -> Column:
    """Return ``column`` of the next document, for rows from ``partition_by_id_range``. All uses share one shuffle."""
    return F.lead(column).over(
        Window.partitionBy("range").orderBy("is_copy", "doc_id", "text")
    )


def compare_fingerprints(partitioned_df: DataFrame) -> DataFrame:
    """Measure how well fingerprints distinguish an ``edited`` version of each text from the next document.

    The input is the output of ``partition_by_id_range`` plus an ``edited`` column. The ``near`` columns are Jaccard
    similarities, and the ``matches`` columns are the results of the length-pruned comparison.
    """
    hashed = spot_signatures.with_fingerprints(
        spot_signatures.with_fingerprints(partitioned_df), "edited", "edited_"
    )
    original = F.col("signatures")
    edited = F.col("edited_signatures")
    successor = F.col("next_signatures")
    return (
        hashed.withColumn("next_signatures", next_document_value("signatures"))
        .filter(F.col("is_copy") == 0)
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            spot_signatures.signature_similarity(original, edited).alias("near_edited"),
            spot_signatures.signature_similarity(original, successor).alias(
                "near_next"
            ),
            spot_signatures.length_partition(F.size(original)).alias(
                "length_partition"
            ),
            spot_signatures.is_match(original, edited).alias("matches_edited"),
            spot_signatures.is_match(original, successor).alias("matches_next"),
        )
    )
