"""A single-hash Bloom filter on document ids, used to drop non-matching texts before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_ID = 32
# 8 MB. With hundreds of millions of ids the bitmap saturates and passes every row, which does not affect correctness.
_MAX_BITMAP_WORDS = 2**20


def might_contain_id(ids_df: DataFrame) -> Column:
    """Return a predicate that tests ``doc_id`` against a size-bounded bitmap of the materialized ids in ``ids_df``.

    The predicate has no false negatives and few false positives.
    """
    num_words = min(_MAX_BITMAP_WORDS, ids_df.count() * _BITS_PER_ID // 64 + 1)
    word_index = F.expr(f"pmod(xxhash64(doc_id) >> 6, {num_words})")
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    zeros_df = ids_df.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    bitmap_df = (
        zeros_df.union(ids_df.select(word_index, bit_mask))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = bitmap_df.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    return F.get(bitmap, word_index.cast("int")).bitwiseAND(bit_mask) != 0
