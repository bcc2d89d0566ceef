"""Cluster similar sets using only DataFrame operations, without enumerating the pairs within a cluster.

Potentially similar sets share a *bucket*. Each member is first compared with its bucket's pivot, which takes linear
time and connects large groups of near duplicates. That leaves only cross-component pairs, nearly all of which are
pruned by two exact filters: prefix and positional filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008), and parity masks (Sandes, Teodoro and Melo, "Bitmap filter", 2020). Bucket sizes are
not capped, and no candidate is dropped without being checked.

Jaccard similarity thresholds are integer percentages, so all comparisons use integer arithmetic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.components import with_component
from lakewright.operators.aggregates import first_per_key
from lakewright.operators.joins import look_up
from lakewright.operators.layout import with_size_statistics
from lakewright.sources.workspace import materialize

SIMILARITY_PERCENT = 75
# Pairs carry full sets or texts during verification, so each task gets far fewer rows than usual.
PAIRS_PER_TASK = 30_000
_TILE_SIDE = 2000
# The 64-bit words of a parity mask. Using separate columns instead of an array lets the comparison use codegen.
_MASK_COLUMNS = [f"mask_{word}" for word in range(32)]


def is_similar(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (100 + threshold_pct) * overlap.cast("bigint") >= threshold_pct * (
        size.cast("bigint") + other_size
    )


def with_pivots(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and add ``pivot`` and ``pivot_size`` to the entries (``doc_id``, ``size``, ``bucket``).

    The pivot is the member whose shared buckets have the largest total size. Among near duplicates, that is the
    original.
    """
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        look_up(entries, shared_buckets, ["bucket"]).select(
            *entries.columns, total_bucket_size.alias("company")
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "doc_id", "size")).alias("best")
    )
    pivot_cols = F.col("best.doc_id").alias("pivot"), F.col("best.size").alias(
        "pivot_size"
    )
    return materialize(
        look_up(members, with_size_statistics(pivots), ["bucket"]).select(
            *entries.columns, *pivot_cols
        )
    )


def pivot_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each ``doc_id`` with each of its pivots as ``other_id``, unless their sizes rule out a match."""
    size_filter = is_similar(
        F.least("size", "pivot_size"), F.col("size"), F.col("pivot_size"), threshold_pct
    )
    pairs = members.filter((F.col("doc_id") != F.col("pivot")) & size_filter)
    return materialize(
        pairs.select("doc_id", F.col("pivot").alias("other_id")).distinct()
    )


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-pivot members, with their ``component``, from buckets where they span multiple components."""
    non_pivots = members.filter(F.col("doc_id") != F.col("pivot")).drop(
        "pivot", "pivot_size"
    )
    labelled = with_component(non_pivots, components)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return look_up(
        labelled,
        with_size_statistics(mixed_buckets.select("bucket")),
        ["bucket"],
        keys_from=non_pivots,
    )


def prefix_entries(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Build prefix filter entries, using each of a set's rarest ``elements`` as a ``bucket``.

    Similar sets from different components share at least one bucket. Elements found in only one component rank as
    rarest and need no entry. ``rest`` is the suffix length starting at this element, an upper bound on the overlap with
    any set for which this is the first shared element.
    """
    size = F.size("elements").alias("size")
    elements = sets.select(
        "doc_id", "component", size, F.explode("elements").alias("bucket")
    )
    element_stats = elements.groupBy("bucket").agg(
        F.when(F.min("component") != F.max("component"), F.count("*")).alias(
            "frequency"
        ),
        F.min("size").alias("least_size"),
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "bucket")
    )
    ranked = look_up(
        elements, with_size_statistics(element_stats.dropna()), ["bucket"]
    ).withColumn("rest", suffix_length)
    in_prefix = is_similar(
        F.col("rest"), F.col("size"), F.greatest("rest", "least_size"), threshold_pct
    )
    return materialize(ranked.filter(in_prefix).select(*elements.columns, "rest"))


def _compute_parity_masks(sets: DataFrame) -> DataFrame:
    """XOR one bit per element into a mask. The Hamming distance of two masks never exceeds that of their sets."""
    element_bits = sets.select(
        "doc_id", F.explode("elements").alias("element")
    ).selectExpr(
        "doc_id",
        f"pmod(element >> 6, {len(_MASK_COLUMNS)}) AS word",
        "shiftleft(1L, int(element & 63)) AS bit",
    )
    mask_words = (
        F.bit_xor(F.expr(f"IF(word = {word}, bit, 0)")).alias(name)
        for word, name in enumerate(_MASK_COLUMNS)
    )
    return element_bits.groupBy("doc_id").agg(*mask_words)


def find_cross_component_pairs(
    entries: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return candidate pairs to verify, as ``doc_id``, ``component``, ``other_id`` and ``other_component``.

    Members of a bucket's largest component are never compared with each other. The remaining members are joined with
    the whole bucket in bounded-size tiles, and a pair is kept only if it passes the positional and parity filters.
    """
    component_counts = entries.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / _TILE_SIDE).alias("tile_rows"),
        F.ceil(F.sum("count") / _TILE_SIDE).alias("tile_columns"),
    )
    mixed_entries = look_up(
        entries, materialize(buckets.filter(F.col("tile_rows") > 0)), ["bucket"]
    )
    candidates = materialize(mixed_entries.join(_compute_parity_masks(sets), "doc_id"))

    def hash_to_tile(tile_count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(tile_count_col))

    def explode_tiles(tile_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))

    left_df = candidates.filter(F.col("component") != F.col("largest")).select(
        "*",
        hash_to_tile("tile_rows").alias("row"),
        explode_tiles("tile_columns").alias("column"),
    )
    right_df = candidates.select(
        "bucket",
        explode_tiles("tile_rows").alias("row"),
        hash_to_tile("tile_columns").alias("column"),
        F.col("doc_id").alias("other_id"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("component", "size", "rest", *_MASK_COLUMNS)
        ),
    )
    is_canonical_pair = (F.col("other_component") == F.col("largest")) | (
        F.col("component") < F.col("other_component")
    )
    sizes = F.col("size"), F.col("other_size")
    hamming_distance = F.expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in _MASK_COLUMNS)
    )
    position_filter = is_similar(F.least("rest", "other_rest"), *sizes, threshold_pct)
    parity_filter = is_similar(
        F.shiftright(sizes[0] + sizes[1] - hamming_distance, 1), *sizes, threshold_pct
    )
    pairs = left_df.join(right_df, ["bucket", "row", "column"]).filter(
        is_canonical_pair & position_filter & parity_filter
    )
    return materialize(
        pairs.select("doc_id", "component", "other_id", "other_component").distinct()
    )


def with_both(pairs: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Join a column of ``table`` onto both sides of each pair, as ``name`` and ``other_name``."""
    values = table.select("doc_id", name)
    joined = look_up(
        pairs,
        values.toDF("other_id", f"other_{name}"),
        ["other_id"],
        task_rows=PAIRS_PER_TASK,
    )
    return look_up(
        joined, values, ["doc_id"], keys_from=pairs, task_rows=PAIRS_PER_TASK
    )


def with_clusters(
    sets: DataFrame, find_components: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to materialized rows with a ``doc_id`` and a set's ``size`` and ``digest``.

    Identical sets are deduplicated first. ``find_components`` receives one row per distinct set and returns their
    connected components.

    Rows with an empty set or a null id match nothing and are kept. Duplicate rows get the same result. If an id has
    several sets, the one with the smallest digest represents it, and the others match only identical sets.
    """
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    one_per_id = first_per_key(sets.filter(is_eligible), ["doc_id"], ["digest"])
    distinct_sets = materialize(first_per_key(one_per_id, ["digest"], ["doc_id"]))
    components = with_component(
        distinct_sets.select("doc_id", "digest"), find_components(distinct_sets)
    ).select("digest", "component")
    component_id = F.coalesce(F.when(is_eligible, F.col("component")), "doc_id")
    labelled = look_up(sets, components, ["digest"], "left").select(
        *sets.columns, component_id.alias("component_id")
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
