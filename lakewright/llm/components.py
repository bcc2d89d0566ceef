"""Connected components of a document graph, using only DataFrame operations.

Small-star and large-star steps alternate until every component is a star centred on its smallest id (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce and beyond", 2014). The number of edges never
grows, the number of steps is logarithmic in practice, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import look_up
from lakewright.sources.workspace import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        look_up(edges, _min_neighbours(edges), ["high"])
        .select(high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = look_up(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _find_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple smaller neighbours, and whether any has both a smaller and a larger one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    neighbour_counts = F.count_if("is_high").alias("smaller"), F.count_if(
        ~F.col("is_high")
    ).alias("larger")
    degrees = endpoints.groupBy("node").agg(*neighbour_counts)
    return degrees.agg(
        F.bool_or(F.col("smaller") > 1), F.bool_or(F.least("smaller", "larger") > 0)
    ).first()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each node's ``doc_id`` and ``component``, the smallest id reachable from it. Root nodes are omitted."""
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    while True:
        has_multiple_parents, has_chains = _find_star_violations(edges)
        if not has_multiple_parents and not has_chains:
            return edges.toDF("doc_id", "component")
        if has_multiple_parents:
            edges = materialize(_small_star(edges))
        edges = materialize(_large_star(edges))


def merge_components(
    components: DataFrame, new_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Merge existing components using new edges between component ids. Only the new edges are iterated over."""
    merged_df = connected_components(new_edges, src_col, dst_col)
    remapped_df = look_up(
        components, merged_df.toDF("component", "merged"), ["component"], "left"
    )
    return remapped_df.select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    ).unionByName(merged_df)


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``doc_id``. An id with no edges is its own component."""
    return df.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
