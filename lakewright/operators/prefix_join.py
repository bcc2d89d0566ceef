"""Prefix matching implemented as an equi-join.

A ``startswith`` join condition compares every string with every prefix. Instead, each string is truncated to each
distinct prefix length and the results are equi-joined to the prefixes. The number of lookups per string is bounded by
its length, regardless of how many prefixes there are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import look_up


def prefix_join(
    df: DataFrame,
    value_col: str,
    prefix_df: DataFrame,
    prefix_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every row of ``prefix_df`` whose ``prefix_col`` is a prefix of its ``value_col``.

    Every input row is also emitted once with null right-side columns, so a per-row aggregation sees all matches and
    still includes unmatched rows. ``on`` lists additional equi-join keys. Matching is literal, by code point, and nulls
    never match. ``prefix_df`` is read more than once and should be materialized. Skewed prefixes are spread across
    several tasks.
    """
    prefix_lengths = prefix_df.agg(F.collect_set(F.length(prefix_col))).scalar()
    candidates_df = (
        df.withColumn(
            "_lengths", F.array_append(prefix_lengths, F.lit(None).cast("int"))
        )
        .select(*df.columns, F.explode("_lengths").alias("_length"))
        .filter(F.col("_length").isNull() | (F.col("_length") <= F.length(value_col)))
        .withColumn(prefix_col, F.left(value_col, "_length"))
    )
    joined_df = look_up(
        candidates_df,
        prefix_df.withColumn("_found", F.lit(True)),
        [*on, prefix_col],
        "left",
    )
    lookup_cols = (column for column in prefix_df.columns if column not in on)
    return joined_df.filter(F.col("_length").isNull() | F.col("_found")).select(
        *df.columns, *lookup_cols
    )
