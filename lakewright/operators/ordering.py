"""Scalable row numbers, ranks and running totals.

An unpartitioned window, or one with a few large partitions, sorts each partition in a single task. These operators
range-partition the rows across the cluster instead, and derive each range's starting offset from per-range totals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.joins import join_group_aggregates
from lakewright.operators.layout import with_size_statistics
from lakewright.sources.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in the upper bits and the row index within it in the lower 33.
_ROW_BITS = 33


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID (``_range``) and the index within it (``_row``).

    The result is materialized because range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    return materialized_df.withColumns(
        {
            "_range": F.shiftright("_row", _ROW_BITS).cast("int"),
            "_row": F.col("_row").bitwiseAND(2**_ROW_BITS - 1),
        }
    )


def _with_range_totals(df: DataFrame, weight: Column, by: Sequence[str]) -> DataFrame:
    """Add each group's total weight in preceding ranges (``_earlier``) and in all ranges (``_all``).

    Also adds ``_first_row``, the index of the group's first row in the current range.
    """
    subtotals_df = df.groupBy(*by, "_range").agg(
        F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row")
    )
    if by:
        window = Window.partitionBy(*by)
        offset = F.sum("_weight").over(window.orderBy("_range")) - F.col("_weight")
        totals_df = subtotals_df.withColumns(
            {"_earlier": offset, "_all": F.sum("_weight").over(window)}
        )
        return join_group_aggregates(
            df, with_size_statistics(totals_df), [*by, "_range"]
        )
    weights = dict(subtotals_df.select("_range", "_weight").collect())
    offsets = list(
        accumulate(
            (weights.get(index, 0) for index in range(max(weights, default=0) + 1)),
            initial=0,
        )
    )
    # One JSON literal, which Spark constant-folds into an array, is much cheaper to build than a literal per range.
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return df.withColumns(
        {
            "_earlier": offset,
            "_all": F.lit(offsets[-1]).cast("bigint"),
            "_first_row": F.lit(0),
        }
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 0-based row number within each ``by`` group. ``order_by`` should define a total order, with no ties."""
    ranged_df = _with_range_totals(
        _range_partition_and_sort(df, [*by, *order_by]), F.lit(1), by
    )
    return ranged_df.select(
        *df.columns,
        (F.col("_earlier") + F.col("_row") - F.col("_first_row")).alias(name)
    )


def with_cumulative_count(
    df: DataFrame, order_by: SortOrder, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the running total and the group total of ``count_col`` within each ``by`` group.

    ``count_before`` sums the preceding rows, excluding the current one. ``count_in_group`` sums the whole group.
    """
    ranged_df = _with_range_totals(
        _range_partition_and_sort(df, [*by, *order_by]), F.col(count_col), by
    )
    running_total = F.sum(count_col).over(
        Window.partitionBy(*by, "_range").orderBy("_row")
    )
    count_before = F.col("_earlier") + running_total - F.col(count_col)
    return ranged_df.select(
        *df.columns,
        count_before.alias("count_before"),
        F.col("_all").alias("count_in_group")
    )


def with_rank(
    df: DataFrame, value_col: str, descending: bool = False, name: str = "rank"
) -> DataFrame:
    """Add a 1-based global rank by ``value_col``, nulls last. Ties share a rank and leave a gap, as in SQL ``RANK``.

    Only distinct values are sorted, so a heavily skewed value costs no more than any other.
    """
    sort_order = (
        F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    )
    counts_df = with_cumulative_count(
        df.groupBy(value_col).agg(F.count("*").alias("_ties")), [sort_order], "_ties"
    )
    return join_group_aggregates(
        df,
        counts_df.select(value_col, (F.col("count_before") + 1).alias(name)),
        [value_col],
    )


def top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, name: str = "position"
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based row number. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    limit: int,
    name: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based row number, or with their rank if ``keep_ties`` is set.

    Spark applies the limit within each task before the shuffle, so a large group is never sent whole to one task.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*by).orderBy(*order_by)
    )
    return df.withColumn(name, rank).filter(F.col(name) <= limit)
