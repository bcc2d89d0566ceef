"""Aggregations shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.joins import join_group_aggregates
from lakewright.operators.layout import fits_broadcast, with_size_statistics
from lakewright.operators.ordering import with_cumulative_count
from lakewright.sources.workspace import materialize


def rollup(df: DataFrame, levels: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by every prefix of ``levels``.

    ``depth`` is the number of levels a row is grouped by, 0 for the grand total. It distinguishes a rolled-up level
    from one whose value is null. Empty input returns no rows.
    """
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    rollup_df = df.rollup(*levels).agg(depth.alias("depth"), *measures)
    return rollup_df.select(
        "depth", *(name for name in rollup_df.columns if name != "depth")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    max_window_rows: int = 50_000,
) -> DataFrame:
    """Compute exact percentiles per group, as columns named ``p50`` and so on.

    Percentile p is the value at zero-based index floor(n * p / 100) of the group's n sorted values. There is no
    interpolation and nulls are ignored. Group sizes are computed first: groups of up to ``max_window_rows`` rows are
    ranked with a window function, while larger ones are reduced to value counts and ranked with a distributed sort.
    """
    values_df = df.select(*group_cols, value_col).filter(F.col(value_col).isNotNull())
    large_keys_df = materialize(
        values_df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > max_window_rows)
        .select(*group_cols)
    )

    def rank_with_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        count_before = F.row_number().over(window.orderBy(value_col)).cast("bigint") - 1
        return input_df.withColumns(
            {"count_before": count_before, "count_in_group": F.count("*").over(window)}
        )

    def percentile_expr(percentile: int) -> Column:
        is_within_percentile = (
            F.col("count_before") * 100 <= F.col("count_in_group") * percentile
        )
        return F.max(F.when(is_within_percentile, F.col(value_col))).alias(
            f"p{percentile}"
        )

    if large_keys_df.isEmpty():
        ranked_dfs = [rank_with_window(values_df)]
    else:
        value_counts_df = (
            join_group_aggregates(values_df, large_keys_df, group_cols)
            .groupBy(*group_cols, value_col)
            .count()
        )
        small_groups_df = join_group_aggregates(
            values_df, large_keys_df, group_cols, "left_anti"
        )
        ranked_dfs = [
            rank_with_window(small_groups_df),
            with_cumulative_count(value_counts_df, [value_col], "count", group_cols),
        ]
    return reduce(
        DataFrame.unionByName,
        (
            ranked_df.groupBy(*group_cols).agg(*map(percentile_expr, percentiles))
            for ranked_df in ranked_dfs
        ),
    )


def geometric_mean(value: Column) -> Column:
    """Return the geometric mean of the positive values, or null if there are none."""
    return F.exp(F.avg(F.when(value > 0, F.log(value))))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], last: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the first (or ``last``) row in ascending ``order_cols`` order with nulls first.

    Rows are partially aggregated before the shuffle, so this is robust to key skew.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    selected_row = (F.max_by if last else F.min_by)(
        F.struct(*non_key_cols), F.struct(*order_cols)
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )


def totals_by(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    group_cols: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Compute sums and counts of facts, grouped by columns of the fact table and an inner-joined dimension table.

    A dimension small enough to broadcast is joined directly. Otherwise the facts are pre-aggregated by join key, so a
    skewed key contributes only a few rows to the shuffle join.
    """
    fact_group_cols = [
        name for name in group_cols if name in facts.columns and name != key
    ]
    attributes_df = dimension.select(
        key, *(name for name in group_cols if name not in facts.columns)
    )
    measures = [expr.alias(name) for name, expr in aggregations.items()]
    if fits_broadcast(attributes_df):
        return facts.join(attributes_df, key).groupBy(*group_cols).agg(*measures)
    partial_df = facts.groupBy(key, *fact_group_cols).agg(*measures)
    final_measures = (
        F.sum(name).cast(partial_df.schema[name].dataType).alias(name)
        for name in aggregations
    )
    return partial_df.join(attributes_df, key).groupBy(*group_cols).agg(*final_measures)


def with_group_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_total`` and ``group_count``, the sum and count of non-null values in each row's group.

    This aggregates and joins back because a window function would send a large group to a single task. Returning both
    sum and count lets callers compare against the mean exactly, by multiplying instead of dividing.
    """
    measures = F.sum(value_col).alias("group_total"), F.count(value_col).alias(
        "group_count"
    )
    if group_cols:
        df = with_size_statistics(df)
        return join_group_aggregates(
            df, with_size_statistics(df.groupBy(*group_cols).agg(*measures)), group_cols
        )
    return df.withColumn("_whole", df.agg(F.struct(*measures)).scalar()).select(
        *df.columns, "_whole.*"
    )


def mean_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Compute the element-wise mean of each key's equal-length vectors, as doubles. Only partial sums are shuffled."""
    return (
        df.select(key, F.posexplode(vector_col).alias("_position", "_value"))
        .groupBy(key, "_position")
        .agg(F.avg("_value").alias("_mean"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("_position", "_mean")))["_mean"].alias(
                vector_col
            )
        )
    )
