"""Snapshot time travel and schema evolution."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import WIDE_MONEY, finite_or_null, to_amount, total
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace


def snapshot_time_travel(
    spark: SparkSession, source: str, *, cut_years: Sequence[int] = (1998, 2000)
) -> DataFrame:
    """Append orders in one commit per period, then join the commit history to each snapshot's row count and revenue.

    Each year in ``cut_years`` starts a new period. Orders with a null date are loaded with the last period.
    """
    orders = load_table(spark, source, "orders")
    order_date = F.col("o_orderdate")
    boundaries = [F.lit(f"{year}-01-01").cast("timestamp_ntz") for year in cut_years]
    period_filters = [
        order_date < boundaries[0],
        *(
            (order_date >= start) & (order_date < end)
            for start, end in pairwise(boundaries)
        ),
        (order_date >= boundaries[-1]) | order_date.isNull(),
    ]
    table = CommittedTable(spark, new_workspace(spark, "orders_by_period"))
    commits = [
        table.append(orders.filter(period_filter)) for period_filter in period_filters
    ]
    snapshot_totals = (
        table.read(as_of=commit.number).agg(
            F.lit(commit.number).alias("commit_no"),
            F.count("*").alias("rows_as_of"),
            total(to_amount("o_totalprice"), as_type=WIDE_MONEY).alias("revenue_as_of"),
        )
        for commit in commits
    )
    return table.history().join(
        reduce(DataFrame.unionByName, snapshot_totals), "commit_no"
    )


def add_column_evolution(spark: SparkSession, source: str) -> DataFrame:
    """Load finished line items, add a discount column, load the rest with the new schema, and aggregate all rows.

    Files written before the schema change are not rewritten; their rows read as null in the new column.
    """
    line_items = load_table(spark, source, "lineitem")
    is_finished = F.col("l_linestatus").eqNullSafe("F")
    discount_pct = finite_or_null(100 * F.col("l_discount"))
    namespace = Namespace.scratch(spark, "evolving")
    namespace.create(
        "lines", "l_orderkey bigint, l_returnflag string, l_linestatus string"
    )
    namespace.append("lines", line_items.filter(is_finished))
    namespace.add_column("lines", "discount_pct", "double")
    namespace.append(
        "lines",
        line_items.filter(~is_finished).withColumn("discount_pct", discount_pct),
    )
    return (
        namespace.read("lines")
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("discount_pct").isNull()).alias("null_discounts"),
            F.avg("discount_pct").alias("avg_discount_pct"),
        )
    )
