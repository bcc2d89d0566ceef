"""Sales rankings, trends and breakdowns. Prices are converted to exact cents before aggregation."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import currency_text
from lakewright.functions.numbers import WIDE_MONEY, rounded_ratio, to_amount, total
from lakewright.operators.aggregates import with_group_total
from lakewright.operators.joins import look_up
from lakewright.operators.ordering import top_n_rows, with_rank
from lakewright.plans.mart.build import sales_mart_build
from lakewright.sources.catalog import Namespace
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import checkpoint

# Default report dimensions, mapped to their SQL filters.
DEFAULT_BREAKDOWNS = {
    "rep_name": "region = 'ASIA'",
    "product": "region = 'ASIA' AND category = 'ECONOMY'",
    "month": "category = 'ECONOMY'",
}

# Report name -> (grouping key, ranking measure).
TOP_N_REPORTS = {
    "customers_by_spend": ("customer_sk", "revenue"),
    "products_by_units": ("item_sk", "units"),
    "products_by_revenue": ("item_sk", "revenue"),
}

# Lookup table -> (foreign key, primary key). A line item must have a match in every table.
_LOOKUP_JOIN_KEYS = {
    "orders": ("l_orderkey", "o_orderkey"),
    "customer": ("o_custkey", "c_custkey"),
    "part": ("l_partkey", "p_partkey"),
}


def _revenue(price_col: str) -> Column:
    return total(to_amount(price_col), as_type=WIDE_MONEY)


def rep_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank sales reps with at least one sale by revenue. Ties share a rank, and null totals sort last."""
    representatives = load_table(spark, source, "supplier").select(
        "s_suppkey", F.col("s_name").alias("rep_name")
    )
    totals = (
        load_table(spark, source, "lineitem")
        .groupBy(F.col("l_suppkey").alias("s_suppkey"))
        .agg(
            F.count_distinct("l_orderkey").alias("order_count"),
            _revenue("l_extendedprice").alias("total_revenue"),
        )
    )
    leaderboard = checkpoint(representatives.join(totals, "s_suppkey"))
    return with_rank(leaderboard, "total_revenue", descending=True, name="revenue_rank")


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return order count and revenue per calendar month. Orders without a date are grouped under a null month."""
    return (
        load_table(spark, source, "orders")
        .groupBy(
            F.trunc(F.col("o_orderdate").cast("date"), "month").alias("order_month")
        )
        .agg(
            F.count("*").alias("order_count"), _revenue("o_totalprice").alias("revenue")
        )
        .withColumn("order_month", F.date_format("order_month", "yyyy-MM"))
    )


def _filter_sales(sales: DataFrame, where: Column | str | None) -> DataFrame:
    sales_with_month = sales.withColumn("month", F.date_format("sale_date", "yyyy-MM"))
    return sales_with_month if where is None else sales_with_month.filter(where)


def aggregate_sales_by(
    sales: DataFrame, dimension: str, where: Column | str | None = None
) -> DataFrame:
    """Aggregate count, revenue and average value of the sales matching ``where``, by any column or by ``month``."""
    revenue = total("total_amount", as_type=WIDE_MONEY)
    avg_sale = rounded_ratio(revenue, F.count("total_amount"), 2, 15)
    measures = (
        F.count("*").alias("sale_count"),
        revenue.alias("total_revenue"),
        avg_sale.alias("avg_sale_value"),
    )
    return _filter_sales(sales, where).groupBy(dimension).agg(*measures)


def sales_by_dimension(
    spark: SparkSession,
    source: str,
    *,
    mart: Namespace | None = None,
    dimension: str | None = None,
    where: str | None = None,
) -> DataFrame:
    """Return count, revenue and average value of the mart's sales by ``dimension``, with an optional SQL filter.

    Without a ``dimension``, return the default breakdowns, each with its own filter unless ``where`` overrides it.
    """
    sales = sales_mart_build(spark, source, mart=mart)

    def build_breakdown(dimension_col: str, default_filter: str | None) -> DataFrame:
        totals = aggregate_sales_by(sales, dimension_col, where or default_filter)
        labels = F.lit(dimension_col).alias("dimension"), F.col(dimension_col).cast(
            "string"
        ).alias("dimension_value")
        return totals.select(*labels, *totals.columns[1:])

    breakdowns = DEFAULT_BREAKDOWNS if dimension is None else {dimension: None}
    return reduce(
        DataFrame.unionByName,
        (build_breakdown(*breakdown) for breakdown in breakdowns.items()),
    )


def selected_sales(
    spark: SparkSession,
    source: str,
    *,
    mart: Namespace | None = None,
    where: str = DEFAULT_BREAKDOWNS["product"],
) -> DataFrame:
    """Return the customer, product and amount of the mart's sales that match a SQL filter."""
    sales = sales_mart_build(spark, source, mart=mart)
    return _filter_sales(sales, where).select(
        "customer_name", "product", "total_amount"
    )


def category_revenue_share(
    spark: SparkSession, source: str, *, mart: Namespace | None = None
) -> DataFrame:
    """Return the mart's sale count, revenue, average sale value and percentage of total revenue per product category.

    Sales with no matching product have a null category.
    """
    sales = sales_mart_build(spark, source, mart=mart)
    categories = checkpoint(
        aggregate_sales_by(sales, "category").withColumnRenamed(
            "total_revenue", "revenue"
        )
    )
    return with_group_total(categories, [], "revenue").select(
        "category",
        "sale_count",
        "revenue",
        currency_text(F.col("revenue")).alias("revenue_text"),
        "avg_sale_value",
        rounded_ratio(100 * F.col("revenue"), "group_total", 1).alias("revenue_pct"),
    )


def top_orders(
    spark: SparkSession, source: str, *, limit: int = 15, contenders: int = 100
) -> DataFrame:
    """Return the highest-value line items that have a matching order, customer and product.

    First join only the top ``contenders`` candidate rows, which requires scans but no large join. If at least ``limit``
    of them match, the result is exact. Otherwise, fall back to joining all line items.
    """
    lines = load_table(spark, source, "lineitem").withColumn(
        "total_amount", to_amount("l_extendedprice")
    )
    sort_cols = [
        F.desc_nulls_last("total_amount"),
        *map(F.asc_nulls_last, ("l_orderkey", "l_partkey", "l_quantity")),
    ]

    def join_top_candidates(
        df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # Lookup keys are unique, so joins add no rows. Reapplying the limit tells Spark that this side stays small.
        return df.orderBy(*sort_cols).limit(contenders).join(lookup_df, join_keys)

    def get_top_lines(
        join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        matched_df = lines
        for table, (fk, pk) in _LOOKUP_JOIN_KEYS.items():
            matched_df = join_fn(
                matched_df,
                load_table(spark, source, table).withColumnRenamed(pk, fk),
                [fk],
            )
        return top_n_rows(matched_df, sort_cols, limit).select(
            "position",
            F.col("l_orderkey").alias("order_id"),
            F.col("c_name").alias("customer_name"),
            F.col("p_name").alias("product"),
            F.col("l_quantity").alias("quantity"),
            "total_amount",
            F.col("o_orderdate").cast("date").alias("order_date"),
        )

    top_candidates = checkpoint(get_top_lines(join_top_candidates))
    return top_candidates if top_candidates.count() == limit else get_top_lines(look_up)


def top_customers_and_products(
    spark: SparkSession, source: str, *, limit: int = 5
) -> DataFrame:
    """Return the top customers by spend and the top products by units and by revenue. Ties go to the lower key.

    Counting distinct orders up front would shuffle nearly every row, so they are counted only for the top entities.
    """
    sales = load_table(spark, source, "channel_sales")
    entity_keys = ["key", "entity_sk"]

    def rank_entities(name: str, key_col: str, measure: str) -> DataFrame:
        totals = (
            sales.filter(F.col(key_col).isNotNull())
            .groupBy(F.col(key_col).alias("entity_sk"))
            .agg(F.sum("quantity").alias("units"), total("net_paid").alias("revenue"))
        )
        ranked_df = top_n_rows(totals, [F.desc_nulls_last(measure), "entity_sk"], limit)
        return ranked_df.withColumns({"list_name": F.lit(name), "key": F.lit(key_col)})

    top_df = checkpoint(
        reduce(
            DataFrame.unionByName,
            (rank_entities(name, *spec) for name, spec in TOP_N_REPORTS.items()),
        )
    )
    order_counts = (
        sales.unpivot(
            ["channel", "order_number"], ["customer_sk", "item_sk"], *entity_keys
        )
        .join(top_df, entity_keys, "left_semi")
        .groupBy(*entity_keys)
        .agg(F.count_distinct("channel", "order_number").alias("order_count"))
    )
    return top_df.join(order_counts, entity_keys).select(
        "list_name", "position", "entity_sk", "order_count", "units", "revenue"
    )


def segment_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return customers, orders, revenue and average order value per segment, including customers without orders."""
    customer_totals = (
        load_table(spark, source, "orders")
        .select(
            F.col("o_custkey").alias("c_custkey"),
            to_amount("o_totalprice").alias("amount"),
        )
        .groupBy("c_custkey")
        .agg(
            F.count("*").alias("orders"),
            F.count("amount").alias("priced"),
            F.sum("amount").alias("spend"),
        )
    )
    return (
        load_table(spark, source, "customer")
        .join(customer_totals, "c_custkey", "left")
        .groupBy(F.col("c_mktsegment").alias("segment"))
        .agg(
            F.count("*").alias("customers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
            total("spend", as_type=WIDE_MONEY).alias("total_revenue"),
            rounded_ratio(F.sum("spend"), F.sum("priced"), 2, 15).alias(
                "avg_order_value"
            ),
        )
    )
