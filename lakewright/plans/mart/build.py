"""Build the mart's tables and view. Every step is idempotent, so the setup is safe to rerun."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import WIDE_MONEY, tier, to_amount, total
from lakewright.operators.joins import look_up
from lakewright.operators.layout import fits_broadcast, spread, estimate_task_count
from lakewright.sources.catalog import Namespace
from lakewright.sources.tables import load_table

logger = logging.getLogger(__name__)

SALES_SCHEMA = """
    order_id bigint, customer_name string, product string, category string, quantity double, unit_price decimal(15,2),
    total_amount decimal(15,2), region string, sale_date date, rep_name string"""

# Spend threshold that a customer must exceed to reach each tier.
SPEND_TIERS = ((3000, "Gold"), (1500, "Silver"))
LOWEST_TIER = "Bronze"

# Use integer division in cents and tenths of a percent, since rounding a decimal quotient would round twice.
REGION_REVENUE_VIEW_SQL = """
    WITH regions AS (
        SELECT region, count(*) AS order_count, CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(amount) AS priced
        FROM {orders} WHERE status = 'F' GROUP BY region
    ), shares AS (
        SELECT *, nullif((SELECT sum(revenue) FROM regions), 0) AS overall FROM regions
    )
    SELECT region, order_count, revenue AS total_revenue,
           CAST((200 * revenue + IF(revenue < 0, -priced, priced)) DIV nullif(2 * priced, 0) * 0.01
                AS DECIMAL(15, 2)) AS avg_order_value,
           CAST((2000 * revenue + IF(revenue < 0, -1, 1) * abs(overall)) DIV (2 * overall) * 0.1
                AS DECIMAL(25, 1)) AS revenue_pct
    FROM shares
"""


def _load_with_join_key(
    spark: SparkSession, source: str, table: str, key: str, *columns: str
) -> DataFrame:
    """Load the given columns of a table, along with its first column aliased to the join key ``key``."""
    df = load_table(spark, source, table)
    return df.select(F.col(df.columns[0]).alias(key), *columns)


def _with_customer(
    spark: SparkSession, source: str, df: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Left join each order to its customer's name and ``region``. Unmatched orders get nulls."""
    customers = _load_with_join_key(
        spark, source, "customer", "o_custkey", "c_name", "c_nationkey"
    )
    return (
        look_up(df, customers, ["o_custkey"], "left", tasks=num_tasks)
        .join(
            _load_with_join_key(spark, source, "nation", "c_nationkey", "n_regionkey"),
            "c_nationkey",
            "left",
        )
        .join(
            _load_with_join_key(spark, source, "region", "n_regionkey", "r_name"),
            "n_regionkey",
            "left",
        )
        .withColumnRenamed("r_name", "region")
    )


def _denormalize_sales(spark: SparkSession, source: str, lines: DataFrame) -> DataFrame:
    """Join line items to their order, customer and part, dropping those with no matching order.

    The task count of shuffle joins scales with the input, so the data sorted and aggregated per task stays constant.
    """
    orders = _load_with_join_key(
        spark, source, "orders", "l_orderkey", "o_custkey", "o_orderdate"
    )
    parts = _load_with_join_key(
        spark, source, "part", "l_partkey", "p_name", "p_type", "p_retailprice"
    )
    num_tasks = (
        None
        if fits_broadcast(orders) and fits_broadcast(parts)
        else estimate_task_count(lines)
    )

    def join_orders(df: DataFrame) -> DataFrame:
        if fits_broadcast(orders):
            return _with_customer(
                spark, source, df.join(orders, "l_orderkey"), num_tasks
            )
        # Join customers to orders first: there are fewer orders than line items, so the shuffle is cheaper.
        return look_up(
            df,
            _with_customer(spark, source, orders, num_tasks),
            ["l_orderkey"],
            keys_from=lines,
            tasks=num_tasks,
        )

    def join_parts(df: DataFrame) -> DataFrame:
        return look_up(
            df, parts, ["l_partkey"], "left", keys_from=lines, tasks=num_tasks
        )

    # Shuffle by order key last, so that counting distinct orders needs no extra shuffle.
    return (
        join_parts(join_orders(lines))
        if fits_broadcast(parts)
        else join_orders(join_parts(lines))
    )


def seed_sales(mart: Namespace, source: str) -> DataFrame:
    """Create the denormalized ``sales`` table if it is missing, populate it only if it is empty, and return it."""
    mart.create("sales", SALES_SCHEMA)
    if mart.read("sales").isEmpty():
        lines = load_table(mart.spark, source, "lineitem")
        suppliers = _load_with_join_key(
            mart.spark, source, "supplier", "l_suppkey", "s_name"
        )
        sales = look_up(
            _denormalize_sales(mart.spark, source, spread(lines)),
            suppliers,
            ["l_suppkey"],
            "left",
            lines,
        )
        # Write atomically, since a rerun would mistake a partially written table for a fully seeded one.
        mart.replace(
            "sales",
            sales.select(
                F.col("l_orderkey").alias("order_id"),
                F.col("c_name").alias("customer_name"),
                F.col("p_name").alias("product"),
                F.col("p_type").alias("category"),
                F.col("l_quantity").alias("quantity"),
                to_amount("p_retailprice").alias("unit_price"),
                to_amount("l_extendedprice").alias("total_amount"),
                "region",
                F.col("o_orderdate").cast("date").alias("sale_date"),
                F.col("s_name").alias("rep_name"),
            ),
        )
    stored_df = mart.read("sales")
    logger.info(
        "%s holds %d rows of %s",
        mart.qualified("sales"),
        stored_df.count(),
        ", ".join(stored_df.columns),
    )
    return stored_df


def sales_mart_build(
    spark: SparkSession, source: str, *, mart: Namespace | None = None
) -> DataFrame:
    """Seed the mart's sales table with one row per line item, including its customer, product, region and sales rep."""
    return seed_sales(mart or Namespace.scratch(spark, "mart"), source)


def region_revenue_view(
    spark: SparkSession, source: str, *, mart: Namespace | None = None
) -> DataFrame:
    """Create and read a view of completed order count, revenue, average order value and revenue share per region.

    The ``region_revenue`` view is defined over the mart's ``orders`` table, so it reflects later appends to that table.
    """
    mart = mart or Namespace.scratch(spark, "mart")
    mart.create_from(
        "orders",
        _with_customer(spark, source, load_table(spark, source, "orders")).select(
            F.col("o_orderkey").alias("order_id"),
            "region",
            F.col("o_orderstatus").alias("status"),
            to_amount("o_totalprice").alias("amount"),
        ),
    )
    mart.create_view(
        "region_revenue",
        REGION_REVENUE_VIEW_SQL.format(orders=mart.qualified("orders")),
    )
    return mart.read("region_revenue")


def revenue_summary_table(
    spark: SparkSession, source: str, *, mart: Namespace | None = None
) -> DataFrame:
    """Write sale count, order count and revenue per region and product category, unless the table already exists."""
    mart = mart or Namespace.scratch(spark, "mart")
    summary = (
        _denormalize_sales(spark, source, load_table(spark, source, "lineitem"))
        .groupBy("region", F.col("p_type").alias("category"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("l_orderkey").alias("order_count"),
            total(to_amount("l_extendedprice"), as_type=WIDE_MONEY).alias("revenue"),
        )
    )
    mart.create_from("revenue_summary", summary)
    return mart.read("revenue_summary")


def customer_tier_revenue(
    spark: SparkSession,
    source: str,
    *,
    mart: Namespace | None = None,
    tiers: Sequence[tuple[int, str]] = SPEND_TIERS
) -> DataFrame:
    """Write each customer's spend and tier to ``customer_tiers``, then return orders and revenue per tier."""
    mart = mart or Namespace.scratch(spark, "mart")
    customers = (
        load_table(spark, source, "channel_sales")
        .filter(F.col("customer_sk").isNotNull())
        .groupBy("customer_sk")
        .agg(
            F.count_distinct("channel", "order_number").alias("order_count"),
            total("net_paid").alias("spend"),
        )
    )
    mart.replace(
        "customer_tiers",
        customers.withColumn("tier", tier(F.col("spend"), tiers, LOWEST_TIER)),
    )
    return (
        mart.read("customer_tiers")
        .groupBy("tier")
        .agg(
            F.count("*").alias("customers"),
            F.sum("order_count").alias("order_count"),
            total("spend").alias("total_revenue"),
        )
    )
