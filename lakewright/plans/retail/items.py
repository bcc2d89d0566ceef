"""Item and product group queries: peer comparisons, rankings and rollups."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce
from itertools import permutations
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import (
    WIDE_MONEY,
    compare_to_scaled_mean,
    ratio,
    rounded_ratio,
    total,
    total_or_zero,
)
from lakewright.operators.aggregates import rollup, totals_by, with_group_total
from lakewright.operators.joins import look_up
from lakewright.operators.ordering import top_n_per_group
from lakewright.plans.retail.star import (
    CHANNELS,
    REMOTE_CHANNELS,
    STORE_CHANNELS,
    StarSchema,
    in_channel,
    in_month,
    in_period,
    in_year,
)
from lakewright.sources.workspace import materialize

# Default item filters for matching_makers, as (category, colours, selling units).
TARGET_STYLES = (
    ("Women", ("pale", "teal"), ("Case", "Each")),
    ("Men", ("amber", "pale"), ("Each", "Roll")),
)


def premium_item_states(
    spark: SparkSession,
    source: str,
    *,
    factor: Decimal = Decimal("1.2"),
    min_lines: int = 10,
) -> DataFrame:
    """Count store sales lines of premium items per home state and month, keeping groups with at least ``min_lines``.

    An item is premium if its price exceeds ``factor`` times its category's average price.
    """
    star = StarSchema(spark, source)
    item_prices = star.items.filter(F.col("category").isNotNull()).select(
        "item_sk", "category", "current_price"
    )
    premium_items = with_group_total(item_prices, ["category"], "current_price").filter(
        F.col("current_price") > rounded_ratio("group_total", "group_count", 2) * factor
    )
    sales = look_up(
        star.sold(channels=STORE_CHANNELS),
        materialize(premium_items.select("item_sk")),
        ["item_sk"],
    )
    monthly_counts = totals_by(
        sales,
        star.shoppers,
        "customer_sk",
        ["home_state", "d_year", "d_moy"],
        line_count=F.count("*"),
    )
    return monthly_counts.filter(F.col("line_count") >= min_lines)


def matching_makers(
    spark: SparkSession,
    source: str,
    *,
    styles: Sequence[tuple[str, Sequence[str], Sequence[str]]] = TARGET_STYLES,
) -> DataFrame:
    """Return all products of manufacturers with at least one item matching a category, colour and unit filter."""
    items = StarSchema(spark, source).items
    style_filters = (
        (F.col("category") == category)
        & F.col("color").isin(*colors)
        & F.trim("units").isin(*units)
        for category, colors, units in styles
    )
    manufacturers = (
        items.filter(reduce(or_, style_filters)).select("manufact_id").distinct()
    )
    return (
        items.select("manufact_id", "product_name")
        .distinct()
        .join(manufacturers, "manufact_id")
    )


def excess_discount(
    spark: SparkSession,
    source: str,
    *,
    period: tuple[date, date] = (date(2000, 1, 27), date(2000, 4, 26)),
    factor: Decimal = Decimal("1.3"),
) -> DataFrame:
    """Sum discounts above ``factor`` times the item's average in a period, per remote channel and manufacturer.

    Lines are pre-aggregated by discount amount, so each window partition has one row per distinct amount rather than
    one per sales line.
    """
    star = StarSchema(spark, source)
    item_window = Window.partitionBy("channel", "item_sk")
    is_excessive = (
        compare_to_scaled_mean(
            "ext_discount_amt",
            factor,
            F.sum("amount").over(item_window),
            F.sum("lines").over(item_window),
        )
        > 0
    )
    excess_discounts = (
        star.sold(in_period(*period), REMOTE_CHANNELS)
        .filter(F.col("ext_discount_amt").isNotNull())
        .groupBy("channel", "item_sk", "ext_discount_amt")
        .agg(F.count("*").alias("lines"), total("ext_discount_amt").alias("amount"))
        .withColumn("excessive", is_excessive)
        .filter("excessive")
    )
    aggs = {"line_count": F.sum("lines"), "excess_discount": total("amount")}
    return totals_by(
        excess_discounts, star.items, "item_sk", ["channel", "manufact_id"], **aggs
    )


def slow_items(
    spark: SparkSession,
    source: str,
    *,
    year: int = 1998,
    share: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Return items whose revenue (summed unit prices) at a store is at most ``share`` of its average per item sold."""
    star = StarSchema(spark, source)
    item_revenue = (
        star.sold(in_year(year), STORE_CHANNELS)
        .filter(F.col("outlet_sk").isNotNull() & F.col("item_sk").isNotNull())
        .groupBy("outlet_sk", "item_sk")
        .agg(total("sales_price").alias("revenue"))
    )
    store_avg = ratio("group_total", "group_count")
    return (
        with_group_total(item_revenue, ["outlet_sk"], "revenue")
        .filter(
            compare_to_scaled_mean("revenue", share, "group_total", "group_count") <= 0
        )
        .join(star.items, "item_sk")
        .select(
            "outlet_sk",
            "item_sk",
            "product_name",
            "brand",
            "revenue",
            store_avg.alias("store_avg"),
        )
    )


def channel_balance(
    spark: SparkSession, source: str, *, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute each channel's revenue and share of returned units for items with positive revenue in every channel.

    ``balanced`` is true if all of an item's channel revenues are within ``tolerance`` of each other.
    """
    star = StarSchema(spark, source)
    sales = star.sales(CHANNELS).select("item_sk", "channel", "ext_sales_price")
    returns = star.returns(CHANNELS).select("item_sk", "channel", "return_quantity")
    revenue_aggs = {
        f"{channel}_revenue": total_or_zero("ext_sales_price", in_channel(channel))
        for channel in CHANNELS
    }
    return_aggs = {
        f"{channel}_return": total_or_zero(
            "return_quantity", in_channel(channel), "bigint"
        )
        for channel in CHANNELS
    }
    transactions = sales.unionByName(returns, allowMissingColumns=True)
    tolerance_checks = (
        left.between(right * (1 - tolerance), right * (1 + tolerance))
        for left, right in permutations(map(F.col, revenue_aggs), 2)
    )
    return_shares = (
        (100 * ratio(name, sum(map(F.col, return_aggs)))).alias(f"{name}_pct")
        for name in return_aggs
    )
    return (
        totals_by(
            transactions,
            star.items,
            "item_sk",
            ["item_id"],
            **revenue_aggs,
            **return_aggs,
        )
        .filter(F.least(*revenue_aggs) > 0)
        .select(
            "item_id",
            *revenue_aggs,
            reduce(and_, tolerance_checks).alias("balanced"),
            *return_shares,
        )
    )


def cross_channel_items(
    spark: SparkSession, source: str, *, year: int = 2001, month: int = 11
) -> DataFrame:
    """Roll up one month's sales of the product groups that sold in every channel in the three years up to ``year``.

    A group is included for a channel if its sales there that month exceed the average line value over those years.
    """
    star = StarSchema(spark, source)
    group_cols = ["brand", "item_class", "category"]
    line_value = F.col("quantity") * F.col("list_price")
    sales = star.sold(in_year(year - 2, year))
    grand_totals = sales.agg(
        F.struct(F.sum(line_value).alias("value"), F.count(line_value).alias("lines"))
    ).scalar()
    group_sales = (
        totals_by(
            sales,
            star.items.dropna(subset=group_cols),
            "item_sk",
            ["channel", *group_cols],
            sales_amt=total(line_value, in_month(year, month), WIDE_MONEY),
            line_count=F.count_if(in_month(year, month)),
        )
        .withColumn(
            "channels",
            F.count_if(in_channel(*CHANNELS)).over(Window.partitionBy(*group_cols)),
        )
        .filter(F.col("channels") == len(CHANNELS))
        .filter(F.col("sales_amt") * grand_totals["lines"] > grand_totals["value"])
    )
    aggs = total("sales_amt", as_type=WIDE_MONEY).alias("sales_amt"), F.sum(
        "line_count"
    ).alias("line_count")
    return rollup(group_sales, ["channel", *group_cols], *aggs)


def _rank_within_parent(parent_col: str, order: Column) -> Column:
    """Rank the rows of a two-level rollup, partitioned by depth and, at the detail level, by ``parent_col``."""
    window = Window.partitionBy("depth", F.when(F.col("depth") == 2, F.col(parent_col)))
    return F.rank().over(window.orderBy(order)).cast("bigint")


def margin_hierarchy_rank(
    spark: SparkSession, source: str, *, channel: str = "store", year: int = 2001
) -> DataFrame:
    """Roll up gross margin by category and class, ranking rows within their parent in ascending order of margin."""
    star = StarSchema(spark, source)
    rollup_cols = ["category", "item_class"]
    aggs = {"profit": total("net_profit"), "revenue": total("ext_sales_price")}
    class_totals = totals_by(
        star.sold(in_year(year), (channel,)), star.items, "item_sk", rollup_cols, **aggs
    )
    margins = rollup(
        class_totals,
        rollup_cols,
        rounded_ratio(F.sum("profit"), F.sum("revenue"), 6, 24).alias("gross_margin"),
    )
    return margins.withColumn(
        "margin_rank", _rank_within_parent("category", F.asc_nulls_last("gross_margin"))
    )


def state_profit_rank(
    spark: SparkSession, source: str, *, year: int = 2000
) -> DataFrame:
    """Roll up store profit by state and city, ranking rows within their parent in descending order of profit."""
    star = StarSchema(spark, source)
    rollup_cols = ["outlet_state", "outlet_city"]
    city_totals = totals_by(
        star.sold(in_year(year), STORE_CHANNELS),
        star.outlets,
        "outlet_sk",
        rollup_cols,
        profit=total("net_profit"),
    )
    profits = rollup(city_totals, rollup_cols, total("profit").alias("profit"))
    return profits.withColumn(
        "profit_rank", _rank_within_parent("outlet_state", F.desc_nulls_last("profit"))
    )


def top_rollup_cells(
    spark: SparkSession, source: str, *, year: int = 2000, best: int = 100
) -> DataFrame:
    """Roll up store sales by product, date and store, and return the top ``best`` rows per category, including ties."""
    star = StarSchema(spark, source)
    product_cols = ["category", "item_class", "brand", "product_name"]
    date_store_cols = ["d_year", "d_qoy", "d_moy", "outlet_sk"]
    item_sales = (
        star.sold(in_year(year), STORE_CHANNELS)
        .filter(F.col("outlet_sk").isNotNull())
        .groupBy("item_sk", *date_store_cols)
        .agg(
            total_or_zero(
                F.col("sales_price") * F.col("quantity"), as_type=WIDE_MONEY
            ).alias("amount")
        )
        .join(star.items, "item_sk")
    )
    sales_rollup = rollup(
        item_sales,
        product_cols + date_store_cols,
        total("amount", as_type=WIDE_MONEY).alias("sales_amt"),
    )
    ranked = top_n_per_group(
        sales_rollup,
        ["category"],
        [F.desc("sales_amt")],
        best,
        "sales_rank",
        keep_ties=True,
    )
    return ranked.withColumn("sales_rank", F.col("sales_rank").cast("bigint"))


def best_worst_items(spark: SparkSession, source: str, *, ranks: int = 10) -> DataFrame:
    """Rank each store's best and worst items by average line profit and join the two lists on rank.

    Ties produce one row for every combination of best and worst items at that rank.
    """
    star = StarSchema(spark, source)
    item_profits = (
        star.sales(STORE_CHANNELS)
        .filter(F.col("outlet_sk").isNotNull() & F.col("net_profit").isNotNull())
        .groupBy("outlet_sk", "item_sk")
        .agg(rounded_ratio(F.sum("net_profit"), F.count("*"), 2).alias("profit"))
        .join(
            star.items.select("item_sk", F.col("product_name").alias("name")), "item_sk"
        )
    )

    def get_top_items(prefix: str, order: Column) -> DataFrame:
        ranked = top_n_per_group(
            item_profits, ["outlet_sk"], [order], ranks, "item_rank", keep_ties=True
        )
        return ranked.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("item_sk", "name", "profit")}
        )

    pairs = get_top_items("best", F.desc("profit")).join(
        get_top_items("worst", F.asc("profit")), ["outlet_sk", "item_rank"]
    )
    return pairs.select(
        "outlet_sk",
        "best_item_sk",
        "worst_item_sk",
        F.col("item_rank").cast("bigint"),
        "best_name",
        "worst_name",
        "best_profit",
        "worst_profit",
    )
