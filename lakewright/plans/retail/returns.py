"""Queries on product returns by item and customer, and their effect on sales and profit."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.moments import Moments
from lakewright.functions.numbers import (
    MONEY,
    WIDE_MONEY,
    compare_to_scaled_mean,
    mean,
    ratio,
    rounded_ratio,
    total,
    total_or_zero,
)
from lakewright.operators.aggregates import rollup, totals_by, with_group_total
from lakewright.operators.joins import look_up
from lakewright.operators.layout import with_size_statistics
from lakewright.plans.retail.star import (
    REMOTE_CHANNELS,
    STORE_CHANNELS,
    StarSchema,
    in_channel,
    in_month,
    in_period,
    in_year,
)
from lakewright.sources.workspace import checkpoint


def _coalesce_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("tinyint"))


def high_returners(
    spark: SparkSession,
    source: str,
    *,
    channel: str = "store",
    year: int = 2000,
    factor: Decimal = Decimal("1.2"),
) -> DataFrame:
    """Find customers whose total returns at an outlet exceed ``factor`` times its average per returning customer.

    The average includes customer keys missing from the dimension, and treats all null keys as a single customer.
    """
    star = StarSchema(spark, source)
    customer_returns = (
        star.returned(in_year(year), (channel,))
        .filter(F.col("outlet_sk").isNotNull())
        .groupBy("outlet_sk", "customer_sk")
        .agg(total("return_amt").alias("total_return"))
    )
    store_avg = ratio("group_total", "group_count")
    return (
        with_group_total(customer_returns, ["outlet_sk"], "total_return")
        .filter(
            compare_to_scaled_mean("total_return", factor, "group_total", "group_count")
            > 0
        )
        .join(star.shoppers, "customer_sk")
        .select(
            "outlet_sk",
            "customer_sk",
            "full_name",
            "total_return",
            store_avg.alias("store_avg"),
        )
    )


def state_high_returners(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2002,
    factor: Decimal = Decimal("1.2"),
) -> DataFrame:
    """Find customers whose catalog or web returns exceed ``factor`` times the state average per returning customer."""
    star = StarSchema(spark, source)
    customer_returns = (
        star.returned(in_year(year), REMOTE_CHANNELS)
        .groupBy("channel", "customer_sk")
        .agg(total("return_amt").alias("total_return"))
        .join(star.shoppers.filter(F.col("home_state").isNotNull()), "customer_sk")
    )
    state_avg = ratio("group_total", "group_count")
    return (
        with_group_total(customer_returns, ["channel", "home_state"], "total_return")
        .filter(
            compare_to_scaled_mean("total_return", factor, "group_total", "group_count")
            > 0
        )
        .select(
            "channel",
            "customer_sk",
            "full_name",
            "home_state",
            "total_return",
            state_avg.alias("state_avg"),
        )
    )


def return_losses_by_demographic(
    spark: SparkSession, source: str, *, channel: str = "catalog"
) -> DataFrame:
    """Aggregate return count, customer count and net loss by call centre, marital status, education and income band."""
    star = StarSchema(spark, source)
    return (
        star.returns((channel,))
        .groupBy("outlet_sk", "customer_sk")
        .agg(F.count("*").alias("returns"), total("net_loss").alias("loss"))
        .join(star.shoppers, "customer_sk")
        .groupBy(
            "outlet_sk",
            "marital_status",
            "education",
            F.col("household.income_lower").alias("income_lower"),
        )
        .agg(
            F.sum("returns").alias("return_count"),
            F.count("*").alias("customers"),
            total("loss").alias("net_loss"),
        )
    )


def return_reason_averages(
    spark: SparkSession, source: str, *, channel: str = "web", year: int = 2000
) -> DataFrame:
    """Compute the average quantity sold, cash refund and net loss per return reason for lines sold in ``year``."""
    star = StarSchema(spark, source)
    return (
        star.with_return(star.sold(in_year(year), (channel,)))
        .filter(F.col("reason_sk").isNotNull())
        .groupBy("reason_sk")
        .agg(
            F.count("*").alias("line_count"),
            mean("quantity").alias("avg_quantity"),
            mean("refunded_cash").alias("avg_refunded_cash"),
            mean("net_loss").alias("avg_net_loss"),
        )
    )


def returned_color_spend(
    spark: SparkSession,
    source: str,
    *,
    color: str = "pale",
    share: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Find customers whose spend at a store on returned items of ``color`` exceeds ``share`` of the average.

    The average is taken over all (customer, store, colour) totals.
    """
    star = StarSchema(spark, source)
    returned_sales = star.with_return(
        star.sales(STORE_CHANNELS).filter(F.col("outlet_sk").isNotNull())
    )
    spend = totals_by(
        returned_sales,
        star.items,
        "item_sk",
        ["customer_sk", "outlet_sk", "color"],
        paid=total("net_paid"),
    )
    known_customer_spend = checkpoint(
        spend.join(star.shoppers.select("customer_sk"), "customer_sk")
    )
    threshold = ratio(F.col("group_total") * share, "group_count")
    return (
        with_group_total(known_customer_spend, [], "paid")
        .filter(
            (F.col("color") == color)
            & (compare_to_scaled_mean("paid", share, "group_total", "group_count") > 0)
        )
        .select("customer_sk", "outlet_sk", "paid", threshold.alias("threshold"))
    )


def declining_brands(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2002,
    below: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find brands whose units sold, net of returns, are less than ``below`` times the previous year's.

    Lines are deduplicated before aggregation: those with the same brand, year, net units and net amount count once,
    regardless of order or channel.
    """
    star = StarSchema(spark, source)
    brand_cols = ["category", "item_class", "brand", "manufact_id"]
    net_sales = (
        star.with_return(star.sold(in_year(year - 1, year)), "left")
        .select(
            "item_sk",
            "d_year",
            (
                F.col("quantity").cast("bigint") - _coalesce_zero("return_quantity")
            ).alias("units"),
            (F.col("ext_sales_price") - _coalesce_zero("return_amt")).alias("amount"),
        )
        .distinct()
        .join(star.items.select("item_sk", *brand_cols).dropna(), "item_sk")
        .drop("item_sk")
        .distinct()
    )
    prev_units_col = f"units_{year - 1}"
    curr_units_col = f"units_{year}"
    return (
        net_sales.groupBy(*brand_cols)
        .agg(
            total("units", in_year(year - 1), "bigint").alias(prev_units_col),
            total("units", in_year(year), "bigint").alias(curr_units_col),
            (total("amount", in_year(year)) - total("amount", in_year(year - 1)))
            .cast(MONEY)
            .alias("amount_change"),
        )
        .filter(
            (F.col(prev_units_col) > 0)
            & (F.col(curr_units_col) < F.col(prev_units_col) * below)
        )
    )


def repeat_cross_sales(
    spark: SparkSession, source: str, *, year: int = 1999, refund_multiple: int = 2
) -> DataFrame:
    """Compare returned store sales in ``year`` and the next, per item and store, where the line count did not grow.

    An item qualifies only if the list value of its returned catalog lines exceeds ``refund_multiple`` times their
    refunds. Both channels are aggregated in a single pass, giving each item one row per store and one for the catalog.
    """
    star = StarSchema(spark, source)
    years = (year, year + 1)
    is_catalog = in_channel("catalog")
    aggs = {f"lines_{yr}": F.count_if(in_year(yr)) for yr in years}
    for name, column in {
        "cost": "wholesale_cost",
        "list": "list_price",
        "coupon": "coupon_amt",
    }.items():
        aggs |= {f"{name}_{yr}": total(column, in_year(yr)) for yr in years}
    catalog_list_value = total(
        F.col("list_price") * F.col("quantity"), is_catalog, WIDE_MONEY
    )
    sales = (
        star.sales(("store", "catalog"))
        .join(star.days("sold_date_sk", in_year(*years)), "sold_date_sk", "left")
        .filter(
            is_catalog | (F.col("d_year").isNotNull() & F.col("outlet_sk").isNotNull())
        )
    )
    return (
        star.with_return(sales)
        .groupBy("item_sk", F.when(~is_catalog, F.col("outlet_sk")).alias("outlet_sk"))
        .agg(
            (
                catalog_list_value
                > total("refunded_cash", is_catalog) * refund_multiple
            ).alias("qualifies"),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
        .withColumn("qualifies", F.max("qualifies").over(Window.partitionBy("item_sk")))
        .filter(F.col("qualifies") & F.col("outlet_sk").isNotNull())
        .filter(F.col(f"lines_{year + 1}").between(1, F.col(f"lines_{year}")))
        .drop("qualifies")
    )


def _rollup_by_outlet(df: DataFrame) -> DataFrame:
    aggs = [total(name).alias(name) for name in ("sales_amt", "returns_amt", "profit")]
    return rollup(
        df.groupBy("channel", "outlet_sk").agg(*aggs), ["channel", "outlet_sk"], *aggs
    )


def channel_profit_rollup(
    spark: SparkSession,
    source: str,
    *,
    period: tuple[date, date] = (date(2000, 8, 23), date(2000, 9, 22)),
    price_above: int = 50,
) -> DataFrame:
    """Roll up sales, returns and profit by channel and outlet for items priced above ``price_above``.

    ``period`` filters on the sale date; matching returns are included regardless of their return date.
    """
    star = StarSchema(spark, source)
    high_price_items = star.items.filter(F.col("current_price") > price_above).select(
        "item_sk"
    )
    sales = star.sold(in_period(*period))
    sales_with_returns = look_up(
        star.with_return(sales, "left"), high_price_items, ["item_sk"], keys_from=sales
    )
    return _rollup_by_outlet(
        sales_with_returns.withColumns(
            {
                "sales_amt": F.col("ext_sales_price"),
                "returns_amt": _coalesce_zero("return_amt"),
                "profit": F.col("net_profit") - _coalesce_zero("net_loss"),
            }
        )
    )


def channel_activity_rollup(
    spark: SparkSession,
    source: str,
    *,
    period: tuple[date, date] = (date(2000, 8, 23), date(2000, 9, 6)),
) -> DataFrame:
    """Roll up a period's sales and returns by channel and outlet, attributing each to its own date and outlet."""
    star = StarSchema(spark, source)
    sales = star.sold(in_period(*period)).select(
        "channel",
        "outlet_sk",
        F.col("ext_sales_price").alias("sales_amt"),
        F.col("net_profit").alias("profit"),
    )
    returns = star.returned(in_period(*period)).select(
        "channel",
        "outlet_sk",
        F.col("return_amt").alias("returns_amt"),
        (-F.col("net_loss")).alias("profit"),
    )
    return _rollup_by_outlet(sales.unionByName(returns, allowMissingColumns=True))


def return_rebuy(spark: SparkSession, source: str) -> DataFrame:
    """Compute quantity statistics for items bought in store in Q1, returned, and bought by catalog in Q1 to Q3.

    The statistics cover all (store line, return, catalog line) combinations for a customer, item and year. That join
    can grow quadratically, so each side is pre-aggregated to its moments and weighted by the other side's line count.
    """
    star = StarSchema(spark, source)
    join_keys = ["d_year", "customer_sk", "item_sk"]
    in_q1_to_q3 = F.col("d_qoy").between(1, 3)
    return_date_keys = ["returned_date_sk", "d_year"]
    sold_moments = Moments("sold")
    returned_moments = Moments("returned")
    rebought_moments = Moments("rebought")
    store_stats = (
        star.with_return(star.sold(F.col("d_qoy") == 1, STORE_CHANNELS), by_buyer=True)
        .join(
            star.days("returned_date_sk", in_q1_to_q3).select(*return_date_keys),
            return_date_keys,
        )
        .groupBy(*join_keys, "outlet_sk")
        .agg(
            F.count("*").alias("store_lines"),
            *sold_moments.of("quantity"),
            *returned_moments.of("return_quantity"),
        )
    )
    catalog_stats = (
        star.sold(in_q1_to_q3, ("catalog",))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("catalog_lines"), *rebought_moments.of("quantity"))
    )
    stat_cols = []
    for moments in (sold_moments, returned_moments, rebought_moments):
        stat_cols += [
            moments.mean.alias(f"{moments.name}_avg"),
            moments.stddev.alias(f"{moments.name}_stddev"),
        ]
    return (
        store_stats.join(catalog_stats, join_keys)
        .groupBy("d_year", "item_sk", "outlet_sk")
        .agg(
            F.sum(F.col("store_lines") * F.col("catalog_lines")).alias("matches"),
            *sold_moments.repeated("catalog_lines"),
            *returned_moments.repeated("catalog_lines"),
            *rebought_moments.repeated("store_lines"),
        )
        .select("d_year", "item_sk", "outlet_sk", "matches", *stat_cols)
    )


def return_ratio_rank(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2001,
    month: int = 12,
    best: int = 10,
) -> DataFrame:
    """Find each channel's returned items with the lowest return ratios, by quantity or value, for one month's sales."""
    star = StarSchema(spark, source)
    is_profitable = (
        (F.col("net_profit") > 1) & (F.col("net_paid") > 0) & (F.col("quantity") > 0)
    )
    ratios = checkpoint(
        star.with_return(star.sold(in_month(year, month)).filter(is_profitable))
        .groupBy("channel", "item_sk")
        .agg(
            rounded_ratio(
                F.sum(_coalesce_zero("return_quantity")), F.sum("quantity"), 4
            ).alias("quantity_ratio"),
            rounded_ratio(
                F.sum(_coalesce_zero("return_amt")), F.sum("net_paid"), 4
            ).alias("value_ratio"),
        )
    )

    def rank_ratios(measure: str) -> DataFrame:
        # Ratios are rounded to four decimal places, so their cardinality per channel stays low regardless of item count.
        counts = ratios.groupBy("channel", f"{measure}_ratio").agg(
            F.count("*").alias("ties")
        )
        running_count = F.sum("ties").over(
            Window.partitionBy("channel").orderBy(f"{measure}_ratio")
        )
        return with_size_statistics(
            counts.withColumn(
                f"{measure}_rank", running_count - F.col("ties") + 1
            ).drop("ties")
        )

    return (
        ratios.join(rank_ratios("quantity"), ["channel", "quantity_ratio"])
        .join(rank_ratios("value"), ["channel", "value_ratio"])
        .filter(F.least("quantity_rank", "value_rank") <= best)
        .select(
            "channel",
            "item_sk",
            "quantity_ratio",
            "value_ratio",
            "quantity_rank",
            "value_rank",
        )
    )


def net_sales_after_returns(spark: SparkSession, source: str) -> DataFrame:
    """Sum sales net of returned units per return reason and customer, over store lines that have a return."""
    star = StarSchema(spark, source)
    net_quantity = F.col("quantity").cast("bigint") - _coalesce_zero("return_quantity")
    valid_sales = star.sales(STORE_CHANNELS).filter(
        F.col("quantity").isNotNull() & F.col("sales_price").isNotNull()
    )
    return (
        star.with_return(valid_sales)
        .filter(F.col("reason_sk").isNotNull())
        .groupBy("reason_sk", "customer_sk")
        .agg(
            F.count("*").alias("line_count"),
            total(net_quantity * F.col("sales_price"), as_type=WIDE_MONEY).alias(
                "net_sales"
            ),
        )
    )


def net_sales_before_after(
    spark: SparkSession,
    source: str,
    *,
    change: date = date(2000, 3, 11),
    days: int = 30,
) -> DataFrame:
    """Sum catalog sales net of refunds per warehouse state and item, before ``change`` and from that date onward."""
    star = StarSchema(spark, source)
    warehouses = star.outlets.select(
        F.col("outlet_sk").alias("warehouse_sk"), F.col("outlet_state").alias("state")
    )
    sales = star.sold(
        in_period(change - timedelta(days), change + timedelta(days)), ("catalog",)
    )
    net_amount = F.col("ext_sales_price") - _coalesce_zero("refunded_cash")
    return totals_by(
        star.with_return(sales.join(warehouses, "warehouse_sk"), "left"),
        star.items,
        "item_sk",
        ["state", "item_id"],
        sales_before=total_or_zero(net_amount, F.col("d_date") < change),
        sales_after=total_or_zero(net_amount, F.col("d_date") >= change),
    )
