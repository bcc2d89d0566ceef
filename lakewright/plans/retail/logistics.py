"""Warehouse inventory and shipping queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.moments import Moments
from lakewright.functions.numbers import ratio, total, total_or_zero
from lakewright.operators.aggregates import rollup, totals_by
from lakewright.plans.retail.star import REMOTE_CHANNELS, StarSchema, in_period, in_year


def delay_bands(spark: SparkSession, source: str) -> DataFrame:
    """Count lines per outlet in 30-day buckets of the delay from sale to shipment and to return by the buyer."""
    star = StarSchema(spark, source)

    def compute_delays(kind: str, df: DataFrame, end_date_key: str) -> DataFrame:
        return df.join(star.dates(end_date_key, "ended"), end_date_key).select(
            F.lit(kind).alias("kind"),
            "channel",
            "outlet_sk",
            F.datediff("ended", "d_date").alias("days"),
        )

    days = F.col("days")
    return (
        compute_delays("ship", star.sold(channels=REMOTE_CHANNELS), "ship_date_sk")
        .unionByName(
            compute_delays(
                "return",
                star.with_return(star.sold(), by_buyer=True),
                "returned_date_sk",
            )
        )
        .groupBy("kind", "channel", "outlet_sk")
        .agg(
            F.count_if(days <= 30).alias("days_to_30"),
            F.count_if(days.between(31, 60)).alias("days_31_60"),
            F.count_if(days.between(61, 90)).alias("days_61_90"),
            F.count_if(days.between(91, 120)).alias("days_91_120"),
            F.count_if(days > 120).alias("days_over_120"),
        )
    )


def split_shipments(
    spark: SparkSession,
    source: str,
    *,
    period: tuple[date, date] = (date(2002, 2, 1), date(2002, 4, 2)),
) -> DataFrame:
    """Aggregate a period's shipments for multi-warehouse orders, by channel and whether the order had a return.

    Split orders are detected by comparing their min and max warehouse key, which avoids a self-join.
    """
    star = StarSchema(spark, source)
    order_keys = ["channel", "order_number"]
    shipped_in_period = F.col("shipped").isNotNull()
    returned_orders = (
        star.returns(REMOTE_CHANNELS)
        .select(*order_keys)
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return (
        star.sales(REMOTE_CHANNELS)
        .filter(F.col("warehouse_sk").isNotNull())
        .join(
            star.dates("ship_date_sk", "shipped", in_period(*period)),
            "ship_date_sk",
            "left",
        )
        .groupBy(*order_keys)
        .agg(
            (
                F.bool_or(shipped_in_period)
                & (F.min("warehouse_sk") != F.max("warehouse_sk"))
            ).alias("wanted"),
            total("ext_ship_cost", shipped_in_period).alias("ship_cost"),
            total("net_profit", shipped_in_period).alias("profit"),
        )
        .filter("wanted")
        .join(returned_orders, order_keys, "left")
        .groupBy("channel", F.col("returned").isNotNull().alias("has_return"))
        .agg(
            F.count("*").alias("order_count"),
            total("ship_cost").alias("ship_cost"),
            total("profit").alias("profit"),
        )
    )


def stock_before_after(
    spark: SparkSession,
    source: str,
    *,
    change: date = date(2000, 3, 11),
    days: int = 30,
) -> DataFrame:
    """Return items whose summed warehouse stock on and after ``change`` is 2/3 to 3/2 of the sum before that date."""
    star = StarSchema(spark, source)
    before = F.col("stock_before")
    after = F.col("stock_after")
    return totals_by(
        star.stock(in_period(change - timedelta(days), change + timedelta(days))),
        star.items,
        "item_sk",
        ["warehouse_sk", "item_id"],
        stock_before=total_or_zero(
            "quantity_on_hand", F.col("d_date") < change, "bigint"
        ),
        stock_after=total_or_zero(
            "quantity_on_hand", F.col("d_date") >= change, "bigint"
        ),
    ).filter((before > 0) & (3 * after >= 2 * before) & (2 * after <= 3 * before))


def stock_rollup(spark: SparkSession, source: str, *, year: int = 2000) -> DataFrame:
    """Roll up a year's average quantity on hand by product, brand, class and category."""
    star = StarSchema(spark, source)
    item_stock = (
        star.stock(in_year(year))
        .groupBy("item_sk")
        .agg(
            F.count("quantity_on_hand").alias("counts"),
            F.sum("quantity_on_hand").alias("on_hand"),
        )
        .join(star.items, "item_sk")
    )
    return rollup(
        item_stock,
        ["product_name", "brand", "item_class", "category"],
        F.sum("counts").alias("readings"),
        ratio(F.sum("on_hand"), F.sum("counts")).alias("avg_on_hand"),
    )


def stock_volatility(
    spark: SparkSession, source: str, *, year: int = 2001
) -> DataFrame:
    """Return items whose stock in a warehouse has a coefficient of variation above 1 in two consecutive months."""
    stock_moments = Moments("stock")
    monthly_stats = F.struct(
        stock_moments.mean.alias("mean_qty"),
        (stock_moments.stddev / stock_moments.mean).alias("variation"),
    )
    next_month_window = (
        Window.partitionBy("warehouse_sk", "item_sk")
        .orderBy("d_moy")
        .rangeBetween(1, 1)
    )
    return (
        StarSchema(spark, source)
        .stock(in_year(year))
        .groupBy("warehouse_sk", "item_sk", "d_moy")
        .agg(*stock_moments.of("quantity_on_hand"))
        .filter((stock_moments.mean > 0) & stock_moments.stddev_exceeds_mean)
        .withColumn("month", monthly_stats)
        .withColumn("next", F.first("month").over(next_month_window))
        .filter(F.col("next").isNotNull())
        .select(
            "warehouse_sk",
            "item_sk",
            "d_moy",
            "month.*",
            F.col("next.mean_qty").alias("next_mean_qty"),
            F.col("next.variation").alias("next_variation"),
        )
    )


def stocked_items(
    spark: SparkSession,
    source: str,
    *,
    channel: str = "catalog",
    prices: tuple[int, int] = (68, 98),
    period: tuple[date, date] = (date(2000, 2, 1), date(2000, 4, 1)),
    on_hand: tuple[int, int] = (100, 500),
) -> DataFrame:
    """Return items in a price range that were sold in ``channel`` and meet an inventory condition.

    At least one inventory snapshot in ``period`` must have a quantity within the ``on_hand`` range.
    """
    star = StarSchema(spark, source)
    matching_stock = star.stock(in_period(*period)).filter(
        F.col("quantity_on_hand").between(*on_hand)
    )
    return (
        star.items.filter(F.col("current_price").between(*prices))
        .join(matching_stock.select("item_sk").distinct(), "item_sk")
        .join(star.sales((channel,)).select("item_sk").distinct(), "item_sk")
        .select("item_sk", "item_id", "item_desc", "current_price")
    )


def stockout_promotions(
    spark: SparkSession, source: str, *, year: int = 1999, days_above: int = 5
) -> DataFrame:
    """Count late-shipped catalog lines, once per same-week inventory snapshot with less stock than was ordered.

    Lines are pre-aggregated by quantity before the inventory join, so best-selling items do not skew its fan-out.
    """
    star = StarSchema(spark, source)
    join_keys = ["item_sk", "d_week_seq"]
    demand = (
        star.sold(in_year(year), ("catalog",))
        .join(star.dates("ship_date_sk", "shipped"), "ship_date_sk")
        .filter(F.datediff("shipped", "d_date") > days_above)
        .groupBy(*join_keys, "quantity")
        .agg(F.count("promo_sk").alias("promoted"), F.count("*").alias("lines"))
    )
    # Pad the range by a week on each side because the first and last weeks can cross the year boundary.
    stock = star.stock(
        in_period(
            date(year, 1, 1) - timedelta(weeks=1),
            date(year, 12, 31) + timedelta(weeks=1),
        )
    )
    return (
        demand.join(stock, join_keys)
        .filter(F.col("quantity_on_hand") < F.col("quantity"))
        .groupBy("item_sk", "warehouse_sk", "d_week_seq")
        .agg(
            F.sum("promoted").alias("promo_count"),
            F.sum(F.col("lines") - F.col("promoted")).alias("no_promo_count"),
            F.sum("lines").alias("total_count"),
        )
    )
