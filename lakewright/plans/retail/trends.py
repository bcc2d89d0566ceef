"""Sales trend reports. Sales are pre-aggregated by period, so no window partition is larger than the date dimension."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import MONEY, compare_to_scaled_mean, ratio, total
from lakewright.operators.aggregates import totals_by
from lakewright.plans.retail.star import (
    STORE_CHANNELS,
    WEEKDAYS,
    StarSchema,
    in_channel,
    in_year,
    month_index,
)


def _deviates_from_mean(value_col: str, tolerance: Decimal) -> Column:
    """Return a predicate matching values that deviate from the mean by more than the relative ``tolerance``.

    The mean is ``year_total / periods``. Rows match only if it is positive.
    """
    is_above = (
        compare_to_scaled_mean(value_col, 1 + tolerance, "year_total", "periods") > 0
    )
    is_below = (
        compare_to_scaled_mean(value_col, 1 - tolerance, "year_total", "periods") < 0
    )
    return (F.col("year_total") > 0) & (is_above | is_below)


def _weekday_sales_aggs() -> list[Column]:
    return [
        total("sales_price", F.col("d_dow") == dow).alias(f"{day}_sales")
        for dow, day in enumerate(WEEKDAYS)
    ]


def monthly_outliers(
    spark: SparkSession,
    source: str,
    *,
    channel: str = "store",
    year: int = 1999,
    tolerance: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Find months in which a brand's sales at an outlet deviate from its monthly mean for the year.

    Each row includes the sales of the previous and next months that have sales lines, looking as far as the preceding
    December and the following January. Months missing either neighbour are excluded.
    """
    star = StarSchema(spark, source)
    keys = ["category", "brand", "outlet_sk"]
    sales_df = star.sold(month_index().between(year * 12, year * 12 + 13), (channel,))
    monthly_df = totals_by(
        sales_df,
        star.items,
        "item_sk",
        [*keys, "d_year", "d_moy"],
        month_sales=total("sales_price"),
    )
    month_window = Window.partitionBy(*keys).orderBy("d_year", "d_moy")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_year_sales = F.when(in_year(year), F.col("month_sales"))
    has_neighbours = (
        F.lag("d_moy").over(month_window).isNotNull()
        & F.lead("d_moy").over(month_window).isNotNull()
    )
    return (
        monthly_df.dropna(subset=keys)
        .withColumns(
            {
                "year_total": F.sum(in_year_sales).over(full_window),
                "periods": F.count(in_year_sales).over(full_window),
                "previous_sales": F.lag("month_sales").over(month_window),
                "next_sales": F.lead("month_sales").over(month_window),
                "has_neighbours": has_neighbours,
            }
        )
        .filter(
            in_year(year)
            & F.col("has_neighbours")
            & _deviates_from_mean("month_sales", tolerance)
        )
        .withColumn("avg_month_sales", ratio("year_total", "periods"))
        .select(
            *keys,
            "d_moy",
            "month_sales",
            "avg_month_sales",
            "previous_sales",
            "next_sales",
        )
    )


def quarterly_maker_outliers(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2000,
    tolerance: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Find quarters in which a manufacturer's store sales deviate from its quarterly mean for the year."""
    star = StarSchema(spark, source)
    sales_df = star.sold(in_year(year), STORE_CHANNELS)
    manufacturer_window = Window.partitionBy("manufact_id")
    return (
        totals_by(
            sales_df,
            star.items,
            "item_sk",
            ["manufact_id", "d_qoy"],
            quarter_sales=total("sales_price"),
        )
        .withColumn("year_total", F.sum("quarter_sales").over(manufacturer_window))
        .withColumn("periods", F.count("quarter_sales").over(manufacturer_window))
        .filter(_deviates_from_mean("quarter_sales", tolerance))
        .select(
            "manufact_id",
            "d_qoy",
            "quarter_sales",
            ratio("year_total", "periods").alias("avg_quarter_sales"),
        )
    )


def cumulative_crossover(
    spark: SparkSession, source: str, *, year: int = 2000
) -> DataFrame:
    """Find the days in a year on which an item's peak cumulative web sales exceed its peak cumulative store sales."""
    channels = ("web", "store")
    window = (
        Window.partitionBy("item_sk")
        .orderBy("d_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        StarSchema(spark, source)
        .sold(in_year(year), channels)
        .groupBy("item_sk", "d_date")
        .agg(
            *(
                total("sales_price", in_channel(channel)).alias(channel)
                for channel in channels
            )
        )
        .withColumns(
            {channel: F.sum(channel).over(window).cast(MONEY) for channel in channels}
        )
        .withColumns(
            {
                f"{channel}_cumulative": F.max(channel).over(window)
                for channel in channels
            }
        )
        .filter(F.col("web_cumulative") > F.col("store_cumulative"))
        .drop(*channels)
    )


def weekday_sales(spark: SparkSession, source: str, *, year: int = 2000) -> DataFrame:
    """Sum unit sales prices per store for a year, pivoted by day of the week."""
    star = StarSchema(spark, source)
    weekday_df = (
        star.sold(in_year(year), STORE_CHANNELS)
        .groupBy("outlet_sk")
        .agg(*_weekday_sales_aggs())
    )
    return star.outlets.select(
        "outlet_sk", F.trim("outlet_name").alias("outlet_name")
    ).join(weekday_df, "outlet_sk")


def weekday_year_ratio(
    spark: SparkSession, source: str, *, channel: str = "store", weeks_later: int = 52
) -> DataFrame:
    """Compute, per outlet and week, the ratio of each weekday's sales to its sales ``weeks_later`` weeks later."""
    weekly_df = (
        StarSchema(spark, source)
        .sold(channels=(channel,))
        .filter(F.col("outlet_sk").isNotNull())
        .groupBy("outlet_sk", "d_week_seq")
        .agg(
            F.struct(
                total("sales_price").alias("week_sales"), *_weekday_sales_aggs()
            ).alias("earlier")
        )
    )
    offset_window = (
        Window.partitionBy("outlet_sk")
        .orderBy("d_week_seq")
        .rangeBetween(weeks_later, weeks_later)
    )
    return (
        weekly_df.withColumn("later", F.first("earlier").over(offset_window))
        .filter(F.col("later").isNotNull())
        .select(
            "outlet_sk",
            "d_week_seq",
            "earlier.week_sales",
            F.col("later.week_sales").alias("later_week_sales"),
            *(
                ratio(f"earlier.{day}_sales", f"later.{day}_sales").alias(
                    f"{day}_ratio"
                )
                for day in WEEKDAYS
            ),
        )
    )
