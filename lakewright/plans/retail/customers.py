"""Reports on customer demographics and purchasing behaviour across sales channels."""

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import (
    MONEY,
    WIDE_MONEY,
    mean,
    ratio,
    rounded_ratio,
    total,
    total_or_zero,
)
from lakewright.operators.aggregates import rollup, totals_by
from lakewright.operators.joins import join_group_aggregates, look_up
from lakewright.operators.layout import with_size_statistics
from lakewright.plans.retail.star import (
    CHANNELS,
    REMOTE_CHANNELS,
    STORE_CHANNELS,
    StarSchema,
    in_channel,
    in_month,
    in_year,
    month_index,
)
from lakewright.sources.workspace import checkpoint

DEMOGRAPHIC_COLUMNS = ("gender", "marital_status", "education")
_AVG_COLUMNS = ("quantity", "list_price", "coupon_amt", "sales_price")


def _grew_faster(
    before: Column, after: Column, other_before: Column, other_after: Column
) -> Column:
    """Check whether after / before exceeds other_after / other_before. Cross-multiplying keeps the comparison exact."""
    return (
        (before > 0)
        & (other_before > 0)
        & (after * other_before > other_after * before)
    )


def _aggregate_demographic_sales(
    star: StarSchema,
    lines: DataFrame,
    demographic: tuple[str, str, str],
    group_cols: list[str],
) -> DataFrame:
    """Compute the per-group sums and counts needed to average one demographic's purchases."""
    in_demographic = reduce(
        and_,
        (
            F.col(name) == value
            for name, value in zip(DEMOGRAPHIC_COLUMNS, demographic, strict=True)
        ),
    )
    agg_exprs = {"line_count": F.count("*")}
    for name in _AVG_COLUMNS:
        agg_exprs |= {f"{name}_sum": F.sum(name), f"{name}_count": F.count(name)}
    customers = star.shoppers.filter(in_demographic).select(
        "customer_sk", "home_state", "home_county"
    )
    return totals_by(
        look_up(lines, customers, ["customer_sk"]),
        star.items,
        "item_sk",
        group_cols,
        **agg_exprs,
    )


def demographic_averages(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2000,
    demographic: tuple[str, str, str] = ("M", "S", "College"),
) -> DataFrame:
    """Average the quantity, prices and coupon amount of one demographic's promoted purchases by channel and item."""
    star = StarSchema(spark, source)
    lines = star.sold(in_year(year)).filter(F.col("promo_sk").isNotNull())
    avg_exprs = (
        ratio(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
        for name in _AVG_COLUMNS
    )
    totals_df = _aggregate_demographic_sales(
        star, lines, demographic, ["channel", "item_id"]
    )
    return totals_df.select("channel", "item_id", "line_count", *avg_exprs)


def demographic_rollup(
    spark: SparkSession,
    source: str,
    *,
    channel: str = "store",
    year: int = 2002,
    demographic: tuple[str, str, str] = ("M", "S", "College"),
) -> DataFrame:
    """Roll up the average quantity, prices and coupon amount of one demographic's purchases by item, state and county."""
    star = StarSchema(spark, source)
    rollup_cols = ["item_id", "home_state", "home_county"]
    totals_df = _aggregate_demographic_sales(
        star, star.sold(in_year(year), (channel,)), demographic, rollup_cols
    )
    avg_exprs = (
        ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(f"avg_{name}")
        for name in _AVG_COLUMNS
    )
    return rollup(
        totals_df, rollup_cols, F.sum("line_count").alias("line_count"), *avg_exprs
    )


def customer_channel_growth(
    spark: SparkSession, source: str, *, year: int = 2002
) -> DataFrame:
    """Find customers whose web spending grew faster than their store spending, year over year."""
    star = StarSchema(spark, source)
    agg_exprs = (
        total("net_paid", in_channel(channel) & in_year(sales_year)).alias(
            f"{channel}_{period}"
        )
        for channel in CHANNELS
        for period, sales_year in (("before", year - 1), ("after", year))
    )

    def get_spend_columns(channel: str) -> tuple[Column, Column]:
        return F.col(f"{channel}_before"), F.col(f"{channel}_after")

    def compute_growth(channel: str) -> Column:
        before, after = get_spend_columns(channel)
        return F.when(before > 0, ratio(after, before)).alias(f"{channel}_growth")

    return (
        star.sold(in_year(year - 1, year))
        .groupBy("customer_sk")
        .agg(*agg_exprs)
        .filter(_grew_faster(*get_spend_columns("web"), *get_spend_columns("store")))
        .join(star.shoppers, "customer_sk")
        .select(
            "customer_sk",
            "full_name",
            compute_growth("store"),
            compute_growth("web"),
            compute_growth("catalog"),
        )
    )


def county_channel_growth(spark: SparkSession, source: str) -> DataFrame:
    """Find counties and starting quarters where web sales outgrew store sales in each of the next two quarters."""
    star = StarSchema(spark, source)
    channels = ("web", "store")
    group_cols = ["home_county", "d_year", "d_qoy"]
    quarterly_sales = totals_by(
        star.sold(channels=channels),
        star.shoppers.filter(F.col("home_county").isNotNull()),
        "customer_sk",
        group_cols,
        **{
            f"{channel}_0": total("ext_sales_price", in_channel(channel))
            for channel in channels
        },
    )
    county_window = Window.partitionBy("home_county").orderBy("quarter_no")
    lead_exprs = {
        f"{channel}_{offset}": F.first(f"{channel}_0").over(
            county_window.rangeBetween(offset, offset)
        )
        for offset in (1, 2)
        for channel in channels
    }

    def get_sales_columns(channel: str, offset: int) -> tuple[Column, Column]:
        return F.col(f"{channel}_{offset - 1}"), F.col(f"{channel}_{offset}")

    growth_exprs = (
        ratio(*reversed(get_sales_columns(channel, offset))).alias(
            f"{channel}_growth_{offset}"
        )
        for offset in (1, 2)
        for channel in channels
    )
    return (
        quarterly_sales.withColumn("quarter_no", F.col("d_year") * 4 + F.col("d_qoy"))
        .withColumns(lead_exprs)
        .filter(
            reduce(
                and_,
                (
                    _grew_faster(
                        *get_sales_columns("web", offset),
                        *get_sales_columns("store", offset),
                    )
                    for offset in (1, 2)
                ),
            )
        )
        .select(*group_cols, *growth_exprs)
    )


def channel_demographics(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2002,
    months: tuple[int, int] = (1, 4),
) -> DataFrame:
    """Count a period's store customers per demographic, split by whether they also bought by catalog or web."""
    star = StarSchema(spark, source)
    return (
        star.sold(in_year(year) & F.col("d_moy").between(*months))
        .groupBy("customer_sk")
        .agg(
            F.bool_or(in_channel(*STORE_CHANNELS)).alias("in_store"),
            F.bool_or(in_channel(*REMOTE_CHANNELS)).alias("remote"),
        )
        .filter("in_store")
        .join(star.shoppers, "customer_sk")
        .groupBy(*DEMOGRAPHIC_COLUMNS)
        .agg(
            F.count("*").alias("customers"),
            F.count_if("remote").alias("also_remote"),
            F.count_if(~F.col("remote")).alias("store_only"),
            mean("household.dep_count").alias("avg_dependants"),
        )
    )


def channel_overlap(spark: SparkSession, source: str, *, year: int = 2000) -> DataFrame:
    """Count a year's customer-days and customer-item pairs by the channels they occur in, in one pass."""
    channel_flags_df = (
        StarSchema(spark, source)
        .sold(in_year(year), CHANNELS)
        .filter(F.col("customer_sk").isNotNull())
        .groupingSets(
            [["customer_sk", "sold_date_sk"], ["customer_sk", "item_sk"]],
            "customer_sk",
            "sold_date_sk",
            "item_sk",
        )
        .agg(*(F.bool_or(in_channel(channel)).alias(channel) for channel in CHANNELS))
    )
    is_customer_day = F.col("sold_date_sk").isNotNull()
    store, catalog, web = map(F.col, CHANNELS)
    return channel_flags_df.agg(
        F.count_if(is_customer_day & store & catalog & web).alias("days_all_channels"),
        F.count_if(is_customer_day & store & ~catalog & ~web).alias("days_store_only"),
        F.count_if(~is_customer_day & store & ~catalog).alias("pairs_store_only"),
        F.count_if(~is_customer_day & catalog & ~store).alias("pairs_catalog_only"),
        F.count_if(~is_customer_day & store & catalog).alias("pairs_both"),
    )


def store_loyalty(spark: SparkSession, source: str, *, year: int = 2000) -> DataFrame:
    """Compare store purchases with catalog and web purchases per customer and item, excluding returned lines."""
    star = StarSchema(spark, source)
    measures = {
        "qty": ("quantity", "bigint"),
        "cost": ("wholesale_cost", MONEY),
        "price": ("sales_price", MONEY),
    }
    agg_exprs = (
        total_or_zero(column, in_channel(*channels), as_type).alias(
            f"{channel_group}_{name}"
        )
        for name, (column, as_type) in measures.items()
        for channel_group, channels in (
            ("store", STORE_CHANNELS),
            ("other", REMOTE_CHANNELS),
        )
    )
    return (
        star.without_return(
            star.sold(in_year(year)).filter(F.col("customer_sk").isNotNull())
        )
        .groupBy("customer_sk", "item_sk")
        .agg(F.bool_or(in_channel(*STORE_CHANNELS)).alias("in_store"), *agg_exprs)
        .filter(F.col("in_store") & (F.col("other_qty") > 0))
        .withColumn("loyalty_ratio", rounded_ratio("store_qty", "other_qty", 2))
        .drop("in_store")
    )


def best_customer_sales(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2000,
    daily_lines_above: int = 4,
    share_of_top: Decimal = Decimal("0.5"),
) -> DataFrame:
    """Compute a year's monthly catalog and web sales of frequently sold items to the top store customers.

    An item is frequent if it has more than ``daily_lines_above`` store sales lines on a single day in the four years
    starting with ``year``. A top customer's lifetime store spend exceeds ``share_of_top`` times the highest store spend
    of any customer in those four years.
    """
    star = StarSchema(spark, source)
    in_period = in_year(year, year + 3)
    frequent_items = (
        star.sold(in_period, STORE_CHANNELS)
        .groupBy("item_sk", "sold_date_sk")
        .agg(F.count("*").alias("lines"))
        .filter(F.col("lines") > daily_lines_above)
    )
    line_amount = F.col("quantity") * F.col("sales_price")
    customer_spend = checkpoint(
        star.sales(STORE_CHANNELS)
        .join(star.days("sold_date_sk", in_period), "sold_date_sk", "left")
        .groupBy("customer_sk")
        .agg(
            total(line_amount, in_period, WIDE_MONEY).alias("recent"),
            total(line_amount, as_type=WIDE_MONEY).alias("lifetime"),
        )
        .join(star.shoppers.select("customer_sk"), "customer_sk")
    )
    top_customers = customer_spend.filter(
        F.col("lifetime") > customer_spend.agg(F.max("recent") * share_of_top).scalar()
    )
    return (
        star.sold(in_year(year), REMOTE_CHANNELS)
        .groupBy("customer_sk", "d_moy", "item_sk")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("quantity") * F.col("list_price")).alias("listed"),
        )
        .join(top_customers, "customer_sk")
        .join(frequent_items, "item_sk", "left_semi")
        .groupBy("customer_sk", "d_moy")
        .agg(
            F.sum("lines").alias("line_count"),
            total("listed", as_type=WIDE_MONEY).alias("sales_amt"),
        )
    )


def cohort_revenue_segments(
    spark: SparkSession,
    source: str,
    *,
    year: int = 1998,
    month: int = 12,
    band: int = 50,
) -> DataFrame:
    """Segment one month's catalog and web customers, per category, by their store revenue in the next three months."""
    star = StarSchema(spark, source)
    cohort_df = (
        star.sold(in_month(year, month), REMOTE_CHANNELS)
        .select("item_sk", "customer_sk")
        .distinct()
        .join(star.items.filter(F.col("category").isNotNull()), "item_sk")
        .select("category", "customer_sk")
        .distinct()
    )
    cohort_month_index = year * 12 + month
    segments_df = (
        star.sold(
            month_index().between(cohort_month_index + 1, cohort_month_index + 3),
            STORE_CHANNELS,
        )
        .filter(F.col("ext_sales_price").isNotNull())
        .groupBy("customer_sk")
        .agg(
            rounded_ratio(F.sum("ext_sales_price"), F.lit(band), 0)
            .cast("bigint")
            .alias("segment")
        )
    )
    return (
        cohort_df.join(segments_df, "customer_sk")
        .groupBy("category", "segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("segment_base", F.col("segment") * band)
    )


def _aggregate_tickets(
    star: StarSchema, lines: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Aggregate store sales lines per ticket, adding the customer's name and a flag for stores outside their home city."""
    ticket_key = ["order_number", "customer_sk", "outlet_sk"]
    away_from_home = (F.col("home_city") != F.col("outlet_city")).alias(
        "away_from_home"
    )
    return (
        lines.groupBy(*ticket_key)
        .agg(
            F.count("*").alias("line_count"),
            total("coupon_amt").alias("coupon_total"),
            total("net_profit").alias("profit"),
        )
        .join(star.outlets, "outlet_sk")
        .join(shoppers, "customer_sk")
        .select(
            *ticket_key,
            "full_name",
            "line_count",
            "coupon_total",
            "profit",
            away_from_home,
        )
    )


def large_tickets(
    spark: SparkSession,
    source: str,
    *,
    years: tuple[int, int] = (1999, 2001),
    lines: tuple[int, int] = (15, 20),
) -> DataFrame:
    """Return store tickets whose line count is in the ``lines`` range, with their totals and an away-from-home flag."""
    star = StarSchema(spark, source)
    return _aggregate_tickets(
        star, star.sold(in_year(*years), STORE_CHANNELS), star.shoppers
    ).filter(F.col("line_count").between(*lines))


def weekend_away_tickets(
    spark: SparkSession,
    source: str,
    *,
    years: tuple[int, int] = (1999, 2001),
    dependants: int = 4,
    vehicles: int = 3,
) -> DataFrame:
    """Return weekend tickets bought outside the home city by households with the given dependant or vehicle count."""
    star = StarSchema(spark, source)
    lines = star.sold(in_year(*years) & F.col("d_dow").isin(0, 6), STORE_CHANNELS)
    household_filter = (F.col("household.dep_count") == dependants) | (
        F.col("household.vehicle_count") == vehicles
    )
    return (
        _aggregate_tickets(star, lines, star.shoppers.filter(household_filter))
        .filter("away_from_home")
        .drop("away_from_home")
    )


def income_band_customers(
    spark: SparkSession,
    source: str,
    *,
    income: tuple[int, int] = (30_000, 80_000),
    city: str | None = None,
) -> DataFrame:
    """Find customers with an income band within ``income`` whose demographic has store returns, with its return count."""
    star = StarSchema(spark, source)
    return_counts = totals_by(
        star.returns(STORE_CHANNELS),
        star.shoppers,
        "customer_sk",
        DEMOGRAPHIC_COLUMNS,
        demographic_returns=F.count("*"),
    )
    in_income_range = (F.col("household.income_lower") >= income[0]) & (
        F.col("household.income_upper") <= income[1]
    )
    customers = star.shoppers.filter(
        in_income_range
        if city is None
        else in_income_range & (F.col("home_city") == city)
    )
    customers_with_returns = join_group_aggregates(
        customers, with_size_statistics(return_counts), DEMOGRAPHIC_COLUMNS
    )
    return customers_with_returns.select(
        "customer_sk", "full_name", "home_city", "demographic_returns"
    )
