"""Revenue queries by product, location and time of day."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import MONTHS
from lakewright.functions.numbers import (
    WIDE_MONEY,
    first_match,
    mean,
    ratio,
    total,
    total_or_zero,
)
from lakewright.operators.aggregates import totals_by, with_group_total
from lakewright.operators.joins import look_up
from lakewright.plans.retail.star import (
    CHANNELS,
    REMOTE_CHANNELS,
    STORE_CHANNELS,
    StarSchema,
    in_channel,
    in_month,
    in_period,
    in_year,
    zip5,
)
from lakewright.session import create_small_df

# Inclusive hour range of each meal.
MEAL_HOURS = {"breakfast": (6, 8), "dinner": (17, 19)}

# Each band is (marital status, education, min unit price, max unit price).
PRICE_BANDS = (
    ("M", "4 yr Degree", 100, 150),
    ("D", "2 yr Degree", 50, 100),
    ("S", "College", 150, 200),
)

# Each band is (home states, min line profit, max line profit).
PROFIT_BANDS = (
    (("CO", "OH", "TX"), 0, 2000),
    (("OR", "MN", "KY"), 150, 3000),
    (("VA", "CA", "MS"), 50, 25000),
)

# Line count per quantity band above which the average discount is reported instead of the average amount paid.
QUANTITY_BAND_THRESHOLDS = (74129, 122840, 56580, 10097, 165306)


def _in_hours(first: int, last: int) -> Column:
    return F.col("sold_second").between(first * 3600, last * 3600 + 3599)


def _half_hour_slot() -> Column:
    return F.floor(F.col("sold_second") / 1800).cast("int")


def brand_sales(spark: SparkSession, source: str, *, month: int = 11) -> DataFrame:
    """Sum store revenue and profit per brand for the given month of each year.

    ``out_of_area_revenue`` covers sales where the customer and store zip codes are both non-null and differ.
    """
    star = StarSchema(spark, source)
    store_zips = star.outlets.select("outlet_sk", "outlet_zip")
    customer_zips = star.shoppers.select("customer_sk", "home_zip")
    sales = star.sold(F.col("d_moy") == month, STORE_CHANNELS).join(
        store_zips, "outlet_sk", "left"
    )
    return totals_by(
        look_up(sales, customer_zips, ["customer_sk"], "left"),
        star.items,
        "item_sk",
        ["d_year", "manufact_id", "brand"],
        revenue=total("ext_sales_price"),
        profit=total("net_profit"),
        out_of_area_revenue=total(
            "ext_sales_price", zip5("home_zip") != zip5("outlet_zip")
        ),
    )


def category_month_sales(
    spark: SparkSession, source: str, *, year: int = 2000, month: int = 11
) -> DataFrame:
    """Aggregate store line count and revenue per product category for one month."""
    star = StarSchema(spark, source)
    sales = star.sold(in_month(year, month), STORE_CHANNELS)
    aggs = {"line_count": F.count("*"), "revenue": total("ext_sales_price")}
    return totals_by(sales, star.items, "item_sk", ["category"], **aggs)


def time_of_day_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate line count and revenue per brand and half-hour slot across all channels, labelling meal times."""
    star = StarSchema(spark, source)
    slot_totals = totals_by(
        star.sales()
        .filter(_in_hours(0, 23))
        .withColumn("half_hour", _half_hour_slot()),
        star.items,
        "item_sk",
        ["brand", "half_hour"],
        line_count=F.count("*"),
        store_lines=F.count_if(in_channel("store")),
        revenue=total("ext_sales_price"),
    )
    hour = F.floor(F.col("half_hour") / 2)
    meal_time = first_match(
        [(hour.between(*hours), meal) for meal, hours in MEAL_HOURS.items()]
    )
    return slot_totals.select(
        "brand",
        "half_hour",
        meal_time.alias("meal_time"),
        "line_count",
        "store_lines",
        "revenue",
    )


def time_slot_counts(
    spark: SparkSession,
    source: str,
    *,
    hours: tuple[int, int] = (8, 20),
    spare_vehicles: int = 2,
) -> DataFrame:
    """Count sales lines per store and half-hour slot, for staff planning.

    Only households with at most ``spare_vehicles`` more vehicles than dependants are included.
    """
    star = StarSchema(spark, source)
    eligible_customers = star.shoppers.filter(
        F.col("household.vehicle_count")
        <= F.col("household.dep_count").cast("bigint") + spare_vehicles
    )
    sales = star.sales(STORE_CHANNELS).filter(
        _in_hours(*hours) & F.col("outlet_sk").isNotNull()
    )
    sales_with_slot = sales.withColumn("half_hour", _half_hour_slot())
    return totals_by(
        sales_with_slot,
        eligible_customers,
        "customer_sk",
        ["outlet_sk", "half_hour"],
        line_count=F.count("*"),
    )


def segment_band_totals(
    spark: SparkSession,
    source: str,
    *,
    price_bands: Sequence[tuple[str, str, int, int]] = PRICE_BANDS,
    profit_bands: Sequence[tuple[Sequence[str], int, int]] = PROFIT_BANDS,
) -> DataFrame:
    """Aggregate store sales per home zip for lines that match both a price band and a profit band.

    Lines are pre-aggregated by customer and range-match flags, then joined to customers to apply each band's
    demographic or state filter.
    """
    star = StarSchema(spark, source)
    price_range_flags = F.array(
        *(F.col("sales_price").between(low, high) for *_, low, high in price_bands)
    )
    profit_range_flags = F.array(
        *(F.col("net_profit").between(low, high) for _, low, high in profit_bands)
    )
    price_band_filters = (
        (F.col("marital_status") == status)
        & (F.col("education") == education)
        & F.col("prices")[index]
        for index, (status, education, *_) in enumerate(price_bands)
    )
    profit_band_filters = (
        F.col("home_state").isin(*states) & F.col("profits")[index]
        for index, (states, *_) in enumerate(profit_bands)
    )
    aggs = (
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    )
    return (
        star.sales(STORE_CHANNELS)
        .filter(
            F.array_contains(price_range_flags, True)
            & F.array_contains(profit_range_flags, True)
        )
        .withColumns(
            {
                "line_count": F.lit(1),
                "units": F.col("quantity"),
                "revenue": F.col("ext_sales_price"),
            }
        )
        .groupBy(
            "customer_sk",
            price_range_flags.alias("prices"),
            profit_range_flags.alias("profits"),
        )
        .agg(*aggs)
        .join(star.shoppers, "customer_sk")
        .filter(reduce(or_, price_band_filters) & reduce(or_, profit_band_filters))
        .groupBy("home_zip")
        .agg(*aggs)
    )


def zip_sales(
    spark: SparkSession,
    source: str,
    *,
    year: int = 2000,
    quarter: int = 2,
    zips: Sequence[str] = (),
    states: Sequence[str] = ("CA", "WA", "GA"),
    price_above: int = 150,
    watched_category: str = "Jewelry",
) -> DataFrame:
    """Sum a quarter's catalog and web sales per customer zip and city, for lines that match the campaign filters.

    A line matches if its customer lives in one of ``zips`` or ``states``, its unit price exceeds ``price_above``, or
    any revision of its item is in ``watched_category``.
    """
    star = StarSchema(spark, source)
    watched_ids = (
        star.items.filter(F.col("category") == watched_category)
        .select("item_id")
        .distinct()
    )
    watched_items = star.items.join(watched_ids, "item_id").select(
        "item_sk", F.lit(True).alias("watched")
    )
    matches_address = zip5("home_zip").isin(list(zips)) | F.col("home_state").isin(
        list(states)
    )
    return (
        star.sold(in_year(year) & (F.col("d_qoy") == quarter), REMOTE_CHANNELS)
        .groupBy(
            "customer_sk",
            "item_sk",
            "channel",
            (F.col("sales_price") > price_above).alias("dear"),
        )
        .agg(total("sales_price").alias("sales_amt"))
        .join(watched_items, "item_sk", "left")
        .join(star.shoppers, "customer_sk")
        .filter(F.col("dear") | F.col("watched") | matches_address)
        .groupBy("channel", "home_zip", "home_city")
        .agg(total("sales_amt").alias("sales_amt"))
    )


def class_revenue_share(
    spark: SparkSession,
    source: str,
    *,
    period: tuple[date, date] = (date(1999, 2, 22), date(1999, 3, 24)),
    categories: Sequence[str] = ("Sports", "Books", "Home"),
) -> DataFrame:
    """Compute each item's revenue in a period as a percentage of its class's revenue in the same channel."""
    star = StarSchema(spark, source)
    group_cols = ["channel", "category", "item_class", "item_id"]
    items = star.items.filter(F.col("category").isin(*categories))
    item_revenue = totals_by(
        star.sold(in_period(*period)),
        items,
        "item_sk",
        group_cols,
        revenue=total("ext_sales_price"),
    )
    return with_group_total(item_revenue, ["channel", "item_class"], "revenue").select(
        *group_cols,
        "revenue",
        (100 * ratio("revenue", "group_total")).alias("share_pct"),
    )


def _channel_sales_aggs() -> dict[str, Column]:
    channel_aggs = {
        f"{channel}_sales": total("ext_sales_price", in_channel(channel))
        for channel in CHANNELS
    }
    return channel_aggs | {"total_sales": total("ext_sales_price")}


def color_channel_totals(
    spark: SparkSession,
    source: str,
    *,
    colors: Sequence[str] = ("pale", "navy", "olive"),
    year: int = 2001,
    month: int = 2,
) -> DataFrame:
    """Sum a month's sales per item and channel across all revisions, for items with any revision in ``colors``."""
    star = StarSchema(spark, source)
    matching_ids = star.items.filter(F.col("color").isin(*colors)).select("item_id")
    totals = totals_by(
        star.sold(in_month(year, month)),
        star.items,
        "item_sk",
        ["item_id"],
        **_channel_sales_aggs(),
    )
    return totals.join(matching_ids, "item_id", "left_semi")


def maker_channel_totals(
    spark: SparkSession,
    source: str,
    *,
    category: str = "Electronics",
    year: int = 1998,
    month: int = 5,
) -> DataFrame:
    """Sum a month's sales per channel across all products of each manufacturer with an item in ``category``."""
    star = StarSchema(spark, source)
    manufacturers = (
        star.items.filter(F.col("category") == category)
        .select("manufact_id")
        .distinct()
    )
    aggs = _channel_sales_aggs()
    return (
        totals_by(
            star.sold(in_month(year, month)),
            star.items,
            "item_sk",
            ["manufact_id", "product_name"],
            **aggs,
        )
        .groupBy("manufact_id")
        .agg(
            F.count("product_name").alias("products"),
            *(total(name).alias(name) for name in aggs),
        )
        .join(manufacturers, "manufact_id")
    )


def warehouse_monthly_sales(
    spark: SparkSession, source: str, *, year: int = 2001
) -> DataFrame:
    """Pivot each warehouse's sales in a year by month and add sales per square foot. Months without sales are 0."""
    star = StarSchema(spark, source)
    warehouses = star.outlets.select(
        F.col("outlet_sk").alias("warehouse_sk"), "floor_sq_ft"
    )
    monthly_aggs = (
        total_or_zero("ext_sales_price", F.col("d_moy") == month_number).alias(
            f"{month}_sales"
        )
        for month_number, month in enumerate(MONTHS, 1)
    )
    return (
        star.sold(in_year(year), REMOTE_CHANNELS)
        .groupBy("warehouse_sk")
        .agg(
            *monthly_aggs,
            total_or_zero("ext_sales_price").alias("year_sales"),
            total_or_zero("net_paid").alias("year_net"),
        )
        .join(warehouses, "warehouse_sk")
        .withColumn("sales_per_sq_ft", ratio("year_sales", "floor_sq_ft"))
        .drop("floor_sq_ft")
    )


def null_key_sales(spark: SparkSession, source: str) -> DataFrame:
    """Count and sum sales with a null foreign key, once per null key. Store sales do not require a warehouse key."""
    star = StarSchema(spark, source)
    null_checks = {
        "customer_sk": F.col("customer_sk").isNull(),
        "outlet_sk": F.col("outlet_sk").isNull(),
        "warehouse_sk": F.col("warehouse_sk").isNull() & ~in_channel("store"),
    }
    missing_keys = F.array_compact(
        F.array(*(F.when(is_missing, key) for key, is_missing in null_checks.items()))
    )
    return totals_by(
        star.sold()
        .filter(reduce(or_, null_checks.values()))
        .withColumn("missing_key", F.explode(missing_keys)),
        star.items,
        "item_sk",
        ["channel", "missing_key", "d_year", "d_qoy", "category"],
        line_count=F.count("*"),
        revenue=total("ext_sales_price"),
    )


def quantity_band_stats(
    spark: SparkSession,
    source: str,
    *,
    width: int = 20,
    thresholds: Sequence[int] = QUANTITY_BAND_THRESHOLDS,
) -> DataFrame:
    """Compute list price statistics for store sales per quantity band, including empty bands.

    ``chosen_mean`` is the average discount if the band's line count exceeds its threshold, otherwise the average
    amount paid.
    """
    bands = create_small_df(
        spark, enumerate(thresholds, 1), "band int, threshold bigint"
    )
    band_stats = (
        StarSchema(spark, source)
        .sales(STORE_CHANNELS)
        .filter(F.col("quantity").between(1, width * len(thresholds)))
        .groupBy(F.ceil(F.col("quantity") / width).cast("int").alias("band"))
        .agg(
            F.count("*").alias("line_count"),
            F.count("list_price").alias("priced_lines"),
            F.count_distinct("list_price").alias("distinct_prices"),
            mean("list_price").alias("avg_list_price"),
            mean("ext_discount_amt").alias("avg_discount"),
            mean("net_paid").alias("avg_paid"),
        )
    )
    chosen_mean = F.when(
        F.col("line_count") > F.col("threshold"), F.col("avg_discount")
    ).otherwise(F.col("avg_paid"))
    return bands.join(band_stats, "band", "left").select(
        "band",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("line_count", "priced_lines", "distinct_prices")
        ),
        "avg_list_price",
        chosen_mean.alias("chosen_mean"),
    )


def promotion_share(
    spark: SparkSession,
    source: str,
    *,
    morning: tuple[int, int] = (8, 9),
    evening: tuple[int, int] = (19, 20),
) -> DataFrame:
    """Compute the promoted share of revenue and the morning-to-evening line ratio per channel, year and category."""
    star = StarSchema(spark, source)
    group_cols = ["channel", "d_year", "category"]
    return totals_by(
        star.sold(),
        star.items,
        "item_sk",
        group_cols,
        revenue=total("ext_sales_price"),
        promoted_revenue=total_or_zero(
            "ext_sales_price", F.col("promo_sk").isNotNull()
        ),
        morning_lines=F.count_if(_in_hours(*morning)),
        evening_lines=F.count_if(_in_hours(*evening)),
    ).select(
        *group_cols,
        "revenue",
        "promoted_revenue",
        (100 * ratio("promoted_revenue", "revenue")).alias("promoted_pct"),
        ratio("morning_lines", "evening_lines").alias("am_pm_ratio"),
    )


def preferred_zip_profit(
    spark: SparkSession,
    source: str,
    *,
    year: int = 1998,
    quarter: int = 2,
    customers_above: int = 10,
) -> DataFrame:
    """Sum a quarter's profit for stores near zip codes with more than ``customers_above`` preferred customers.

    Stores are matched to zip codes on the two-character prefix. ``weighted_profit`` counts each sale once per matching
    zip, multiplying by the zip count to avoid a fan-out join of sales to zips.
    """
    star = StarSchema(spark, source)
    zip_prefix_counts = (
        star.shoppers.filter(F.col("preferred_flag") == "Y")
        .groupBy(zip5("home_zip").alias("zip"))
        .agg(F.count("*").alias("customers"))
        .filter(F.col("customers") > customers_above)
        .groupBy(F.substring("zip", 1, 2).alias("area"))
        .agg(F.count("*").alias("matching_zips"))
    )
    nearby_stores = star.outlets.select(
        "outlet_sk", F.substring("outlet_zip", 1, 2).alias("area")
    ).join(zip_prefix_counts, "area")
    weighted_profit = (F.col("profit") * F.col("matching_zips")).cast(WIDE_MONEY)
    return (
        star.sold(in_year(year) & (F.col("d_qoy") == quarter), STORE_CHANNELS)
        .groupBy("outlet_sk")
        .agg(total("net_profit").alias("profit"))
        .join(nearby_stores, "outlet_sk")
        .select(
            "outlet_sk",
            "matching_zips",
            "profit",
            weighted_profit.alias("weighted_profit"),
        )
    )
