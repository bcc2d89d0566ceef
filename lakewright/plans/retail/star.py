"""The retail star schema and the joins that most reports start from."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.joins import look_up
from lakewright.sources.tables import load_table

STORE_CHANNELS = ("store",)
REMOTE_CHANNELS = ("catalog", "web")
CHANNELS = STORE_CHANNELS + REMOTE_CHANNELS
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")

# Key of a sales line and its return, if any. Sort-merge joins sort fastest with the highest-cardinality column first.
LINE_KEY = ["order_number", "item_sk", "channel"]
RETURN_MEASURES = [
    "returned_date_sk",
    "reason_sk",
    "return_quantity",
    "return_amt",
    "refunded_cash",
    "net_loss",
]


def in_channel(*channels: str) -> Column:
    """Return a predicate matching rows in any of the given channels."""
    return F.col("channel").isin(*channels)


def in_year(year: int, end_year: int | None = None) -> Column:
    """Return a predicate matching dates in ``year``, or from ``year`` to ``end_year`` inclusive."""
    return (
        F.col("d_year") == year
        if end_year is None
        else F.col("d_year").between(year, end_year)
    )


def in_month(year: int, month: int) -> Column:
    """Return a predicate matching dates in the given month."""
    return in_year(year) & (F.col("d_moy") == month)


def in_period(start_date: date, end_date: date) -> Column:
    """Return a predicate matching dates from ``start_date`` to ``end_date`` inclusive."""
    return F.col("d_date").between(start_date, end_date)


def month_index() -> Column:
    """Return a sequential month number that is continuous across year boundaries."""
    return F.col("d_year") * 12 + F.col("d_moy")


def zip5(col_name: str) -> Column:
    """Return the first five characters of a zip code column."""
    return F.substring(col_name, 1, 5)


class StarSchema:
    """The fact and dimension tables of one data warehouse, loaded lazily on first use."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def _facts(self, table_name: str, channels: tuple[str, ...]) -> DataFrame:
        fact_df = load_table(self.spark, self.source, table_name)
        return fact_df.filter(in_channel(*channels)) if channels else fact_df

    def sales(self, channels: tuple[str, ...] = ()) -> DataFrame:
        """Return the sales fact table, optionally filtered by channel."""
        return self._facts("channel_sales", channels)

    def returns(self, channels: tuple[str, ...] = ()) -> DataFrame:
        """Return the returns fact table, optionally filtered by channel."""
        return self._facts("channel_returns", channels)

    @cached_property
    def items(self) -> DataFrame:
        """Item dimension, with one row per item revision."""
        return load_table(self.spark, self.source, "item_dim")

    @cached_property
    def shoppers(self) -> DataFrame:
        """Customer dimension, with one row per known customer."""
        return load_table(self.spark, self.source, "shoppers")

    @cached_property
    def outlets(self) -> DataFrame:
        """Outlet dimension: stores, call centres, web sites and warehouses."""
        return load_table(self.spark, self.source, "outlets")

    @cached_property
    def calendar(self) -> DataFrame:
        """Date dimension, with one row per day."""
        return load_table(self.spark, self.source, "date_dim")

    def days(self, key: str, condition: Column | None = None) -> DataFrame:
        """Return the date dimension, optionally filtered, with ``date_sk`` renamed to the fact table's join key."""
        date_df = (
            self.calendar if condition is None else self.calendar.filter(condition)
        )
        return date_df.withColumnRenamed("date_sk", key)

    def dates(self, key: str, alias: str, condition: Column | None = None) -> DataFrame:
        """Return only the join key and aliased date from ``days``, for joining on a fact table's second date key."""
        return self.days(key, condition).select(key, F.col("d_date").alias(alias))

    def sold(
        self, condition: Column | None = None, channels: tuple[str, ...] = ()
    ) -> DataFrame:
        """Join sales to the date dimension on sale date. Enables partition pruning on date-partitioned facts."""
        return self.sales(channels).join(
            self.days("sold_date_sk", condition), "sold_date_sk"
        )

    def returned(self, condition: Column, channels: tuple[str, ...] = ()) -> DataFrame:
        """Join returns to the date dimension on return date."""
        return self.returns(channels).join(
            self.days("returned_date_sk", condition), "returned_date_sk"
        )

    def stock(self, condition: Column | None = None) -> DataFrame:
        """Join stock levels to the date dimension."""
        return load_table(self.spark, self.source, "stock_levels").join(
            self.days("date_sk", condition), "date_sk"
        )

    def with_return(
        self, sales_df: DataFrame, how: str = "inner", by_buyer: bool = False
    ) -> DataFrame:
        """Join sales lines to their returns. With ``by_buyer``, the customer must also match."""
        join_keys = [*LINE_KEY, "customer_sk"] if by_buyer else LINE_KEY
        return look_up(
            sales_df,
            self.returns().select(*join_keys, *RETURN_MEASURES),
            join_keys,
            how,
        )

    def without_return(self, sales_df: DataFrame) -> DataFrame:
        """Return the sales lines that have no matching return.

        Uses a left join and a null filter because Spark would push an anti join below the date dimension join and
        shuffle the sales of all years.
        """
        returns_df = self.returns().select(*LINE_KEY, F.lit(True).alias("returned"))
        return (
            look_up(sales_df, returns_df, LINE_KEY, "left")
            .filter(F.col("returned").isNull())
            .drop("returned")
        )
