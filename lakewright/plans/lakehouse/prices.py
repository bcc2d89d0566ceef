"""Parse daily closing prices from per-ticker CSV files and compute returns and growth on a common calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import MONTHS
from lakewright.functions.text import remove_suffix
from lakewright.operators.layout import repartition_for_write
from lakewright.operators.timeseries import forward_fill_dates, with_returns_and_growth
from lakewright.sources.commits import store
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import new_workspace

PRICE_CSV_LAYOUT = CsvLayout(
    {
        "trade_date": "date",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
    }
)


def parse_closing_prices(objects: DataFrame) -> DataFrame:
    """Parse positive closing prices and deduplicate them by ticker and date.

    Corrections are appended to the file, so the last valid line for each date is kept.
    """
    return (
        PRICE_CSV_LAYOUT.records(objects)
        .filter(F.col("trade_date").isNotNull() & (F.col("close_price") > 0))
        .groupBy(
            remove_suffix(F.col("object_name"), ".csv").alias("ticker"), "trade_date"
        )
        .agg(F.max_by("close_price", "line_no").alias("close"))
    )


def ticker_cumulative_growth(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Return each ticker's close, daily return and cumulative growth for every trading date since its first close.

    A trading date is one on which any ticker traded. Prices are first written to Parquet, partitioned as
    ``ticker=NAME``, and then read back as one table.
    """
    closes = parse_closing_prices(bucket_objects(spark, source, "market", "*.csv"))
    closes_by_ticker = repartition_for_write(closes, ["ticker"], may_be_skewed=False)
    price_history = store(
        closes_by_ticker, output or new_workspace(spark, "prices"), ["ticker"]
    )
    return with_returns_and_growth(
        forward_fill_dates(price_history, "ticker", "trade_date"),
        "ticker",
        "trade_date",
        "close",
    )


def ticker_monthly_closes(spark: SparkSession, source: str) -> DataFrame:
    """Return the last close of each month, with one row per ticker and year and one column per month.

    Pivots on month rather than ticker so that the number of columns does not grow with the data.
    """
    closes = parse_closing_prices(bucket_objects(spark, source, "market", "*.csv"))
    return (
        closes.groupBy(
            "ticker",
            F.year("trade_date").alias("trade_year"),
            F.month("trade_date").alias("month"),
        )
        .agg(F.max_by("close", "trade_date").alias("close"))
        .groupBy("ticker", "trade_year")
        .pivot("month", list(range(1, len(MONTHS) + 1)))
        .max("close")
        .toDF("ticker", "trade_year", *(f"{month}_close" for month in MONTHS))
    )
