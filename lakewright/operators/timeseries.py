"""Operators for daily time series on a shared calendar. One row at most per series and date bounds every window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.ordering import with_row_number


def forward_fill_dates(series: DataFrame, key: str, date_col: str) -> DataFrame:
    """Forward-fill each series, from its first date onward, over all dates present in any series.

    Missing dates copy the most recent earlier row and set ``carried``. Each row is exploded up to the next observed
    date, which avoids a cross join between the series and the calendar.
    """
    calendar = with_row_number(
        series.select(date_col).distinct(), [date_col], name="_day_no"
    )
    next_day_no = F.lead("_day_no", 1, calendar.count()).over(
        Window.partitionBy(key).orderBy("_day_no")
    )
    return (
        series.join(calendar, date_col)
        .withColumn("_until", next_day_no - 1)
        .select(
            "*",
            F.posexplode(F.sequence("_day_no", "_until")).alias(
                "_repeat", "_filled_no"
            ),
        )
        .drop(date_col, "_day_no")
        .join(calendar.withColumnRenamed("_day_no", "_filled_no"), "_filled_no")
        .select(*series.columns, (F.col("_repeat") > 0).alias("carried"))
    )


def with_returns_and_growth(
    series: DataFrame, key: str, date_col: str, price_col: str
) -> DataFrame:
    """Add ``daily_return`` relative to the previous row and ``growth`` relative to the first row.

    Both are null on the first row of a series. Growth is computed with a single division, which is equivalent to the
    cumulative product of 1 + return but does not accumulate rounding error.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    prev_price = F.lag(price_col).over(window)
    return series.withColumns(
        {
            "daily_return": F.try_divide(F.col(price_col), prev_price) - 1,
            "growth": F.when(
                prev_price.isNotNull(),
                F.try_divide(F.col(price_col), F.first(price_col).over(window)),
            ),
        }
    )
