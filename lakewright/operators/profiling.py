"""Column-level profiling for tables of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField

from lakewright.functions.numbers import finite_or_null

PROFILED_NUMERIC_TYPES = (LongType, IntegerType, DoubleType)
_STATISTICS = {
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": F.avg,
    "stddev_value": F.stddev_samp,
}


def _build_column_stats(field: StructField) -> Column:
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, PROFILED_NUMERIC_TYPES):
        numeric_col = (
            finite_or_null(column)
            if isinstance(field.dataType, DoubleType)
            else column.cast("double")
        )
        statistics = [
            agg_func(numeric_col).alias(name) for name, agg_func in _STATISTICS.items()
        ]
    else:
        statistics = [F.lit(None).cast("double").alias(name) for name in _STATISTICS]
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(column)).alias("null_count"),
        *statistics,
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per top-level column with its row count and null count, computed in a single scan.

    Columns of type bigint, int and double also get the minimum, maximum, mean and sample standard deviation of their
    finite values.
    """
    return df.agg(
        F.array(*map(_build_column_stats, df.schema)).alias("columns")
    ).select(F.inline("columns"))
