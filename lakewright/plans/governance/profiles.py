"""Column-level profiling of full tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.profiling import profile_table
from lakewright.sources.tables import load_table


def table_profile(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = ("channel_sales", "shoppers", "lineitem")
) -> DataFrame:
    """Compute row counts, null counts and numeric statistics per column, using each table's stored schema."""
    profiles = (
        profile_table(load_table(spark, source, name, declared=False)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, profiles)
