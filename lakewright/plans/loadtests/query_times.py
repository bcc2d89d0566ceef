"""Summarize query times per benchmark run and compare them across table layouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match, ratio, rounded_ratio, total
from lakewright.operators.aggregates import geometric_mean
from lakewright.plans.loadtests.latency import is_successful
from lakewright.sources.commits import store
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

# Exclusive upper bound of each time band, in seconds.
TIME_BANDS = {"under_10": 10, "10_to_30": 30, "30_to_60": 60, "60_up": float("inf")}


def _load_query_requests(spark: SparkSession, source: str) -> DataFrame:
    requests = load_table(spark, source, "request_log")
    return requests.filter(
        (F.col("phase") == "query") & F.col("request_label").startswith("Q")
    )


def _time_band(seconds: Column) -> Column:
    return first_match(
        [(seconds < upper_bound, band) for band, upper_bound in TIME_BANDS.items()]
    )


def query_time_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each run's finished and failed query counts, total and geometric mean time, and fastest and slowest query.

    A query is finished if every execution succeeded and has an elapsed time. Its time is the mean across executions,
    rounded to 0.1 seconds.
    """
    is_finished = F.bool_and(is_successful() & F.col("elapsed_ms").isNotNull())
    mean_seconds = rounded_ratio(F.sum("elapsed_ms"), F.count("*") * 1000, 1)
    seconds = F.col("seconds")

    def first_label_by(sort_key: Column) -> Column:
        return F.min(F.when(seconds.isNotNull(), F.struct(sort_key, "request_label")))[
            "request_label"
        ]

    return (
        _load_query_requests(spark, source)
        .groupBy("suite_run", "request_label")
        .agg(F.when(is_finished, mean_seconds).alias("seconds"))
        .groupBy("suite_run")
        .agg(
            F.count(seconds).alias("finished"),
            F.count_if(seconds.isNull()).alias("failed"),
            total(seconds, as_type="decimal(25,1)").alias("total_s"),
            geometric_mean(seconds).alias("geo_mean_s"),
            first_label_by(seconds).alias("fastest_query"),
            first_label_by(-seconds).alias("slowest_query"),
        )
    )


def _compare_layouts(
    spark: SparkSession, source: str, baseline: str, candidate: str
) -> DataFrame:
    configs = (baseline, candidate)
    mean_time_cols = (
        (F.avg(F.when(F.col("config") == config, F.col("elapsed_ms"))) / 1000).alias(
            f"{config}_s"
        )
        for config in configs
    )
    return (
        _load_query_requests(spark, source)
        .filter(
            F.col("config").isin(*configs)
            & F.col("elapsed_ms").isNotNull()
            & is_successful()
        )
        .groupBy("request_label")
        .agg(*mean_time_cols)
        .withColumn("speedup", ratio(f"{baseline}_s", f"{candidate}_s"))
        .withColumns(
            {f"{config}_band": _time_band(F.col(f"{config}_s")) for config in configs}
        )
    )


def _count_queries_by_band(comparison_df: DataFrame, *configs: str) -> DataFrame:
    bands = comparison_df.unpivot(
        [],
        [F.col(f"{config}_band").alias(config) for config in configs],
        "config",
        "band",
    )
    return (
        bands.filter(F.col("band").isNotNull())
        .groupBy("config", "band")
        .agg(F.count("*").alias("queries"))
    )


def config_speedup(
    spark: SparkSession,
    source: str,
    *,
    baseline: str = "flat",
    candidate: str = "partitioned",
    output: str | None = None,
) -> DataFrame:
    """Return each query's mean time and time band under two layouts, and the candidate's speedup over the baseline.

    Only successful executions are included. Writes the comparison to ``output/queries`` and the query counts per band
    and layout to ``output/bands``.
    """
    output = output or new_workspace(spark, "config_speedup")
    comparison_df = store(
        _compare_layouts(spark, source, baseline, candidate), f"{output}/queries"
    )
    store(_count_queries_by_band(comparison_df, baseline, candidate), f"{output}/bands")
    return comparison_df


def config_band_counts(
    spark: SparkSession,
    source: str,
    *,
    baseline: str = "flat",
    candidate: str = "partitioned",
) -> DataFrame:
    """Count the queries in each time band for the baseline and candidate layouts."""
    return _count_queries_by_band(
        _compare_layouts(spark, source, baseline, candidate), baseline, candidate
    )
