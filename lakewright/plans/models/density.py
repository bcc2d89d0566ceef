"""Forecast small-business density per county and evaluate forecasts.

The model has a level and a trend for every county and state. It is fitted in closed form by aggregation and stored as a
table, so it needs only one pass over the panel and scales to any number of counties.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.operators.aggregates import rollup
from lakewright.operators.joins import join_group_aggregates
from lakewright.operators.metrics import regression_errors
from lakewright.operators.splits import split_by_time
from lakewright.plans.datasets.panel import parse_panel_rows
from lakewright.plans.models.registry import RegisteredModel
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import checkpoint, materialize, new_workspace

MODEL_NAME = "county_density"

# Shrinkage strength: the Sxx (in months squared) at which county and state trends weigh equally, about a year of data.
TREND_PRIOR = 150.0

_OVERALL, _STATE, _COUNTY = range(3)


def _parse_rows_with_density(panel_files: DataFrame) -> DataFrame:
    return parse_panel_rows(panel_files).filter(F.col("density").isNotNull())


def build_county_observations(panel_files: DataFrame) -> DataFrame:
    """Return the ``actual`` density per county and month, with the state and a time-based ``split``."""
    county_months = _parse_rows_with_density(panel_files).groupBy(
        "cfips", "month_start"
    )
    observations = county_months.agg(
        F.avg("density").alias("actual"), F.min("state").alias("state")
    )
    return split_by_time(materialize(observations), "month_start")


def _with_month_index(observations: DataFrame) -> DataFrame:
    return observations.withColumn(
        "time", F.datediff("month_start", F.lit(date(2020, 1, 1))) / (365.25 / 12)
    )


def fit_trends(train_df: DataFrame) -> DataFrame:
    """Fit a linear trend through (centre, level) per county (depth 2), per state (depth 1) and overall (depth 0).

    A state's slope is the pooled within-county slope. Each county's slope is shrunk towards its state's growth rate,
    with stronger shrinkage for shorter histories.
    """
    county_stats = checkpoint(
        _with_month_index(train_df)
        .groupBy("cfips")
        .agg(
            F.min("state").alias("state"),
            F.avg("time").alias("centre"),
            F.avg("actual").alias("level"),
            F.regr_sxx("actual", "time").alias("spread"),
            F.regr_sxy("actual", "time").alias("movement"),
        )
    )
    pooled_trends = rollup(
        county_stats,
        ["state"],
        F.avg("centre").alias("centre"),
        F.avg("level").alias("level"),
        ratio(F.sum("movement"), F.sum("spread") + TREND_PRIOR).alias("slope"),
    )
    state_growth = pooled_trends.filter(F.col("depth") == _STATE).select(
        "state", ratio("slope", "level").alias("growth")
    )
    prior_slope = F.col("level") * F.coalesce("growth", F.lit(0.0))
    slope = (F.col("movement") + TREND_PRIOR * prior_slope) / (
        F.col("spread") + TREND_PRIOR
    )
    county_trends = join_group_aggregates(county_stats, state_growth, ["state"]).select(
        F.lit(_COUNTY).alias("depth"),
        "cfips",
        "state",
        "centre",
        "level",
        slope.alias("slope"),
    )
    return county_trends.unionByName(pooled_trends, allowMissingColumns=True)


def predict_density(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` column from the county trend, falling back to the state trend and then the overall trend."""

    def select_trends(depth: int, alias: str, *keys: str) -> DataFrame:
        return model.filter(F.col("depth") == depth).select(
            *keys, F.struct("centre", "level", "slope").alias(alias)
        )

    trend = F.coalesce(
        "county_line", "state_line", select_trends(_OVERALL, "line").scalar()
    )
    predicted = F.coalesce(
        trend["level"] + trend["slope"] * (F.col("time") - trend["centre"]), F.lit(0.0)
    )
    return (
        _with_month_index(observations)
        .join(select_trends(_COUNTY, "county_line", "cfips"), "cfips", "left")
        .join(select_trends(_STATE, "state_line", "state"), "state", "left")
        .select(*observations.columns, predicted.alias("predicted"))
    )


def county_density_forecast(
    spark: SparkSession, source: str, *, registry: str | None = None
) -> DataFrame:
    """Fit and register a model on the raw panel files, record metrics per split, and forecast the held-out months."""
    observations = build_county_observations(
        bucket_objects(spark, source, "panel", "*.csv")
    )
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    version = registered.versions.replace(
        fit_trends(observations.filter(F.col("split") == "train"))
    ).number
    scored_df = predict_density(observations, registered.versions.read(version))
    for metrics in sorted(
        scored_df.groupBy("split").agg(*regression_errors()).collect()
    ):
        registered.record_evaluation(version, **metrics.asDict())
    return scored_df.filter(F.col("split") != "train").select(
        "cfips", "month_start", "split", "actual", "predicted"
    )


def forecast_error_metrics(
    spark: SparkSession, source: str, *, predictions: DataFrame | None = None
) -> DataFrame:
    """Compute forecast error metrics per month, plus an overall row with a null month.

    ``predictions`` must have the columns cfips, month_start and predicted. It defaults to the naive baseline that a
    model has to beat: each county's value from the previous month.
    """
    actuals = (
        _parse_rows_with_density(bucket_objects(spark, source, "panel", "*.csv"))
        .groupBy("cfips", F.trunc("month_start", "month").alias("month_start"))
        .agg(F.avg("density").alias("actual"))
    )
    if predictions is None:
        county_window = Window.partitionBy("cfips").orderBy(
            F.year("month_start") * 12 + F.month("month_start")
        )
        scored_df = actuals.withColumn(
            "predicted", F.first("actual").over(county_window.rangeBetween(-1, -1))
        )
    else:
        scored_df = actuals.join(
            predictions.select("cfips", "month_start", "predicted"),
            ["cfips", "month_start"],
        )
    return rollup(
        scored_df.filter(F.col("predicted").isNotNull()),
        ["month_start"],
        *regression_errors()
    ).drop("depth")
