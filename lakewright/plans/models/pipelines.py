"""ML pipelines that bundle fitted feature preprocessing with a model, so registered versions can score raw rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.preparation import (
    FEATURES_COLUMN,
    FeaturePreprocessor,
    number,
)
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.retail.star import LINE_KEY, StarSchema, in_year
from lakewright.session import run_in_parallel, create_small_df
from lakewright.sources.commits import store
from lakewright.sources.workspace import materialize, new_workspace

MODEL_NAME = "line_profit"

_PREDICTIONS_SCHEMA = "model_version int, channel string, order_number bigint, item_sk bigint, actual double, predicted double"


@dataclass(frozen=True)
class Recipe:
    """A ``target`` column and the raw numeric and categorical columns used to predict it."""

    target: str
    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return [*self.numbers, *self.categories]


PROFIT_FEATURE_SPECS = (
    Recipe("net_profit", ("quantity", "sales_price", "wholesale_cost")),
    Recipe(
        "net_profit",
        ("ext_sales_price", "ext_discount_amt", "coupon_amt"),
        ("outlet_sk",),
    ),
)


def fit_pipeline(
    train_df: DataFrame, spec: Recipe, regressor: Estimator | None = None
) -> PipelineModel:
    """Fit the preprocessor and an MLlib regressor on rows with a non-null target. At least one such row is required.

    The default regressor is least squares with the normal equation solver. If the features are collinear, it solves
    the normal equations iteratively, without further passes over the data.
    """
    regressor = regressor or LinearRegression(solver="normal", tol=1e-15, maxIter=1000)
    column_params = {
        "featuresCol": FEATURES_COLUMN,
        "labelCol": spec.target,
        "predictionCol": "predicted",
    }
    stages = [
        FeaturePreprocessor(spec.numbers, spec.categories, spec.target),
        regressor.copy().setParams(**column_params),
    ]
    labelled_df = train_df.withColumn(spec.target, number(spec.target)).dropna(
        subset=[spec.target]
    )
    return Pipeline(stages=stages).fit(labelled_df)


def register_pipeline(
    registered: RegisteredModel, pipeline: PipelineModel, spec: Recipe
) -> int:
    """Register the fitted pipeline as a new model version and return the version number."""
    return registered.register(pipeline, target=spec.target, inputs=spec.inputs)


def list_versions(registered: RegisteredModel) -> DataFrame:
    """Return one row per ``version``, with its ``target`` and required ``inputs``."""
    rows = [
        (commit.number, commit.facts.get("target"), commit.facts.get("inputs"))
        for commit in registered.versions.commits()
    ]
    return create_small_df(
        registered.spark, rows, "version int, target string, inputs array<string>"
    )


def load_pipeline(
    registered: RegisteredModel, version: int | None = None
) -> PipelineModel:
    """Load a registered pipeline version, defaulting to the latest."""
    return registered.load(PipelineModel, version)


def score_rows(
    df: DataFrame,
    registered: RegisteredModel,
    version: int | None = None,
    load_model: Callable = load_pipeline,
) -> DataFrame:
    """Add ``model_version``, ``actual`` and ``predicted`` to raw rows. ``actual`` is null if the target column is absent.

    Uses the latest version by default. Raises if the model or version is unknown, or if an input column is missing.
    For models that are not saved pipelines, pass a ``load_model`` that returns an object with a ``transform`` method.
    """
    commit = registered.versions.get(version)
    if missing_columns := [
        name for name in commit.facts["inputs"] if name not in df.columns
    ]:
        raise ValueError(
            f"version {commit.number} needs the columns {', '.join(missing_columns)}"
        )
    actual = (
        F.col(commit.facts["target"])
        if commit.facts["target"] in df.columns
        else F.lit(None)
    )
    annotated_df = df.withColumns(
        {"model_version": F.lit(commit.number), "actual": actual.cast("double")}
    )
    return (
        load_model(registered, commit.number)
        .transform(annotated_df.drop("predicted"))
        .drop(FEATURES_COLUMN)
    )


def versioned_model_scoring(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    year: int = 2002,
    feature_specs: Sequence[Recipe] = PROFIT_FEATURE_SPECS,
) -> DataFrame:
    """Register one version of the line profit model per feature spec, and score a year's raw sales lines with each.

    Each version is trained on deduplicated sales lines from prior years. Predictions are saved alongside the actuals.
    """
    star = StarSchema(spark, source)
    registry = registry or new_workspace(spark, "models")
    columns = dict.fromkeys(
        [
            *LINE_KEY,
            *(name for spec in feature_specs for name in (*spec.inputs, spec.target)),
        ]
    )

    def load_lines(date_filter: Column) -> DataFrame:
        return materialize(
            star.sold(date_filter).select(*columns).dropDuplicates(LINE_KEY)
        )

    train_df, scoring_df = run_in_parallel(
        spark, load_lines, [F.col("d_year") < year, in_year(year)]
    )
    has_examples = train_df.agg(
        *(F.count(spec.target) > 0 for spec in feature_specs)
    ).first()
    feature_specs = [
        spec for spec, is_trainable in zip(feature_specs, has_examples) if is_trainable
    ]
    registered = RegisteredModel(spark, registry, MODEL_NAME)
    pipelines = run_in_parallel(
        spark, lambda spec: fit_pipeline(train_df, spec), feature_specs
    )
    versions = [
        register_pipeline(registered, *pair) for pair in zip(pipelines, feature_specs)
    ]

    empty_df = create_small_df(spark, [], _PREDICTIONS_SCHEMA)
    scored_dfs = run_in_parallel(
        spark,
        lambda version: score_rows(scoring_df, registered, version).select(
            empty_df.columns
        ),
        versions,
    )
    return store(
        reduce(DataFrame.union, scored_dfs, empty_df),
        f"{registered.folder}/predictions",
    )
