"""Regression with categorical embeddings: training with validation, embedding storage and inference."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.operators.factorization import (
    FactorizationMachine,
    Training,
    train,
    untrained,
)
from lakewright.operators.metrics import regression_errors
from lakewright.operators.preparation import number
from lakewright.plans.models.density import build_county_observations
from lakewright.plans.models.pipelines import Recipe
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.retail.star import LINE_KEY, StarSchema
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

LINE_REVENUE_SPEC = Recipe(
    "ext_sales_price", ("quantity",), ("item_sk", "outlet_sk", "channel")
)
COUNTY_DENSITY_SPEC = Recipe("actual", ("day",), ("cfips", "state"))


def _compute_error_metrics(
    model: FactorizationMachine, df: DataFrame
) -> dict[str, float | None]:
    """Compute the training MSE and the validation MSE and MAE in a single pass."""
    scored_df = model.transform(df.filter(F.col("split").isin("train", "validation")))
    metrics_df = (
        scored_df.withColumn("actual", number(model.target))
        .groupBy("split")
        .agg(*regression_errors())
    )
    metrics_by_split = {row.split: row.asDict() for row in metrics_df.collect()}
    train_metrics = metrics_by_split.get("train", {})
    val_metrics = metrics_by_split.get("validation", {})
    return {
        "train_loss": train_metrics.get("mse"),
        **{f"validation_{name}": val_metrics.get(name) for name in ("mse", "mae")},
    }


def train_embedding_model(
    df: DataFrame, spec: Recipe, registered: RegisteredModel, config: Training
) -> int:
    """Fit a model on the train split, register it, and return its version number.

    The model is stored as an embedding table keyed by feature and value. Its ``history`` metadata holds the training
    and validation errors for each epoch. The validation split does not affect the model.
    """
    train_df = df.filter((F.col("split") == "train") & number(spec.target).isNotNull())
    history = []
    model = untrained(train_df, spec.categories, spec.numbers, spec.target, config)
    for epoch, model in enumerate(train(model, train_df, config), 1):
        history.append({"epoch": epoch, **_compute_error_metrics(model, df)})
        logger.info("%s", history[-1])
    model_params = {
        "scales": model.scales,
        "categories": list(model.categories),
        "numbers": model.numbers,
    }
    metadata = {
        "target": spec.target,
        "inputs": spec.inputs,
        "training": asdict(config),
        "history": history,
    }
    return registered.versions.replace(
        model.table(), ["feature"], **model_params, **metadata
    ).number


def load_vector_model(
    registered: RegisteredModel, version: int | None = None
) -> FactorizationMachine:
    """Load a registered model version, defaulting to the latest."""
    commit = registered.versions.get(version)
    metadata = commit.facts
    weights = F.array_prepend("vector", F.col("bias")).alias("weights")
    weights_df = registered.versions.read(commit.number).select(
        "feature", "value", weights
    )
    embeddings = {
        name: weights_df.filter(F.col("feature") == name).drop("feature")
        for name in metadata["categories"]
    }
    vector_size = metadata["training"]["vector_size"]
    return FactorizationMachine(
        metadata["target"],
        vector_size,
        metadata["scales"],
        embeddings,
        metadata["numbers"],
    )


def predict_held_out(
    df: DataFrame, spec: Recipe, registered: RegisteredModel, config: Training
) -> DataFrame:
    """Train, register and reload a model, then return the held-out rows with ``actual`` and ``predicted`` columns.

    If the train split is empty, no model is registered and the result is empty.
    """
    held_out_df = df.filter(F.col("split") != "train").withColumn(
        "actual", F.col(spec.target).cast("double")
    )
    if df.filter(F.col("split") == "train").isEmpty():
        return held_out_df.withColumn("predicted", F.col("actual")).filter(F.lit(False))
    return load_vector_model(
        registered, train_embedding_model(df, spec, registered, config)
    ).transform(held_out_df)


def category_vector_regression(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    validation_year: int = 2001,
    epochs: int = Training.epochs,
    learning_rate: float = Training.learning_rate,
    vector_size: int = Training.vector_size,
) -> DataFrame:
    """Fit line item revenue on quantity, item, outlet and channel, and predict it for the held-out years.

    Years before ``validation_year`` form the train split and years after it the test split. Lines are deduplicated.
    """
    year = F.col("d_year")
    split = first_match(
        [(year < validation_year, "train"), (year == validation_year, "validation")],
        "test",
    )
    sales = (
        StarSchema(spark, source).sold().dropna(subset=["quantity", "ext_sales_price"])
    )
    lines = sales.select(
        *LINE_KEY, "outlet_sk", "quantity", "ext_sales_price", year
    ).dropDuplicates(LINE_KEY)
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), "line_revenue"
    )
    df = materialize(lines.withColumn("split", split))
    config = Training(epochs, learning_rate, vector_size)
    predictions = predict_held_out(df, LINE_REVENUE_SPEC, registered, config)
    return predictions.select(
        "channel", "order_number", "item_sk", "split", "actual", "predicted"
    )


def county_vector_forecast(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    epochs: int = Training.epochs,
    learning_rate: float = Training.learning_rate,
    vector_size: int = Training.vector_size,
) -> DataFrame:
    """Learn county and state embeddings from the density panel and use them to forecast the held-out months."""
    observations = build_county_observations(
        bucket_objects(spark, source, "panel", "*.csv")
    )
    df = materialize(observations.withColumn("day", F.unix_date("month_start")))
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), "county_vectors"
    )
    predictions = predict_held_out(
        df,
        COUNTY_DENSITY_SPEC,
        registered,
        Training(epochs, learning_rate, vector_size),
    )
    return predictions.select("cfips", "month_start", "split", "actual", "predicted")
