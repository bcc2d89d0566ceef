"""Per-outlet least-squares regression of daily demand on calendar features."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.retail.star import StarSchema, in_year
from lakewright.sources.catalog import identifier
from lakewright.sources.commits import store
from lakewright.sources.workspace import checkpoint, new_workspace

MODEL_NAME = "daily_demand"

# Coefficient name -> SQL expression for its calendar feature.
FEATURES = {
    "intercept": "1",
    "per_month": "d_moy",
    "per_day_of_month": "d_dom",
    "per_weekday": "d_dow",
    "per_holiday": "IF(d_holiday = 'Y', 1, 0)",
}


def fit_demand(demand: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit one row of coefficients per outlet over all days in ``calendar``. Days missing from ``demand`` count as 0.

    All outlets share the calendar, so the normal matrix (X'X) is inverted only once. Zero-demand days contribute
    nothing to an outlet's right-hand side (X'y), which avoids a cross join of outlets and days.
    """
    features = [F.expr(sql).cast("double") for sql in FEATURES.values()]
    cross_products = calendar.agg(
        *(F.sum(left * right) for left in features for right in features)
    ).first()
    normal_matrix = np.array([value or 0.0 for value in cross_products]).reshape(
        len(features), -1
    )
    rhs_terms = [
        F.coalesce(F.sum(F.when(F.col("fitted"), x * F.col("demand"))), F.lit(0.0))
        for x in features
    ]

    def compute_coefficient(weights: np.ndarray) -> Column:
        return sum(term * float(weight) for term, weight in zip(rhs_terms, weights))

    coefficients = map(
        compute_coefficient, np.linalg.pinv(normal_matrix, hermitian=True)
    )
    return (
        demand.join(calendar.withColumn("fitted", F.lit(True)), "date_sk", "left")
        .groupBy("outlet_sk")
        .agg(*(value.alias(name) for value, name in zip(coefficients, FEATURES)))
    )


def register_sql_function(
    registered: RegisteredModel,
    name: str = "predict_demand",
    version: int | None = None,
) -> None:
    """Register the model as the session-scoped SQL function ``name(outlet_sk, d_moy, d_dom, d_dow, d_holiday)``.

    Spark inlines the function as a join to the stored coefficients, so scoring runs entirely in the JVM.
    """
    registered.versions.read(version).createOrReplaceTempView(
        f"{identifier(name)}_model"
    )
    terms = " + ".join(
        f"fitted.{coefficient} * {sql}" for coefficient, sql in FEATURES.items()
    )
    day_args = "d_moy, d_dom, d_dow, d_holiday"
    create_sql = "CREATE OR REPLACE TEMPORARY FUNCTION"
    day_params = "d_moy INT, d_dom INT, d_dow INT, d_holiday STRING"
    model_schema = ", ".join(f"{coefficient}: DOUBLE" for coefficient in FEATURES)
    model_sql = f"SELECT any_value(struct({', '.join(FEATURES)})) FROM {name}_model WHERE outlet_sk = outlet"
    registered.spark.sql(
        f"{create_sql} {name}_line(fitted STRUCT<{model_schema}>, {day_params}) RETURN {terms}"
    )
    registered.spark.sql(
        f"{create_sql} {name}(outlet BIGINT, {day_params}) RETURN {name}_line(({model_sql}), {day_args})"
    )


def daily_demand_regression(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    first_year: int = 1998,
    test_year: int = 2002,
) -> DataFrame:
    """Fit and register per-outlet models on the years before ``test_year``, then score each day of that year in SQL.

    Predictions are stored with the actual demand and each outlet's mean squared error.
    """
    star = StarSchema(spark, source)
    demand = checkpoint(
        star.sales()
        .filter(F.col("outlet_sk").isNotNull())
        .groupBy("outlet_sk", F.col("sold_date_sk").alias("date_sk"))
        .agg(F.sum("quantity").alias("demand"))
    )
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    version = registered.versions.replace(
        fit_demand(demand, star.calendar.filter(in_year(first_year, test_year - 1)))
    )
    register_sql_function(registered, version=version.number)

    day_struct = F.struct("date_sk", "d_moy", "d_dom", "d_dow", "d_holiday")
    test_days = (
        star.calendar.filter(in_year(test_year))
        .agg(F.collect_list(day_struct))
        .scalar()
    )
    squared_error = (F.col("actual") - F.col("predicted")) ** 2
    predictions = (
        demand.select("outlet_sk")
        .distinct()
        .withColumn("days", test_days)
        .select("outlet_sk", F.inline("days"))
        .join(demand, ["outlet_sk", "date_sk"], "left")
        .selectExpr(
            "outlet_sk",
            "date_sk",
            "coalesce(demand, 0) AS actual",
            "predict_demand(outlet_sk, d_moy, d_dom, d_dow, d_holiday) AS predicted",
        )
        .withColumn("mse", F.avg(squared_error).over(Window.partitionBy("outlet_sk")))
    )
    return store(predictions, f"{registered.folder}/predictions/{version.number}")
