"""A return probability model for sales lines, trained in Python and invoked from SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.naive_bayes import fit_naive_bayes
from lakewright.operators.table_functions import BatchTransform
from lakewright.plans.models.model_table import ModelTable
from lakewright.plans.retail.star import LINE_KEY, StarSchema, in_year
from lakewright.sources.catalog import Namespace

MODEL_NAME = "return_risk"
FEATURES = ("channel", "outlet_sk", "quantity", "promoted")
PREDICTIONS = """
    channel string, order_number bigint, item_sk bigint, returned boolean, return_probability double,
    model_revision int"""


def build_labelled_lines(star: StarSchema, date_filter: Column) -> DataFrame:
    """Return deduplicated sales lines matching ``date_filter``, with their features and a ``returned`` label."""
    promoted = F.col("promo_sk").isNotNull().alias("promoted")
    lines = (
        star.sold(date_filter)
        .select(*LINE_KEY, "outlet_sk", "quantity", promoted)
        .dropDuplicates(LINE_KEY)
    )
    returns = star.returns().select(*LINE_KEY, F.lit(True).alias("returned"))
    return lines.join(returns, LINE_KEY, "left").fillna({"returned": False})


def fit_return_risk(lines: DataFrame) -> BatchTransform:
    """Fit the default return risk model, a naive Bayes classifier over the sales line features."""
    return fit_naive_bayes(lines, FEATURES, "returned", "return_probability")


def sql_model_scoring(
    spark: SparkSession,
    source: str,
    *,
    namespace: Namespace | None = None,
    year: int = 2002,
    fit: Callable[[DataFrame], BatchTransform] = fit_return_risk,
) -> DataFrame:
    """Train and save a return risk model on sales before ``year``, then score that year's sales lines in SQL.

    ``fit`` trains the model on the output of ``build_labelled_lines``. Each run adds a revision to the namespace's
    ``models`` table and appends its predictions, with the actual outcomes, to ``return_predictions``.
    """
    star = StarSchema(spark, source)
    namespace = namespace or Namespace.scratch(spark, "scoring")
    model_table = ModelTable(namespace)
    function_name = f"predict_{namespace.name}"
    revision = model_table.store(
        MODEL_NAME, fit(build_labelled_lines(star, F.col("d_year") < year))
    )
    model_table.register_function(function_name, PREDICTIONS)
    namespace.create("return_predictions", PREDICTIONS, ["model_revision"])
    spark.sql(
        f"""INSERT INTO {namespace.qualified("return_predictions")}
            SELECT * FROM {function_name}(TABLE(SELECT * FROM {{lines}}), '{MODEL_NAME}')""",
        lines=build_labelled_lines(star, in_year(year)),
    )
    return (
        namespace.read("return_predictions")
        .filter(F.col("model_revision") == revision)
        .drop("model_revision")
    )
