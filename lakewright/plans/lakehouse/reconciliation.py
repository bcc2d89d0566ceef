"""Reconcile two tables, keeping unmatched rows from both sides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.operators.full_join import full_join
from lakewright.plans.retail.star import LINE_KEY, StarSchema


def sales_return_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Full outer join sales lines to returns and assign each row a reconciliation ``status``.

    The status is the first match among: not returned, no sale, more than sold, other customer and returned. Duplicate
    lines are preserved.
    """
    star = StarSchema(spark, source)
    sales = star.sales().select(*LINE_KEY, "customer_sk", "quantity", "net_paid")
    returns = star.returns().select(
        *LINE_KEY, "customer_sk", "return_quantity", "return_amt"
    )
    status_rules = [
        (F.col("status") == "left", "not returned"),
        (F.col("status") == "right", "no sale"),
        (F.col("return_quantity") > F.col("quantity"), "more than sold"),
        (
            F.col("buying_customer_sk") != F.col("returning_customer_sk"),
            "other customer",
        ),
    ]
    joined = full_join(
        sales, returns, LINE_KEY, ("buying_", "returning_"), indicator="status"
    )
    return joined.withColumn("status", first_match(status_rules, "returned"))
