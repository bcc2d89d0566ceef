"""Model evaluation metrics. Each aggregates the predictions once, then operates on one row per class or group."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.operators.aggregates import rollup
from lakewright.session import create_small_df


def _ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    return F.coalesce(ratio(dividend, divisor), F.lit(0.0))


def regression_errors(
    actual: str = "actual", predicted: str = "predicted"
) -> list[Column]:
    """Return aggregate expressions for the row count (``pairs``), MSE, MAE and SMAPE."""
    abs_error = F.abs(F.col(actual) - F.col(predicted))
    return [
        F.count("*").alias("pairs"),
        F.avg(abs_error * abs_error).alias("mse"),
        F.avg(abs_error).alias("mae"),
        F.avg(_ratio_or_zero(200 * abs_error, F.col(actual) + F.abs(predicted))).alias(
            "smape"
        ),
    ]


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Compute support, predicted_count, correct, recall and f1 for each class in ``label`` or ``predicted``.

    A summary row with a null label holds the totals, the accuracy in its recall column, and the support-weighted f1.
    """
    counts_df = predictions_df.groupBy("label", "predicted").agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_true_label = F.col("role") == "label"
    class_counts_df = (
        counts_df.withColumn("is_right", F.col("label") == F.col("predicted"))
        .unpivot(["rows", "is_right"], ["label", "predicted"], "role", "class")
        .groupBy(F.col("class").alias("label"))
        .agg(
            count_rows_where(is_true_label).alias("support"),
            count_rows_where(~is_true_label).alias("predicted_count"),
            count_rows_where(is_true_label & F.col("is_right")).alias("correct"),
        )
    )
    f1 = ratio(2 * F.col("correct"), F.col("support") + F.col("predicted_count"))
    return rollup(
        class_counts_df,
        ["label"],
        *(
            F.sum(name).alias(name)
            for name in ("support", "predicted_count", "correct")
        ),
        _ratio_or_zero(F.sum("correct"), F.sum("support")).alias("recall"),
        _ratio_or_zero(F.sum(f1 * F.col("support")), F.sum("support")).alias("f1"),
    ).drop("depth")


def compute_overall_metrics(predictions_df: DataFrame) -> dict:
    """Compute total, correct, incorrect, accuracy and weighted_f1 over the labeled rows."""
    report_df = classification_report(predictions_df.filter(F.col("label").isNotNull()))
    overall = report_df.filter(F.col("label").isNull()).first()
    if overall is None:
        return {
            "total": 0,
            "correct": 0,
            "incorrect": 0,
            "accuracy": None,
            "weighted_f1": None,
        }
    return {
        "total": overall.support,
        "correct": overall.correct,
        "incorrect": overall.support - overall.correct,
        "accuracy": overall.recall,
        "weighted_f1": overall.f1,
    }


def confusion_matrix(predictions_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Return the record count and share of the true class for each (true, predicted) pair, including empty cells."""
    keys = ["true_label", "predicted_label"]
    label_pairs_df = create_small_df(
        predictions_df.sparkSession,
        product(classes, classes),
        "true_label int, predicted_label int",
    )
    counts_df = (
        predictions_df.groupBy("label", "predicted").count().toDF(*keys, "records")
    )
    return (
        label_pairs_df.join(counts_df, keys, "left")
        .fillna({"records": 0})
        .select(
            *keys,
            F.sum("records").over(Window.partitionBy("true_label")).alias("support"),
            "records",
        )
        .withColumn("share", _ratio_or_zero("records", "support"))
    )
