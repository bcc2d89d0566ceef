"""Class probabilities and predictions from a fitted MLlib classifier."""

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from lakewright.functions.vectors import argmax

PREDICTION_SCHEMA = (
    StructType()
    .add("object_name", StringType())
    .add("label", IntegerType())
    .add("predicted", IntegerType())
    .add("probabilities", ArrayType(DoubleType()))
)


def classify(model: Model, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``predicted`` class and all class ``probabilities``. Ties go to the first class."""
    scored_df = model.transform(examples).withColumn(
        "probabilities", vector_to_array(F.col("probability"))
    )
    predicted = argmax(F.col("probabilities")).alias("predicted")
    return scored_df.select(
        *examples.drop("features").columns, predicted, "probabilities"
    )
