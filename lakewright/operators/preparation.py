"""MLlib pipeline stage that builds a feature vector from raw columns and is saved and loaded with the model.

MLlib's imputer fails on an all-null column, and its target encoder keeps every category on the driver. This stage
stores the per-category means as DataFrames and joins them, so it supports any cardinality.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import finite_or_null
from lakewright.operators.joins import look_up
from lakewright.sources import files
from lakewright.sources.workspace import materialize

FEATURES_COLUMN = "_features"

_MEANS_SCHEMA = "_category string, _mean double"


def number(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return finite_or_null(F.col(col_name).cast("double"))


class FeaturePreprocessor(Estimator):
    """Estimator that fits mean imputation for the ``numbers`` columns and target encoding for ``categories``."""

    def __init__(self, numbers: Sequence[str], categories: Sequence[str], target: str):
        super().__init__()
        self.numbers = numbers
        self.categories = categories
        self.target = target

    def _fit(self, dataset: DataFrame) -> "FittedPreparation":
        def compute_target_means(category_col: str) -> DataFrame:
            grouped = dataset.groupBy(
                F.col(category_col).cast("string").alias("_category")
            )
            return materialize(
                grouped.agg(F.avg(number(self.target)).alias("_mean")).dropna()
            )

        mean_exprs = (
            F.coalesce(F.avg(number(name)), F.lit(0.0))
            for name in [self.target, *self.numbers]
        )
        global_mean, *fill_values = dataset.agg(*mean_exprs).first()
        target_means = {
            category_col: compute_target_means(category_col)
            for category_col in self.categories
        }
        return FittedPreparation(
            dict(zip(self.numbers, fill_values)), global_mean, target_means
        )


class FittedPreparation(Model, MLReadable, MLWritable):
    """Fitted preprocessor that adds ``FEATURES_COLUMN``, transforming each row independently.

    Null and unseen categories are encoded as the ``overall`` target mean.
    """

    def __init__(
        self, fills: Mapping[str, float], overall: float, means: Mapping[str, DataFrame]
    ):
        super().__init__()
        self.fills = fills
        self.overall = overall
        self.means = means

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = (
            F.coalesce(number(name), F.lit(mean)) for name, mean in self.fills.items()
        )
        df = dataset.withColumn(
            FEATURES_COLUMN, F.array(*imputed_cols).cast("array<double>")
        )
        for category_col, means_df in self.means.items():
            joined_df = look_up(
                df.withColumn("_category", F.col(category_col).cast("string")),
                means_df,
                ["_category"],
                "left",
            )
            features = F.array_append(
                FEATURES_COLUMN, F.coalesce("_mean", F.lit(self.overall))
            )
            df = joined_df.withColumn(FEATURES_COLUMN, features).drop(*means_df.columns)
        return df.withColumn(FEATURES_COLUMN, array_to_vector(F.col(FEATURES_COLUMN)))

    def write(self) -> MLWriter:
        """Return the writer that pipelines use to save this stage."""
        return _PreprocessorWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader that pipelines use to load this stage."""
        return _PreprocessorReader()


class _PreprocessorWriter(MLWriter):
    def __init__(self, stage: FittedPreparation):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage, spark = self.stage, self.sparkSession
        DefaultParamsWriter.saveMetadata(stage, path, spark)
        params = {
            "fills": stage.fills,
            "overall": stage.overall,
            "categories": list(stage.means),
        }
        files.create_text(spark, f"{path}/learned.json", json.dumps(params))
        for i, means_df in enumerate(stage.means.values()):
            means_df.write.parquet(f"{path}/means/{i}")


class _PreprocessorReader(MLReader):
    def load(self, path: str) -> FittedPreparation:
        spark = self.sparkSession
        params = json.loads(files.read_text(spark, f"{path}/learned.json"))
        reader = spark.read.schema(_MEANS_SCHEMA)
        target_means = {
            name: reader.parquet(f"{path}/means/{i}")
            for i, name in enumerate(params["categories"])
        }
        return FittedPreparation(params["fills"], params["overall"], target_means)
