"""Experiment versioning: store data splits, parameters and a model together under a tag."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.plans.datasets.exports import split_by_last_digit
from lakewright.sources import files
from lakewright.sources.commits import CommitLog
from lakewright.sources.formats import FORMATS
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

# Maps each version tag of the document classifier to its target column and hyperparameters.
VERSIONS = {
    "v1": ("quality", {"epochs": 5, "lr": 0.01, "batch_size": 50}),
    "v2": ("toxic", {"epochs": 5, "lr": 0.001, "batch_size": 50}),
}


@dataclass(frozen=True)
class ExperimentVersion:
    """The data, parameters and model file saved under one tag."""

    data: DataFrame
    parameters: dict
    model_file: str | None


class Experiment:
    """A named experiment stored under a root directory. Saving one tag does not affect the others."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.folder = files.child_path(root, name)

    def _log(self, tag: str) -> CommitLog:
        return CommitLog(self.spark, files.child_path(self.folder, tag))

    def save(
        self,
        tag: str,
        data: DataFrame,
        parameters: Mapping,
        model_file: str | None = None,
    ) -> None:
        """Save the data partitioned by ``split``, the parameters as JSON, and a copy of the model file if given."""
        with self._log(tag).publish(
            schema=data.schema.jsonValue(), has_model=model_file is not None
        ) as commit:
            FORMATS["parquet"].write(data, f"{commit.folder}/data", ["split"])
            files.create_text(
                self.spark,
                f"{commit.folder}/parameters.json",
                json.dumps(dict(parameters), indent=1),
            )
            if model_file is not None:
                files.copy_file(self.spark, model_file, f"{commit.folder}/model")

    def tags(self) -> list[str]:
        """Return the committed tags, sorted by name."""
        return [
            tag
            for tag in files.list_names(self.spark, self.folder)
            if self._log(tag).exists()
        ]

    def load(self, tag: str) -> ExperimentVersion:
        """Load the latest version saved under a tag."""
        commit = self._log(tag).get()
        return ExperimentVersion(
            FORMATS["parquet"].read(
                self.spark,
                f"{commit.folder}/data",
                StructType.fromJson(commit.facts["schema"]),
            ),
            json.loads(files.read_text(self.spark, f"{commit.folder}/parameters.json")),
            f"{commit.folder}/model" if commit.facts["has_model"] else None,
        )


def experiment_versioning(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Save each version of the document classifier's training set, then load them by tag and return their union."""
    experiment = Experiment(
        spark, output or new_workspace(spark, "experiments"), "document_classifier"
    )
    labelled_df = load_table(spark, source, "documents").join(
        load_table(spark, source, "labels"), "doc_id"
    )
    split = split_by_last_digit("doc_id", "valid").alias("split")
    for tag, (target, parameters) in VERSIONS.items():
        data = labelled_df.select(
            "doc_id", split, "text", F.col(target).alias("target")
        )
        experiment.save(tag, data, parameters, (model_files or {}).get(tag))

    def load_version(tag: str) -> DataFrame:
        version = experiment.load(tag)
        parameter_cols = (
            F.lit(value).alias(name) for name, value in version.parameters.items()
        )
        return version.data.select(
            F.lit(tag).alias("version_tag"), "*", *parameter_cols
        )

    return reduce(
        DataFrame.unionByName,
        (load_version(tag) for tag in experiment.tags() if tag in VERSIONS),
    )
