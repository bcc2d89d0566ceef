"""A model registry that tracks parameters, training history and evaluations by model name and version."""

from typing import Any

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from lakewright.sources import files
from lakewright.sources.commits import CommitLog, CommittedTable


class RegisteredModel:
    """A named model in a registry folder, with versions numbered from 1.

    A version is either a saved MLlib model or, when the model size scales with the data, a table of coefficients.
    """

    def __init__(self, spark: SparkSession, registry: str, name: str):
        self.spark = spark
        self.folder = files.child_path(registry, name)
        self.versions = CommittedTable(spark, f"{self.folder}/versions")

    def register(self, model: MLWritable, **metadata: Any) -> int:
        """Save an MLlib model and its training metadata as a new version, and return the version number."""
        with self.versions.publish(**metadata) as commit:
            model.save(commit.folder)
        return commit.number

    def load(self, model_class: type[MLReadable], version: int | None = None) -> Any:
        """Load the MLlib model for a version, defaulting to the latest."""
        return model_class.load(self.versions.get(version).folder)

    def record_evaluation(self, version: int, split: str, **scores: Any) -> None:
        """Record a version's evaluation metrics for a dataset split."""
        CommitLog(self.spark, f"{self.folder}/evaluations").record(
            version=version, split=split, **scores
        )

    def evaluations(self) -> list[dict]:
        """Return all recorded evaluations, oldest first."""
        return [
            commit.facts
            for commit in CommitLog(self.spark, f"{self.folder}/evaluations").commits()
        ]
