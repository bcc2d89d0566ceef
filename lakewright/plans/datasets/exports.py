"""Export a dataset, partitioned by split, in multiple file formats for downstream tools."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.session import run_in_parallel
from lakewright.sources.catalog import Namespace
from lakewright.sources.formats import FORMATS, export, read_export
from lakewright.sources.tables import load_table


def split_by_last_digit(key: str, validation_name: str = "validation") -> Column:
    """Assign an 80/10/10 split that is stable as the dataset grows: keys ending in 0 are test, in 1 validation."""
    digit = F.pmod(key, F.lit(10))
    return first_match([(digit == 0, "test"), (digit == 1, validation_name)], "train")


def export_dataset(
    dataset: DataFrame,
    namespace: Namespace,
    name: str,
    formats: Iterable[str] = FORMATS,
) -> None:
    """Overwrite the ``NAME/FORMAT`` exports under the namespace's location, partitioned by ``split``.

    The ORC export is also registered as the table ``NAME_orc``.
    """

    def write_export(file_format: str) -> None:
        path = export(
            dataset,
            f"{namespace.location}/{name}/{file_format}",
            file_format,
            ["split"],
        )
        if file_format == "orc":
            namespace.drop(f"{name}_orc")
            namespace.create(f"{name}_orc", dataset.schema, ["split"], "orc", path)

    run_in_parallel(dataset.sparkSession, write_export, formats)


def dataset_export_formats(
    spark: SparkSession, source: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Export the documents by split as Parquet, ORC, JSON Lines and CSV, then read back and union the exports."""
    namespace = namespace or Namespace.scratch(spark, "exports")
    split = split_by_last_digit("doc_id").alias("split")
    documents = load_table(spark, source, "documents").select(
        "doc_id", split, "text", "lang"
    )
    export_dataset(documents, namespace, "documents")
    exported_dfs = (
        read_export(spark, f"{namespace.location}/documents/{name}").select(
            F.lit(name).alias("file_format"), "*"
        )
        for name in FORMATS
    )
    return reduce(DataFrame.unionByName, exported_dfs)
