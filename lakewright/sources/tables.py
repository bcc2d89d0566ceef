"""Batch and streaming readers for the input tables.

A *source* is either a directory containing one ``NAME.parquet`` file or directory per table, or ``catalog:NAMESPACE``
for tables registered in the session's catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources import files
from lakewright.sources.schemas import TABLE_SCHEMAS

CATALOG_PREFIX = "catalog:"

# Cap the micro-batch size when processing a backlog. Raise maxFileAge because copied files keep their modification
# times, and by default Spark ignores files more than a week older than the newest one.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def load_table(
    spark: SparkSession, source: str, name: str, declared: bool = True
) -> DataFrame:
    """Load a table from a source. Known tables use their declared schema by default, avoiding schema inference."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name])
        if declared and name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{source}/{name}.parquet")


def use_source(spark: SparkSession, source: str) -> None:
    """Make the source's tables available to SQL in this session by unqualified name."""
    if source.startswith(CATALOG_PREFIX):
        spark.catalog.setCurrentDatabase(source.removeprefix(CATALOG_PREFIX))
        return
    for name, _, extension in (
        entry.partition(".") for entry in files.list_names(spark, source)
    ):
        if extension == "parquet":
            load_table(spark, source, name, declared=False).createOrReplaceTempView(
                name
            )


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a known table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if source.startswith(CATALOG_PREFIX):
        return reader.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    # The file stream source rejects a path to a single file, but accepts a glob matching a file or a directory.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{source}/{{{name}.parquet}}")
