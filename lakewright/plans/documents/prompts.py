"""Prompt templates, kept in storage so they can be edited without changing job code."""

from pyspark.sql import SparkSession

from lakewright.sources import files


def get_or_create_template(spark: SparkSession, path: str, default: str) -> str:
    """Return the template at ``path``, creating it from ``default`` if it does not exist."""
    if not files.exists(spark, path):
        files.create_text(spark, path, default)
    return files.read_text(spark, path)
