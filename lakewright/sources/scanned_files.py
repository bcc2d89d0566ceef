"""Source file path expressions, and predicates that Spark uses to prune its file listing before opening any file.

Spark re-evaluates these predicates for every row it reads, so the directory predicates avoid regular expressions.
"""

from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import percent_decode
from lakewright.sources import files


def _bytes_literal(text: str) -> str:
    return f"X'{text.encode().hex()}'"


def _folder_sql(relative_to: str | None) -> str:
    path = "_metadata.file_path"
    name_length = f"length(substring_index({path}, '/', -1))"
    if relative_to is None:
        return f"left({path}, length({path}) - {name_length} - 1)"
    relative_path = (
        f"substring_index({path}, string({_bytes_literal(f'/{relative_to}/')}), -1)"
    )
    return f"left({relative_path}, length({relative_path}) - {name_length})"


def file_folder(relative_to: str | None = None) -> Column:
    """Return the URI of the file's directory, or its path from the ancestor named ``relative_to``, e.g. ``day=1/``."""
    return F.expr(_folder_sql(relative_to))


def is_in_folders(folders: Collection[str], relative_to: str | None = None) -> Column:
    """Return whether ``file_folder`` is one of ``folders``.

    A table can have thousands of directories, so they are sent to Spark as a single SQL expression. ``isin`` would make
    several Py4J calls per value.
    """
    if not folders:
        return F.lit(False)
    return F.expr(
        f"binary({_folder_sql(relative_to)}) IN ({', '.join(map(_bytes_literal, folders))})"
    )


def relative_file_path(
    spark: SparkSession, root: str, uri: str = "_metadata.file_path"
) -> Column:
    """Return the file's percent-decoded path relative to the scanned directory ``root``."""
    root_path = unquote(urlsplit(files.as_uri(spark, root)).path).rstrip("/")
    path = percent_decode(F.regexp_replace(uri, r"\A[^:/]++:(?://[^/]*+)?", ""))
    return F.substr(path, F.lit(len(root_path) + 2))


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the partition values and ``_metadata`` of each file a plain scan would read, without opening any.

    This reuses the scan's file index with the binary file format, so it supports custom partition locations and avoids
    a second listing. Filters on the scan are not applied.
    """
    spark = scan_df.sparkSession
    relation = (
        scan_df._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    )
    binary_format = (
        spark._jvm.org.apache.spark.sql.execution.datasources.binaryfile.BinaryFileFormat
    )
    relation_args = (
        relation.location(),
        relation.partitionSchema(),
        binary_format.schema(),
        spark._jvm.scala.Option.empty(),
    )
    binary_relation = relation.copy(
        *relation_args, binary_format(), relation.options(), spark._jsparkSession
    )
    return DataFrame(
        spark._jsparkSession.baseRelationToDataFrame(binary_relation), spark
    )
