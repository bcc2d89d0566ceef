"""File formats configured for lossless write/read round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakewright.sources.commits import CommitLog

_NONCHARACTER = chr(0xFDD0)
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
}

# Use RFC 4180 quoting instead of Spark's backslash escaping, and disable whitespace trimming.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its shared read/write options and any reader-specific options."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to a directory that must not already exist."""
        df.write.save(path, self.source, partitionBy=list(partition_by), **self.options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory with an explicit schema, in the schema's column order. Fails on malformed records."""
        df = spark.read.load(
            path,
            self.source,
            schema,
            mode="FAILFAST",
            **self.options,
            **self.read_options,
        )
        return df.select(*schema.names)


FORMATS = {
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "jsonl": FileFormat("json", _TIMESTAMP_OPTIONS | {"ignoreNullFields": False}),
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if nullValue is
    # non-empty, so it is set to a sentinel with Unicode noncharacters, which do not occur in text meant for interchange.
    "csv": FileFormat(
        "csv",
        _TIMESTAMP_OPTIONS | LOSSLESS_CSV_OPTIONS | {"header": True, "lineSep": "\n"},
        {"multiLine": True, "nullValue": f"{_NONCHARACTER}null{_NONCHARACTER}"},
    ),
}


def export(
    df: DataFrame, root: str, file_format: str, partition_by: Sequence[str] = ()
) -> str:
    """Replace the export at ``root`` with ``df`` and return the directory containing its files."""
    with CommitLog(df.sparkSession, root).publish(
        file_format=file_format, schema=df.schema.jsonValue()
    ) as commit:
        FORMATS[file_format].write(df, commit.folder, partition_by)
    return commit.folder


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest export at ``root`` using the format and schema it was written with."""
    latest_commit = CommitLog(spark, root).get()
    return FORMATS[latest_commit.facts["file_format"]].read(
        spark, latest_commit.folder, StructType.fromJson(latest_commit.facts["schema"])
    )
