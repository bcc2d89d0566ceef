"""Strict parsing of CSV files of any size into valid records and rejected lines.

Spark splits the files into blocks, and column expressions parse each line. Unlike Spark's built-in CSV reader, this one
never skips blank lines or applies lossy casts, and rejected lines keep their text and line number. Files with multiline
quoted fields are also splittable, at the cost of a shuffle; see ``csv_records``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakewright.functions.evaluation import once
from lakewright.functions.numbers import first_match
from lakewright.functions.parsing import parse_lossless
from lakewright.functions.text import empty_to_null, escape_regex, remove_suffix
from lakewright.sources.csv_records import merge_multiline_records
from lakewright.sources.scanned_files import relative_file_path
from lakewright.sources.tables import FILE_STREAM_OPTIONS
from lakewright.sources.workspace import materialize

REJECTS_SCHEMA = "object_name string, line_no bigint, line string, reason string"

_INVALID_UTF8_REASON = "not UTF-8 text"


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for UTF-8 CSV files with LF or CRLF endings and a DDL ``schema`` like ``id bigint, note string``.

    With ``quoted``, fields may be enclosed in double quotes, and embedded quotes are escaped by doubling; backslashes
    are literal. An empty field is null, and a quoted empty field is an empty string. With ``all_or_nothing``, any
    invalid UTF-8 byte rejects the whole file.

    With ``line_breaks``, a quoted field may span lines, and its line endings are preserved. A multiline record takes
    the line number of its first line. If it exceeds ``most_record_bytes``, each of its lines is rejected as too long.
    """

    schema: str
    separator: str = ","
    quoted: bool = True
    header: bool = True
    all_or_nothing: bool = False
    line_breaks: bool = False
    most_record_bytes: int = 16 * 2**20

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        if self.line_breaks and not self.quoted:
            raise ValueError("only quoted fields can hold line breaks")

    @property
    def _field(self) -> str:
        """A regex that matches a field and its trailing separator. The field is the only capture group."""
        sep = escape_regex(self.separator)
        return rf'((?:"[^"]*+")++|(?!")[^{sep}]*+){sep}'

    @property
    def open_line(self) -> str:
        """A regex that matches a line whose last field has an unclosed quote."""
        return rf'\A(?:{self._field})*+(?:"[^"]*+")*+"[^"]*+\z'

    def _fields(self, line: Column) -> Column:
        """Split a line into raw fields, keeping their quotes and stopping at the first incorrectly quoted field."""
        if not self.quoted:
            return F.split(line, escape_regex(self.separator))
        return F.regexp_extract_all(
            F.concat(line, F.lit(self.separator)), F.lit(rf"\G{self._field}"), 1
        )

    def _text(self, field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(F.lit(self.quoted) & field.startswith('"'), unquoted).otherwise(
            empty_to_null(field)
        )

    def parse(
        self, lines_df: DataFrame, known_error: Column | None = None
    ) -> DataFrame:
        """Parse each ``line`` into a typed ``record``, with a ``reason`` if rejected. Only rejects keep their text.

        A non-null ``known_error`` takes precedence over any other rejection reason.
        """
        schema = DataType.fromDDL(self.schema)
        line = F.col("line")
        fields = [
            (F.get("fields", index), column.name, column.dataType)
            for index, column in enumerate(schema)
        ]
        values = (
            parse_lossless(self._text(field), data_type).alias(name)
            for field, name, data_type in fields
        )
        checks = [
            (~F.col("is_text"), _INVALID_UTF8_REASON),
            (
                F.octet_length(F.array_join("fields", self.separator))
                != F.octet_length(line),
                "misplaced quote",
            ),
            (F.array_size("fields") != len(schema), f"expected {len(schema)} fields"),
            *(
                (
                    (field != "") & F.col("record")[name].isNull(),
                    f"{name} is not {data_type.simpleString()}",
                )
                for field, name, data_type in fields
            ),
        ]
        typed_df = lines_df.withColumn("fields", once(self._fields(line))).withColumn(
            "record", once(F.struct(*values))
        )
        validated_df = typed_df.withColumn(
            "reason", F.coalesce(F.lit(known_error), first_match(checks))
        ).drop("fields")
        return validated_df.withColumn(
            "line", F.when(F.col("reason").isNotNull(), line)
        )


def scan_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv", streaming: bool = False
) -> DataFrame:
    """Recursively read the lines of matching files, with each line's ``ending``, ``file`` and ``block`` offset."""
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    return reader.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.is_valid_utf8("value").alias("is_text"),
        remove_suffix(F.make_valid_utf8("value"), "\r").alias("line"),
        F.when(F.col("value").endswith("\r"), "\r\n").otherwise("\n").alias("ending"),
    )


def parse_in_order(lines_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse an unshuffled scan, adding the ``row`` id that ``split_valid_and_rejected`` derives line numbers from."""
    indexed_df = lines_df.withColumn("row", F.monotonically_increasing_id())
    if not csv_format.line_breaks:
        return csv_format.parse(
            indexed_df.drop("ending").withColumn("is_absorbed", F.lit(False))
        )
    merged_df = merge_multiline_records(
        indexed_df, csv_format.open_line, csv_format.most_record_bytes
    )
    size_error = F.when(
        F.col("is_too_long"), f"record of over {csv_format.most_record_bytes} bytes"
    )
    return csv_format.parse(
        merged_df.drop("ending").withColumn("is_absorbed", F.col("line").isNull()),
        size_error,
    )


def split_valid_and_rejected(
    parsed_df: DataFrame, folder: str, csv_format: CsvFormat
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid rows (object_name, 1-based line_no, ``record``) and rejects (``REJECTS_SCHEMA``).

    Line numbers are computed from cumulative per-block line counts, which avoids sorting the lines themselves.
    """
    blocks_df = parsed_df.groupBy("file", "block").agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        F.bool_and("is_text").alias("is_text"),
    )
    file_window = Window.partitionBy("file")
    offset = (
        F.sum("lines").over(file_window.orderBy("block"))
        - F.col("lines")
        - F.col("first_row")
        + 1
    )
    is_bad_file = F.lit(csv_format.all_or_nothing) & ~F.bool_and("is_text").over(
        file_window
    )
    path = relative_file_path(parsed_df.sparkSession, folder, "file").alias(
        "object_name"
    )
    offsets_df = materialize(
        blocks_df.select(
            "file",
            "block",
            path,
            offset.alias("shift"),
            is_bad_file.alias("is_spoiled"),
        )
    )
    lines_df = parsed_df.join(offsets_df, ["file", "block"]).withColumn(
        "line_no", F.col("row") + F.col("shift")
    )

    data_df = lines_df.filter(
        ~F.col("is_spoiled")
        & ~F.col("is_absorbed")
        & (F.col("line_no") > int(csv_format.header))
    )
    bad_files_df = offsets_df.filter("is_spoiled AND block = 0").select(
        "object_name", F.lit(_INVALID_UTF8_REASON).alias("reason")
    )
    rejected_df = data_df.filter(F.col("reason").isNotNull()).select(
        *DataType.fromDDL(REJECTS_SCHEMA).names
    )
    valid_df = data_df.filter(F.col("reason").isNull()).select(
        "object_name", "line_no", "record"
    )
    return valid_df, rejected_df.unionByName(bad_files_df, allowMissingColumns=True)


def read_csv(
    spark: SparkSession, folder: str, csv_format: CsvFormat, pattern: str = "*.csv"
) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files under a directory and return typed rows and rejected lines. Files are scanned only once."""
    parsed_df = materialize(
        parse_in_order(scan_lines(spark, folder, pattern), csv_format)
    )
    valid_df, rejected_df = split_valid_and_rejected(parsed_df, folder, csv_format)
    return valid_df.select("record.*"), rejected_df
