"""Convert headerless, delimited table dumps to Parquet. All columns are kept as strings."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import empty_to_null, remove_suffix
from lakewright.session import run_in_parallel
from lakewright.sources import files
from lakewright.sources.commits import store
from lakewright.sources.formats import LOSSLESS_CSV_OPTIONS

logger = logging.getLogger(__name__)

DUMP_SUFFIX = ".dat"
SOURCE_BYTES_PER_FILE = 128 * 2**20


@dataclass(frozen=True)
class DumpLayout:
    """Declared format of a dump. None of these settings are inferred from the data.

    Set ``line_breaks`` if quoted values may span multiple lines. ``crlf`` indicates that records end in CRLF, and only
    applies when ``line_breaks`` is set.
    """

    columns: Sequence[str] | None = None
    separator: str = "|"
    trailing_separator: bool = False
    line_breaks: bool = False
    crlf: bool = False


def _drop_trailing_field(rows: DataFrame) -> DataFrame:
    """Assert that the trailing field is null, then drop it.

    The assertion also prevents column pruning; Spark only validates field counts when it reads every column.
    """
    last_col = rows.columns[-1]
    separator_check = F.assert_true(
        F.col(last_col).isNull(), "a line does not end in the separator"
    )
    return rows.filter(separator_check.isNull()).drop(last_col)


def _apply_column_names(
    rows: DataFrame, columns: Sequence[str] | None, path: str
) -> DataFrame:
    if columns is None:
        logger.warning("no column names are known for %s", path)
    elif len(columns) != len(rows.columns):
        logger.warning(
            "%s has %d columns, but %d names were given",
            path,
            len(rows.columns),
            len(columns),
        )
    else:
        return rows.toDF(*columns)
    return rows


def convert_dump(
    spark: SparkSession,
    path: str,
    output: str,
    layout: DumpLayout,
    bytes_per_file: int = SOURCE_BYTES_PER_FILE,
) -> DataFrame:
    """Overwrite the table at ``output`` with a dump, writing one file per ``bytes_per_file`` of input.

    Empty fields become null. The conversion fails on a line with the wrong field count or an undeclared line break in a
    value. Dumps that declare ``line_breaks`` are read as whole files; all others are splittable, whatever their size.
    """
    options = LOSSLESS_CSV_OPTIONS | (
        {"multiLine": True, "lineSep": "\n"} if layout.line_breaks else {}
    )
    df = spark.read.csv(path, sep=layout.separator, mode="FAILFAST", **options)
    if not df.columns:
        return store(
            df.select(*(F.lit("").alias(name) for name in layout.columns or ["_c0"])),
            output,
        )
    if layout.line_breaks and layout.crlf:
        df = df.withColumn(df.columns[-1], empty_to_null(remove_suffix(df[-1], "\r")))
    df = _apply_column_names(
        _drop_trailing_field(df) if layout.trailing_separator else df,
        layout.columns,
        path,
    )
    return store(
        df.repartition(max(1, files.total_bytes(spark, path) // bytes_per_file)), output
    )


def convert_dumps(
    spark: SparkSession, folder: str, output: str, layouts: Mapping[str, DumpLayout]
) -> dict[str, DataFrame]:
    """Convert each ``NAME.dat`` file or folder under ``folder`` to ``output/NAME``, and return the tables by name."""
    names = [
        name.removesuffix(DUMP_SUFFIX)
        for name in files.list_names(spark, folder)
        if name.endswith(DUMP_SUFFIX)
    ]
    if not names:
        raise FileNotFoundError(f"{folder} holds no {DUMP_SUFFIX} dumps")

    def convert(name: str) -> DataFrame:
        path = files.child_path(folder, name + DUMP_SUFFIX)
        try:
            return convert_dump(
                spark,
                path,
                files.child_path(output, name),
                layouts.get(name, DumpLayout()),
            )
        except Exception as error:
            raise RuntimeError(
                f"could not convert {path}; check its widths and its line_breaks"
            ) from error

    return dict(zip(names, run_in_parallel(spark, convert, names)))
