"""Parse unquoted CSV objects into typed records.

Spark's CSV reader provides no line numbers, silently replaces invalid bytes and skips blank lines. Loads that must
account for every line of every object split the text themselves, without leaving the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import once
from lakewright.functions.parsing import parse_as
from lakewright.sources.objects import object_text, explode_lines


@dataclass(frozen=True)
class CsvLayout:
    """Column names and Spark types for UTF-8 CSV files with one header line and no quoting."""

    columns: Mapping[str, str]

    def lines(self, objects_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return one row per line after the header, with object_name, line_no, line and ``fields``."""
        return self.with_fields(
            explode_lines(objects_df, object_text(), "object_name", *extra_cols).filter(
                F.col("line_no") > 1
            )
        )

    @staticmethod
    def with_fields(lines_df: DataFrame) -> DataFrame:
        """Add a ``fields`` array column by splitting ``line`` on commas."""
        return lines_df.withColumn("fields", once(F.split("line", ",")))

    @property
    def fits(self) -> Column:
        """Whether a line has the declared number of fields."""
        return F.size("fields") == len(self.columns)

    def field(self, name: str) -> Column:
        """Return the raw text of the named field."""
        return F.get("fields", list(self.columns).index(name))

    def value(self, name: str) -> Column:
        """Parse the named field as its declared type, returning null if it is empty or invalid."""
        return parse_as(self.field(name), self.columns[name])

    def records(self, objects_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Parse lines with the expected field count into object_name, ``extra_cols``, line_no and typed columns."""
        lines_df = self.lines(objects_df, *extra_cols).filter(self.fits)
        typed_struct = once(
            F.struct(*(self.value(name).alias(name) for name in self.columns))
        )
        return lines_df.withColumn("_typed", typed_struct).select(
            *lines_df.columns[:-2], "_typed.*"
        )

    def rejects(
        self, objects_df: DataFrame, extra_reason: Column | None = None
    ) -> DataFrame:
        """Return lines with the wrong field count or a non-null ``extra_reason``: object_name, line_no, line, reason.

        An object that is not UTF-8 text produces a single row with null line_no and line.
        """
        # Give non-text objects a placeholder header and line, so a single pass finds both bad objects and bad lines.
        is_text = object_text().isNotNull()
        content = F.when(is_text, F.col("content")).otherwise(F.lit(b"\n\n"))
        lines_df = self.lines(
            objects_df.withColumns({"is_text": is_text, "content": content}), "is_text"
        )
        reason = (
            F.when(~F.col("is_text"), "not UTF-8 text")
            .when(~self.fits, f"expected {len(self.columns)} fields")
            .otherwise(extra_reason)
        )
        return lines_df.select(
            "object_name",
            *(
                F.when(F.col("is_text"), F.col(name)).alias(name)
                for name in ("line_no", "line")
            ),
            reason.alias("reason"),
        ).filter(F.col("reason").isNotNull())
