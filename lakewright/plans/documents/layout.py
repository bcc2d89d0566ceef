"""Layout-aware chunking of PDF and office documents.

Parsers only extract raw content. This module detects reading order, columns, table rows, headers and footers, headings
and paragraphs, using aggregations and windows that are each scoped to a single document.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.functions.text import has_content, strip
from lakewright.operators.layout import spread
from lakewright.operators.python_stages import flat_map_rows
from lakewright.sources.commits import store
from lakewright.sources.formats import export, read_export
from lakewright.sources.objects import metadata_field
from lakewright.sources.office import DRAWING, Parser, TextLine, unpack
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace

LINE_SCHEMA = """
    file_id bigint, object_name string, author string, title string, page_count int, error string, line_no int,
    page_no int, text string, kind string, left double, baseline double, font_size double, box array<double>"""
DOCUMENT_COLUMNS = ["file_id", "object_name", "author", "title", "page_count"]
NO_PARSERS: Mapping[str, Parser] = MappingProxyType({})

# Matches one absolutely positioned string, capturing its font size, left edge, baseline and text.
# Only escaped parentheses and backslashes are supported.
_PDF_TEXT_PATTERN = (
    r"BT /\S+ ([\d.]+) Tf (-?[\d.]+) (-?[\d.]+) Td \(((?:[^\\()]++|\\[\\()])*+)\) Tj ET"
)


@dataclass(frozen=True)
class PageLayout:
    """Thresholds for layout detection.

    ``margin`` is the height of the header and footer bands and ``body_size`` is the maximum font size of body text,
    both in points. ``line_step`` is the maximum baseline spacing within a block, as a multiple of the font size.
    """

    margin: float = 50
    body_size: float = 12
    line_step: float = 1.5


def parse_documents(
    files: DataFrame, parsers: Mapping[str, Parser] = NO_PARSERS
) -> DataFrame:
    """Parse each file into one row per element, recording any failure in ``error``.

    ``parsers`` maps file name suffixes to parsers that override the built-in ones.
    """

    def parse_file(
        file_id: int | None, name: str, author: str, title: str, content: bytes | None
    ) -> Iterator[tuple]:
        parser = parsers.get(next(filter(name.lower().endswith, parsers), None), unpack)
        try:
            lines = list(parser(content or b""))
            page_count = max((line.page for line in lines if line.page), default=None)
            rows = [
                (page_count, None, line_no, *line) for line_no, line in enumerate(lines)
            ]
        except Exception as error:
            rows = [
                (None, f"{type(error).__name__}: {error}", None, *TextLine(None, None))
            ]
        return ((file_id, name, author, title, *row) for row in rows)

    file_id = (
        F.col("file_id")
        if "file_id" in files.columns
        else F.lit(None).cast("bigint").alias("file_id")
    )
    metadata_cols = (metadata_field(name).alias(name) for name in ("author", "title"))
    elements_df = flat_map_rows(
        files.select(file_id, "object_name", *metadata_cols, "content"),
        parse_file,
        LINE_SCHEMA,
    )
    has_unsupported_text = F.regexp_replace("text", _PDF_TEXT_PATTERN, "").rlike(
        r"\b(?:BT|Do)\b"
    )
    unsupported_error = F.when(
        (F.col("kind") == DRAWING) & has_unsupported_text,
        "text drawn in other ways needs a supplied parser",
    )
    return elements_df.withColumn("error", F.coalesce("error", unsupported_error))


def _extract_positioned_text(elements_df: DataFrame) -> DataFrame:
    """Extract positioned text from PDF drawing commands and union it with text already positioned by a parser."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract("command", _PDF_TEXT_PATTERN, group)

    commands = F.explode(F.regexp_extract_all("text", F.lit(_PDF_TEXT_PATTERN), 0))
    numeric_cols = {
        name: extract_group(group).try_cast("double")
        for group, name in enumerate(["font_size", "left", "baseline"], 1)
    }
    commands_df = elements_df.filter(F.col("kind") == DRAWING).withColumn(
        "command", commands
    )
    text_df = commands_df.withColumns(
        numeric_cols | {"text": F.regexp_replace(extract_group(4), r"\\(.)", "$1")}
    ).drop("command")
    return text_df.unionByName(elements_df.filter(F.col("kind").isNull()))


def _concat_in_order(order_col: str, separator: Column) -> Column:
    texts = F.sort_array(F.collect_list(F.struct(order_col, "text")))["text"]
    return F.call_function("array_join", texts, separator).alias("text")


def _group_into_blocks(text_df: DataFrame, layout: PageLayout) -> DataFrame:
    """Group positioned text into blocks in reading order.

    Strings that share a baseline in the same half of a page are treated as a table row.
    """
    font_size = F.col("font_size")
    baseline = F.col("baseline")
    kind = F.col("kind")
    reading_window = Window.partitionBy(*DOCUMENT_COLUMNS).orderBy(
        F.col("band").isNotNull(), "page_no", "is_right", baseline.desc()
    )

    def equals_previous(name: str) -> Column:
        return F.col(name) == F.lag(name).over(reading_window)

    def is_at_most(distance: Column, limit: Column | float) -> Column:
        return F.round(distance - limit, 6) <= 0

    left, bottom, right, top = (F.col("box")[side] for side in range(4))
    band_cases = [
        (is_at_most(top - baseline, layout.margin), "head"),
        (is_at_most(baseline - bottom, layout.margin), "foot"),
    ]
    kind_cases = [
        (F.col("cells") > 1, "table"),
        (font_size > layout.body_size, "heading"),
    ]
    is_close = is_at_most(
        F.lag(baseline).over(reading_window) - baseline, font_size * layout.line_step
    )
    continues_sentence = ~F.lag("text").over(reading_window).endswith(".")
    is_contiguous = F.when(
        equals_previous("page_no") & equals_previous("is_right"), is_close
    ).otherwise(continues_sentence)
    continues_block = (
        F.col("band").isNull()
        & equals_previous("kind")
        & equals_previous("font_size")
        & is_contiguous
    )
    layout_cols = {
        "is_right": F.col("left") >= (left + right) / 2,
        "band": first_match(band_cases),
        "text": strip(F.col("text")),
    }
    return (
        text_df.withColumns(layout_cols)
        .repartition(*DOCUMENT_COLUMNS)
        .groupBy(*DOCUMENT_COLUMNS, "page_no", "is_right", "baseline", "band")
        .agg(
            _concat_in_order("left", F.lit("\t")),
            F.count("*").alias("cells"),
            F.max(font_size).alias("font_size"),
        )
        .withColumn("kind", F.coalesce("band", first_match(kind_cases, "text")))
        .withColumn("starts", F.when(continues_block, 0).otherwise(1))
        .withColumns(
            {
                "line_no": F.sum("starts").over(reading_window),
                "row_no": F.row_number().over(reading_window),
            }
        )
        .groupBy(*DOCUMENT_COLUMNS, "line_no", "kind")
        .agg(
            F.min("page_no").alias("page_no"),
            _concat_in_order("row_no", F.when(kind == "table", "\n").otherwise(" ")),
        )
    )


def layout_chunks(
    elements_df: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Return one chunk per block, with its starting page, ``kind``, section ``heading`` and document metadata.

    For formats without explicit structure, layout is inferred from each page's own dimensions. The left half is read
    before the right. Lines in the top and bottom bands become ``head`` and ``foot`` chunks, which are ordered last so
    that they never split a paragraph. A block ends at a wide gap or a change in font size; a column break ends it only
    after a period. Table cells are separated by tabs and table rows by newlines.
    """
    inferred_blocks_df = _group_into_blocks(
        _extract_positioned_text(elements_df), layout
    )
    blocks_df = (
        elements_df.filter(F.col("kind") != DRAWING)
        .select(*inferred_blocks_df.columns)
        .unionByName(inferred_blocks_df)
    )
    document_window = Window.partitionBy(*DOCUMENT_COLUMNS)
    kind = F.col("kind")
    heading = F.last(F.when(kind == "heading", F.col("text")), ignorenulls=True).over(
        document_window.orderBy("line_no")
    )
    return blocks_df.filter(has_content(F.col("text"))).select(
        *DOCUMENT_COLUMNS,
        (F.row_number().over(document_window.orderBy("line_no")) - 1).alias("chunk_no"),
        "page_no",
        "kind",
        F.col("text").alias("chunk_text"),
        F.when(~kind.isin("head", "foot"), heading).alias("heading"),
        F.count("*").over(document_window).cast("int").alias("chunk_count"),
    )


def write_layout_chunks(
    files: DataFrame,
    output: str,
    parsers: Mapping[str, Parser] = NO_PARSERS,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Split PDF and DOCX files into headings, paragraphs, tables, headers and footers, and write them as JSON Lines.

    Chunks are written to ``output/chunks``. A file that cannot be fully parsed produces no chunks and is recorded with
    its error in ``output/quarantine``.
    """
    elements_df = materialize(parse_documents(files, parsers))
    errors_df = (
        elements_df.filter(F.col("error").isNotNull())
        .groupBy(*DOCUMENT_COLUMNS[:2])
        .agg(F.min("error").alias("error"))
    )
    quarantined_df = store(errors_df, f"{output}/quarantine")
    join_condition = [
        elements_df[name].eqNullSafe(quarantined_df[name])
        for name in DOCUMENT_COLUMNS[:2]
    ]
    export(
        layout_chunks(
            elements_df.join(quarantined_df, join_condition, "left_anti"), layout
        ),
        f"{output}/chunks",
        "jsonl",
    )
    return read_export(files.sparkSession, f"{output}/chunks")


def pdf_layout_chunks(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    parsers: Mapping[str, Parser] = NO_PARSERS,
) -> DataFrame:
    """Chunk the stored PDF and DOCX files by layout and write each chunk as JSON with its author and title."""
    files = spread(load_table(spark, source, "office_files"))
    chunks_df = write_layout_chunks(
        files, output or new_workspace(spark, "layout_chunks"), parsers
    )
    return chunks_df.select(
        "file_id",
        "chunk_no",
        "object_name",
        "kind",
        "chunk_text",
        "page_no",
        "page_count",
    )
