"""Chunk documents, books and web pages and store the results. Every chunk key includes its document's key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import once
from lakewright.functions.formatting import zero_pad
from lakewright.functions.markup import html_blocks
from lakewright.functions.text import remove_suffix
from lakewright.operators.chunking import fixed_chunks, paragraphs
from lakewright.operators.layout import spread
from lakewright.sources.commits import read_committed_table, store
from lakewright.sources.formats import export, read_export
from lakewright.sources.objects import (
    bucket_objects,
    fetch_object,
    metadata_field,
    object_text,
    put_objects,
)
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace


def chunk_documents(documents: DataFrame, size: int) -> DataFrame:
    """Return doc_id, zero-based chunk_no and chunk_text for fixed-size chunks that concatenate to the original text."""
    chunk_cols = F.posexplode(fixed_chunks(F.col("text"), size)).alias(
        "chunk_no", "chunk_text"
    )
    return documents.select("doc_id", chunk_cols)


def chunk_fixed(
    spark: SparkSession, source: str, *, size: int = 500, output: str | None = None
) -> DataFrame:
    """Split each document into chunks of ``size`` characters and store them."""
    chunks = chunk_documents(load_table(spark, source, "documents"), size)
    return store(chunks, output or new_workspace(spark, "fixed_chunks"))


def write_paragraphs(books: DataFrame, output: str) -> None:
    """Write each paragraph as an object under ``output/objects``, numbered from 1 within its book.

    ``output/manifest`` lists the objects with author and title, and ``output/undecodable`` lists the books that could
    not be decoded.
    """
    enriched_df = spread(
        books.select("object_name", "metadata", "content")
    ).withColumns(
        {"author": metadata_field("author"), "title": metadata_field("title")}
    )
    paragraph_no = F.col("pos") + 1
    chunk_name = F.format_string(
        "%s_%s.txt",
        remove_suffix(F.col("object_name"), ".txt"),
        zero_pad(paragraph_no, 6),
    )
    chunks = enriched_df.select(
        "object_name", "author", "title", F.posexplode(paragraphs(object_text()))
    ).select(
        "object_name",
        paragraph_no.alias("paragraph_no"),
        chunk_name.alias("chunk_name"),
        "author",
        "title",
        "col",
    )
    store(
        put_objects(chunks, f"{output}/objects", "chunk_name", "col").drop("col"),
        f"{output}/manifest",
    )
    store(
        books.filter(object_text().isNull()).select("object_name"),
        f"{output}/undecodable",
    )


def read_paragraphs(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest and fetch each row's ``chunk_text`` from its object."""
    text = fetch_object(spark, f"{output}/objects", F.col("chunk_name")).cast("string")
    return read_committed_table(spark, f"{output}/manifest").withColumn(
        "chunk_text", text
    )


def chunk_paragraphs(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Split the books in the ``corpus`` bucket into paragraph objects and read them back as a DataFrame."""
    output = output or new_workspace(spark, "paragraphs")
    write_paragraphs(bucket_objects(spark, source, "corpus", "*.txt"), output)
    return read_paragraphs(spark, output)


def page_chunks(pages: DataFrame) -> DataFrame:
    """Return one row per HTML block (heading, paragraph, list item, etc.), with the page's URL and chunk count."""
    return (
        pages.select("page_id", "url", once(html_blocks(F.col("html"))).alias("blocks"))
        .withColumn("chunk_count", F.size("blocks"))
        .select(
            "page_id",
            "url",
            "chunk_count",
            F.posexplode("blocks").alias("chunk_no", "block"),
        )
        .select(
            "page_id",
            "chunk_no",
            "block.element",
            F.col("block.text").alias("chunk_text"),
            "url",
            "chunk_count",
        )
    )


def chunk_page_elements(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Chunk the crawled pages by HTML block element and export the chunks as JSON Lines."""
    output = output or new_workspace(spark, "page_chunks")
    export(page_chunks(spread(load_table(spark, source, "pages"))), output, "jsonl")
    return read_export(spark, output)
