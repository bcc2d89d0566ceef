"""Incremental ingestion of crawled web pages into a plain-text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.markup import html_to_text
from lakewright.functions.numbers import first_match
from lakewright.functions.text import url_to_object_name
from lakewright.operators.aggregates import first_per_key
from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import spread
from lakewright.sources.commits import CommittedTable
from lakewright.sources.objects import put_objects
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace


def ingest_pages(pages: DataFrame, corpus: str) -> DataFrame:
    """Append pages with new URLs to a corpus and return all of its documents.

    Each page is written as a text object under ``corpus/objects`` and a row in ``corpus/documents``. Existing documents
    are never overwritten, and new pages are deduplicated by object name, keeping the lowest page_id. Pages with no URL
    or no text are listed in ``corpus/quarantine``.
    """
    reject_reason = first_match(
        [
            (F.col("source").isNull(), "no address"),
            (F.col("content").isNull(), "no markup"),
            (F.col("content") == "", "no text"),
        ]
    )
    extracted_df = materialize(
        spread(pages).select(
            url_to_object_name(F.col("url")).alias("source"),
            "page_id",
            html_to_text(F.col("html")).alias("content"),
        )
    )
    rejected_df = extracted_df.filter(reject_reason.isNotNull()).select(
        "page_id", "source", reject_reason.alias("reason")
    )
    documents = CommittedTable(pages.sparkSession, f"{corpus}/documents")
    quarantine = CommittedTable(pages.sparkSession, f"{corpus}/quarantine")
    documents.create(extracted_df.schema)
    quarantine.create(rejected_df.schema)

    deduplicated_df = first_per_key(
        extracted_df.filter(reject_reason.isNull()), ["source"], ["page_id"]
    )
    new_df = filter_new_rows(deduplicated_df, documents.read(), ["source"])
    documents.append(put_objects(new_df, f"{corpus}/objects", "source", "content"))
    quarantine.append(filter_new_rows(rejected_df, quarantine.read(), ["page_id"]))
    return documents.read()


def page_corpus_ingest(
    spark: SparkSession, source: str, *, corpus: str | None = None
) -> DataFrame:
    """Ingest the crawled pages into a corpus as plain-text documents. The load is idempotent."""
    return ingest_pages(
        load_table(spark, source, "pages"), corpus or new_workspace(spark, "corpus")
    )
