"""Document summarization using a stored prompt template and a pluggable language model."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import fill_template
from lakewright.functions.text import has_content
from lakewright.operators.generation import (
    LanguageModel,
    generate,
    load_extractive_model,
)
from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import spread
from lakewright.plans.documents.prompts import get_or_create_template
from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

logger = logging.getLogger(__name__)

SUMMARY_TEMPLATE = "Give the gist and the main points of document {doc_id}.\n\n{text}"


def summarize_documents(
    documents: DataFrame, output: str, load_model: Callable[[], LanguageModel]
) -> DataFrame:
    """Incrementally summarize non-blank documents and return all stored summaries plus this run's ``error`` rows.

    Each document's full text is substituted into the template at ``output/prompt.txt``. Responses and errors are
    appended to ``output/replies``, so later runs call the model only for new and previously failed documents.
    """
    spark = documents.sparkSession
    template = get_or_create_template(spark, f"{output}/prompt.txt", SUMMARY_TEMPLATE)
    prompt = fill_template(template, {"doc_id": F.col("doc_id"), "text": F.col("text")})
    replies_table = CommittedTable(spark, f"{output}/replies")
    is_success = F.col("error").isNull()

    pending_df = documents.select("doc_id", "text").filter(has_content(F.col("text")))
    if replies_table.exists():
        pending_df = filter_new_rows(
            pending_df, replies_table.read().filter(is_success), ["doc_id"]
        )
    generated_df = spread(pending_df).withColumns(
        {"prompt_chars": F.length(prompt), "model": generate(prompt, load_model)}
    )
    batch_df = generated_df.select(
        "doc_id", "prompt_chars", F.col("model.reply").alias("summary"), "model.error"
    )
    failures_df = (
        spark.read.schema(batch_df.schema)
        .parquet(replies_table.append(batch_df).folder)
        .filter(~is_success)
    )
    if failure_count := failures_df.count():
        logger.warning(
            "the model failed on %d documents; run again to ask it once more",
            failure_count,
        )
    return replies_table.read().filter(is_success).unionByName(failures_df)


def document_summaries(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    load_model: Callable[[], LanguageModel] = load_extractive_model,
) -> DataFrame:
    """Summarize the ``documents`` table and store each summary with its prompt length."""
    documents = load_table(spark, source, "documents")
    return summarize_documents(
        documents, output or new_workspace(spark, "summaries"), load_model
    )
