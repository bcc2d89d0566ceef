"""Chunk and embed documents, and retrieve the most relevant chunks for retrieval-augmented generation (RAG)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import fill_template
from lakewright.functions.text import has_content
from lakewright.operators.chunking import chunk_by_separators
from lakewright.operators.encoders import DEFAULT_ENCODER, Encoder
from lakewright.operators.generation import LanguageModel, generate, load_overlap_model
from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import estimate_size_bytes, spread
from lakewright.operators.nearest import KnnSearch
from lakewright.plans.documents.chunks import chunk_documents
from lakewright.plans.documents.prompts import get_or_create_template
from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace

CHUNK_KEY = ["doc_id", "chunk_no"]
ANSWER_TEMPLATE = "Use only these passages, and say so if they fall short.\n\n{context}\n\nQuestion: {question}"


def vector_corpus_build(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
    size: int = 1000,
    overlap: int = 10,
    bytes_per_commit: int = 256 * 2**30,
) -> DataFrame:
    """Chunk the documents on separators, embed each chunk and write the chunks and embeddings in a single pass.

    Input files are committed in batches of about ``bytes_per_commit``, so an interruption loses at most one batch, and
    later runs append only new documents. Raises ``ValueError`` if the existing corpus was built with different encoder
    or chunking settings, since the vectors would not be comparable.
    """
    corpus = CommittedTable(spark, output or new_workspace(spark, "vector_corpus"))
    config = {
        "encoder": encoder.name,
        "revision": encoder.revision,
        "size": size,
        "overlap": overlap,
    }
    source_df = load_table(spark, source, "documents")
    num_batches = (
        min(
            len(source_df.inputFiles()),
            estimate_size_bytes(source_df) // bytes_per_commit,
        )
        + 1
    )
    documents = source_df.select(
        "doc_id",
        "text",
        F.pmod(F.xxhash64("_metadata.file_path"), F.lit(num_batches)).alias("group"),
    )
    if corpus.exists():
        if (stored_config := corpus.get().facts["recipe"]) != config:
            raise ValueError(f"{corpus.root} was built with {stored_config}")
        documents = filter_new_rows(
            documents, corpus.read().filter(F.col("chunk_no") == 0), ["doc_id"]
        )
    for batch_id in range(num_batches):
        chunks = (
            spread(documents.filter(F.col("group") == batch_id))
            .select(
                "doc_id",
                F.posexplode(chunk_by_separators(F.col("text"), size, overlap)).alias(
                    "chunk_no", "chunk"
                ),
            )
            .select("doc_id", "chunk_no", "chunk.*")
        )
        corpus.append(
            chunks.withColumn("embedding", encoder.embed(F.col("chunk_text"))),
            recipe=config,
        )
    return corpus.read()


def build_prompts(questions: DataFrame, hits_df: DataFrame, template: str) -> DataFrame:
    """Render a prompt for each question that has hits, along with its ``sources`` and ``context`` in rank order."""
    hit = F.struct(
        "hit_rank", F.concat_ws(":", *CHUNK_KEY).alias("source"), "chunk_text"
    )
    ranked_hits = F.sort_array(F.collect_list(hit))
    return (
        hits_df.groupBy("item_id")
        .agg(
            F.array_join(ranked_hits["source"], ",").alias("sources"),
            F.max("similarity").alias("best_similarity"),
            F.array_join(ranked_hits["chunk_text"], "\n\n").alias("context"),
        )
        .join(questions.select("item_id", "text"), "item_id")
        .withColumn(
            "prompt",
            fill_template(
                template, {"context": F.col("context"), "question": F.col("text")}
            ),
        )
        .drop("text")
    )


def retrieve_context(
    questions: DataFrame, chunks: DataFrame, encoder: Encoder, template: str, top_k: int
) -> DataFrame:
    """Find each question's ``top_k`` chunks by exact cosine search and render the prompt template with them.

    ``questions`` must have item_id and text columns. The search uses only keys and vectors; chunk text is joined back
    to the hits afterwards.
    """

    def embed_column(text_col: str) -> Column:
        # Leave normalization to the search, which does it in double precision.
        return encoder.embed(F.col(text_col), unit_length=False).alias("embedding")

    query_df = questions.filter(has_content(F.col("text")))
    knn_df = KnnSearch(top_k, CHUNK_KEY, cosine=True).exact(
        query_df.select(F.col("item_id").alias("query_id"), embed_column("text")),
        chunks.select(*CHUNK_KEY, embed_column("chunk_text")),
    )
    hits_df = materialize(
        knn_df.withColumns(
            {"item_id": F.col("query_id"), "similarity": -F.col("distance")}
        )
    )
    return build_prompts(query_df, hits_df.join(chunks, CHUNK_KEY), template)


def retrieval_prompts(
    spark: SparkSession,
    source: str,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    template_path: str | None = None,
    top_k: int = 4,
    size: int = 500,
) -> DataFrame:
    """Build a prompt for each benchmark question from its most similar document chunks."""
    template_path = template_path or f"{new_workspace(spark, 'retrieval')}/prompt.txt"
    template = get_or_create_template(spark, template_path, ANSWER_TEMPLATE)
    documents = spread(load_table(spark, source, "documents").select("doc_id", "text"))
    chunks = chunk_documents(documents, size).filter(has_content(F.col("chunk_text")))
    return retrieve_context(
        load_table(spark, source, "benchmark"), chunks, encoder, template, top_k
    )


def retrieval_answers(
    spark: SparkSession,
    source: str,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    template_path: str | None = None,
    load_model: Callable[[], LanguageModel] = load_overlap_model,
) -> DataFrame:
    """Generate an answer to each benchmark question from its retrieved context, and return it with its sources."""
    prompts = retrieval_prompts(
        spark, source, encoder=encoder, template_path=template_path
    )
    return prompts.withColumn("model", generate(F.col("prompt"), load_model)).select(
        "item_id", "sources", F.col("model.reply").alias("answer"), "model.error"
    )
