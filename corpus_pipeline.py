"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the source directory. All stages except the last preserve
the document schema. The operators' edge-case handling also applies here: null texts and texts without letters are
dropped in the first stage, duplicate rows are dropped in the second, rows with a null id are otherwise retained, extra
columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import exact_dedup, language, near_dedup, packing, span_dedup
from lakewright.llm.queries import repartition_if_small
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the source's labelled documents and drop documents it cannot confidently classify."""
    model = language.train_language_model(
        repartition_if_small(load_table(spark, sf_dir, "documents"))
    )
    return language.filter_by_language(repartition_if_small(docs), model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans after their first occurrence, drop documents left empty, and recompute ``n_chars``."""
    return span_dedup.drop_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids and positions."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's documents, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
