"""Parse and tokenize labelled reviews stored as JSON Lines, with one directory per split."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import once
from lakewright.functions.parsing import is_json, extract_json_fields, parse_whole
from lakewright.operators.features import (
    pad_tokens,
    encode_subwords,
    encode_words,
    encode_wordpieces,
    build_word_vocabulary,
)
from lakewright.operators.layout import spread
from lakewright.sources import files
from lakewright.sources.objects import bucket_objects, object_text, explode_lines
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize

# Replaces the ``text`` column with ``token_ids``, truncated to the given maximum length.
Tokenizer = Callable[[DataFrame, int], DataFrame]


def with_review_fields(df: DataFrame, json_col: Column) -> DataFrame:
    """Add ``text`` and the integer ``label`` parsed from a JSON column, plus an ``is_json`` validity flag."""
    record = F.when(
        F.col("is_json"), extract_json_fields(json_col, "text string, label string")
    )
    fields = {
        "text": F.col("_record.text"),
        "label": parse_whole(F.col("_record.label"), "int"),
    }
    parsed_df = df.withColumn("is_json", once(is_json(json_col))).withColumn(
        "_record", once(record)
    )
    return parsed_df.withColumns(fields).drop("_record")


def parse_review_lines(objects: DataFrame) -> DataFrame:
    """Parse each line of the UTF-8 objects as a review, with object_name, line_no and the split from its path."""
    lines = explode_lines(
        spread(objects.select("object_name", "content")), object_text(), "object_name"
    )
    return with_review_fields(
        lines.withColumn("split", F.substring_index("object_name", "/", 1)),
        F.col("line"),
    )


def train_word_tokenizer(records: DataFrame, max_length: int) -> DataFrame:
    """Encode lower-cased words using a vocabulary of all words in the train split. This is the default tokenizer."""
    vocabulary = build_word_vocabulary(
        records.filter(F.col("split") == "train"), "text"
    )
    return encode_words(records, "text", vocabulary, max_length)


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """A trained subword tokenizer from its ``tokenizer.json``. Executors need the ``tokenizers`` package."""
    tokenizer_json = files.read_text(spark, path)
    return lambda records, max_length: encode_subwords(
        records, "text", tokenizer_json, max_length
    )


def tokenize_padded(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: Tokenizer = train_word_tokenizer,
    max_length: int = 512
) -> DataFrame:
    """Tokenize each review, truncate it to ``max_length``, and pad it to the longest sequence in its split."""
    reviews = parse_review_lines(bucket_objects(spark, source, "reviews")).filter(
        F.col("text").isNotNull()
    )
    records = materialize(reviews.select("object_name", "line_no", "split", "text"))
    return pad_tokens(materialize(tokenizer(records, max_length)), "split")


def subword_tokenize_padded(
    spark: SparkSession,
    source: str,
    *,
    vocabulary: DataFrame | None = None,
    max_length: int = 512
) -> DataFrame:
    """Tokenize each review with a stored subword vocabulary, adding start and end tokens and padding.

    ``vocabulary`` has token_id and token columns and defaults to the source's ``subword_vocab`` table.
    """
    vocabulary = (
        load_table(spark, source, "subword_vocab") if vocabulary is None else vocabulary
    )

    def tokenize(records: DataFrame, max_tokens: int) -> DataFrame:
        return encode_wordpieces(records, "text", vocabulary, max_tokens)

    return tokenize_padded(spark, source, tokenizer=tokenize, max_length=max_length)
