"""Feature engineering: label encoding, min-max scaling and tokenization."""

import string
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.text import words
from lakewright.operators.joins import join_group_aggregates, look_up
from lakewright.operators.layout import with_size_statistics
from lakewright.operators.ordering import with_row_number
from lakewright.operators.python_stages import make_model_udf
from lakewright.sources.workspace import materialize

PADDING_ID = 0
UNKNOWN_ID = 1

# Token ids of [UNK], [CLS] and [SEP]. Words longer than MAX_WORD_LENGTH code points map to [UNK].
SUBWORD_UNKNOWN_ID = 100
SUBWORD_START_ID = 101
SUBWORD_END_ID = 102
MAX_WORD_LENGTH = 100
_CJK_NAME_PREFIXES = ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")


def build_encoding_table(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Number a column's distinct non-null values from 0 in ascending order. Join the result to encode or decode."""
    return with_row_number(
        df.select(column).dropna().distinct(), [column], name=code_col
    )


def min_max_scale(value: Column, reference_df: DataFrame) -> Column:
    """Scale the value so that its minimum in ``reference_df`` is 0 and its maximum 1. Return null if they are equal."""
    bounds = reference_df.agg(
        F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
    ).scalar()
    return ratio(value - bounds["low"], bounds["high"] - bounds["low"])


def build_word_vocabulary(df: DataFrame, text_col: str) -> DataFrame:
    """Assign each ``word`` a ``token_id`` starting at 2, by descending frequency and then in code point order."""
    counts_df = (
        df.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )
    ranked_df = with_row_number(counts_df, [F.desc("count"), "word"])
    return ranked_df.select(
        "word", (F.col("position") + UNKNOWN_ID + 1).cast("int").alias("token_id")
    )


def encode_words(
    df: DataFrame, text_col: str, vocab_df: DataFrame, max_length: int
) -> DataFrame:
    """Replace the text column with the ``token_ids`` of its first ``max_length`` words.

    The other columns must uniquely identify a row. The vocabulary is joined rather than held in memory, so it can be
    of any size.
    """
    id_cols = [name for name in df.columns if name != text_col]
    token = F.struct("_place", F.coalesce("token_id", F.lit(UNKNOWN_ID)).alias("id"))
    sorted_tokens = F.sort_array(
        F.collect_list(F.when(F.col("_place").isNotNull(), token))
    )
    exploded_words = F.posexplode_outer(
        F.slice(words(F.col(text_col)), 1, max_length)
    ).alias("_place", "word")
    tokens_df = look_up(df.select(*id_cols, exploded_words), vocab_df, ["word"], "left")
    return tokens_df.groupBy(*id_cols).agg(sorted_tokens["id"].alias("token_ids"))


def _split_uncased_words(run: str) -> list[str]:
    """Normalize a run of text that has no tabs or line breaks, and split it into lowercase words.

    This is done in Python because Spark has no function to decompose accents.
    """

    def normalize_char(char: str) -> str:
        is_punctuation = char in string.punctuation or unicodedata.category(
            char
        ).startswith("P")
        return (
            f" {char} "
            if is_punctuation
            or unicodedata.name(char, "").startswith(_CJK_NAME_PREFIXES)
            else char.lower()
        )

    cleaned = "".join(
        char
        for char in run
        if char != "\ufffd" and unicodedata.category(char) not in ("Cc", "Cf")
    )
    unaccented = (
        char
        for char in unicodedata.normalize("NFD", cleaned)
        if unicodedata.category(char) != "Mn"
    )
    return "".join(map(normalize_char, unaccented)).split()


def _tokenize_longest_match(
    distinct_words_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Split each ``word`` into token ``_ids`` by greedy longest match, dropping words that cannot be fully matched."""
    word = F.col("word")
    start = F.col("start")
    size = F.col("size")
    length = F.length("word")
    tokens_df = with_size_statistics(
        vocab_df.groupBy("token")
        .agg(F.min("token_id").cast("bigint").alias("id"))
        .dropna()
    )
    max_token_length = tokens_df.agg(F.max(F.length("token"))).first()[0] or 1
    offsets = F.sequence(F.lit(0), length - 1)
    candidates_df = (
        distinct_words_df.filter(length <= MAX_WORD_LENGTH)
        .withColumn("start", F.explode(offsets))
        .withColumn(
            "size",
            F.explode(
                F.sequence(F.lit(1), F.least(length - start, F.lit(max_token_length)))
            ),
        )
        .withColumn(
            "token",
            F.concat(
                F.when(start > 0, "##").otherwise(""), word.substr(start + 1, size)
            ),
        )
    )
    matches_by_word = look_up(candidates_df, tokens_df, ["token"]).groupBy("word")
    matches_df = matches_by_word.agg(
        F.collect_list(F.struct("start", "size", "id")).alias("matches")
    )

    def advance(state: Column, offset: Column) -> Column:
        longest_match = F.array_max(
            F.filter("matches", lambda match: match["start"] == offset)
        )
        next_state = F.struct(
            (offset + longest_match["size"]).alias("end"),
            F.array_append(state["ids"], longest_match["id"]).alias("ids"),
        )
        return F.when(state["end"] == offset, next_state).otherwise(state)

    # If no token matches at the current offset, "end" becomes null and stays null.
    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<end: int, ids: array<bigint>>"
    )
    tokenized_df = matches_df.select(
        "word", F.inline(F.array(F.aggregate(offsets, initial_state, advance)))
    )
    return tokenized_df.filter(F.col("end") == length).select(
        "word", F.col("ids").alias("_ids")
    )


def encode_wordpieces(
    df: DataFrame, text_col: str, vocab_df: DataFrame, max_length: int
) -> DataFrame:
    """Replace the text column with truncated, uncased WordPiece ``token_ids`` wrapped in [CLS] and [SEP].

    Control characters and accents are stripped, and punctuation and CJK ideographs become separate words. Each distinct
    word is tokenized once. The vocabulary of ``token_id`` and ``token`` is joined, so it can be of any size, and a
    duplicate token gets its lowest id. The other columns must uniquely identify a row.
    """
    id_cols = [name for name in df.columns if name != text_col]
    positioned_ids = F.when(F.col("_ids").isNotNull(), F.struct("_place", "_ids"))
    ordered_ids = F.flatten(F.sort_array(F.collect_list(positioned_ids))["_ids"])
    split_words_udf = make_model_udf(
        lambda: lambda batch: list(map(_split_uncased_words, batch.to_pylist())),
        "array<string>",
    )

    runs_df = df.select(
        *id_cols,
        F.posexplode_outer(F.split(text_col, r"[ \t\n\r]+")).alias("_place", "_run"),
    )
    distinct_runs_df = runs_df.select("_run").dropna().distinct()
    words_df = materialize(
        distinct_runs_df.select(
            "_run", F.posexplode(split_words_udf(F.col("_run"))).alias("_place", "word")
        )
    )
    matches_df = materialize(
        _tokenize_longest_match(words_df.select("word").distinct(), vocab_df)
    )
    wordpieces_df = look_up(words_df, matches_df, ["word"], "left")
    filled_df = wordpieces_df.withColumn(
        "_ids", F.coalesce("_ids", F.lit([SUBWORD_UNKNOWN_ID]))
    )
    run_ids_df = materialize(filled_df.groupBy("_run").agg(ordered_ids.alias("_ids")))

    token_ids = F.concat(
        F.lit([SUBWORD_START_ID]),
        F.slice(ordered_ids, 1, max(0, max_length - 2)),
        F.lit([SUBWORD_END_ID]),
    )
    return (
        look_up(runs_df, run_ids_df, ["_run"], "left")
        .groupBy(*id_cols)
        .agg(token_ids.alias("token_ids"))
    )


def encode_subwords(
    df: DataFrame, text_col: str, tokenizer_json: str, max_length: int
) -> DataFrame:
    """Replace the text column with truncated ``token_ids`` from a trained tokenizer in ``tokenizers`` JSON format."""

    def load_tokenizer() -> Callable[[pa.Array], list]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_length)
        return lambda batch: [tokenizer.encode(text).ids for text in batch.to_pylist()]

    return df.withColumn(
        "token_ids", make_model_udf(load_tokenizer, "array<int>")(F.col(text_col))
    ).drop(text_col)


def pad_tokens(
    tokenized_df: DataFrame, group_col: str, padding_id: int = PADDING_ID
) -> DataFrame:
    """Replace ``token_ids`` with token_count, plus input_ids and attention_mask padded to the group's maximum length."""
    counted_df = tokenized_df.withColumn("token_count", F.size("token_ids"))
    max_lengths_df = with_size_statistics(
        counted_df.groupBy(group_col).agg(F.max("token_count").alias("_width"))
    )

    def pad(values: Column, pad_value: int) -> Column:
        return F.concat(
            values,
            F.array_repeat(F.lit(pad_value), F.col("_width") - F.col("token_count")),
        )

    return (
        join_group_aggregates(counted_df, max_lengths_df, [group_col])
        .withColumn("input_ids", pad(F.col("token_ids"), padding_id))
        .withColumn(
            "attention_mask", pad(F.array_repeat(F.lit(1), F.col("token_count")), 0)
        )
        .drop("token_ids", "_width")
    )
