"""Prompts and reward functions for training a model to emit tagged reasoning and answer blocks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import WHITESPACE, split_on_literal, strip
from lakewright.operators.aggregates import first_per_key
from lakewright.sources.tables import load_table

INSTRUCTION = "Think in reasoning tags, then reply in answer tags."

CORRECT_REWARD = 2.0
DIGIT_REWARD = 0.5
FORMAT_REWARD = 0.5

# The strict format requires each tag on its own line and a single line of content per block.
STRICT_FORMAT_PATTERN = (
    r"\A<reasoning>\n[^\n]*+\n</reasoning>\n<answer>\n[^\n]*+\n</answer>\n\n?\z"
)
LOOSE_FORMAT_PATTERN = (
    rf"\A<reasoning>[^\n]*?</reasoning>{WHITESPACE}*+<answer>[^\n]*?</answer>"
)

# Each marker adds 0.125 to the reward if it occurs exactly once.
TAG_MARKERS = ("<reasoning>\n", "\n</reasoning>\n", "\n<answer>\n", "\n</answer>")
MARKER_REWARD_THOUSANDTHS = 125


def gold_answer(worked_answer: Column) -> Column:
    """Extract the answer after ``####`` in a worked solution as a string, or null if the delimiter is missing."""
    return strip(F.get(split_on_literal(worked_answer, "####"), 1))


def extract_answer(completion: Column) -> Column:
    """Extract the content of the last answer block, or the whole completion if it has no answer tags."""
    return strip(
        F.substring_index(F.substring_index(completion, "<answer>", -1), "</answer>", 1)
    )


def tag_reward(completion: Column) -> Column:
    """Compute partial credit per marker, minus 0.001 per character after the answer. The result is not clipped."""
    *_, open_tag, close_tag = TAG_MARKERS

    def occurs_once(marker: str) -> Column:
        return (
            F.octet_length(completion)
            - F.octet_length(F.replace(completion, F.lit(marker)))
            == len(marker)
        ).cast("bigint")

    scores = {marker: occurs_once(marker) for marker in TAG_MARKERS}
    chars_after_close_line = F.length(
        F.element_at(split_on_literal(completion, close_tag + "\n"), -1)
    )
    chars_after_close_tag = F.length(F.substring_index(completion, close_tag, -1))
    penalty = scores[open_tag] * chars_after_close_line + scores[close_tag] * (
        chars_after_close_tag - 1
    )
    return (
        (sum(scores.values()) * MARKER_REWARD_THOUSANDTHS - penalty) * Decimal("0.001")
    ).cast("decimal(12,3)")


def _completion_text() -> Column:
    return F.coalesce("completion_text", F.lit(""))


def _reward_if(condition: Column, amount: float) -> Column:
    return F.when(condition, amount).otherwise(0.0)


def chat_prompt_set(
    spark: SparkSession, source: str, *, instruction: str = INSTRUCTION
) -> DataFrame:
    """Build a chat prompt (system and user messages) for each question, along with its gold answer."""

    def build_message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    completions = load_table(spark, source, "model_completions").drop("completion_text")
    return first_per_key(completions, ["question_id"], ["completion_id"]).select(
        "question_id",
        F.array(
            build_message("system", F.lit(instruction)),
            build_message("user", F.col("question")),
        ).alias("prompt"),
        gold_answer(F.col("worked_answer")).alias("gold_answer"),
    )


def completion_answer_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Score each completion for an exact match with the gold answer and for a digits-only answer.

    Completions are deduplicated after answer extraction so that the full text is not shuffled.
    """
    extracted = F.col("extracted")
    return (
        load_table(spark, source, "model_completions")
        .select(
            "completion_id",
            "question_id",
            extract_answer(_completion_text()).alias("extracted"),
            gold_answer(F.col("worked_answer")).alias("gold_answer"),
        )
        .distinct()
        .withColumn(
            "correct_reward",
            _reward_if(extracted == F.col("gold_answer"), CORRECT_REWARD),
        )
        .withColumn(
            "digit_reward", _reward_if(extracted.rlike(r"\A\p{Nd}++\z"), DIGIT_REWARD)
        )
    )


def completion_format_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Compute the strict, loose and per-tag format rewards for each completion."""
    return (
        load_table(spark, source, "model_completions")
        .select(
            "completion_id",
            _reward_if(
                _completion_text().rlike(STRICT_FORMAT_PATTERN), FORMAT_REWARD
            ).alias("strict_reward"),
            _reward_if(
                _completion_text().rlike(LOOSE_FORMAT_PATTERN), FORMAT_REWARD
            ).alias("loose_reward"),
            tag_reward(_completion_text()).alias("tag_reward"),
        )
        .distinct()
    )
