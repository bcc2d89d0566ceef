"""Batch text generation with a language model."""

import heapq
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column

from lakewright.operators.python_stages import make_model_udf

# Maps a batch of prompts to their replies.
LanguageModel = Callable[[list[str]], list[str]]

_SENTENCE = re.compile(r"\S[^.!?\n]*[.!?]*")


def _extract_key_sentences(prompt: str, count: int = 3) -> str:
    """Return the sentences after the instruction whose words occur in the most other sentences, in original order."""
    text = prompt.partition("\n\n")[2] or prompt
    words_by_sentence = {
        sentence.strip(): set(sentence.lower().split())
        for sentence in _SENTENCE.findall(text)
    }
    sentence_freq = Counter(
        word for words in words_by_sentence.values() for word in words
    )
    scores = {
        sentence: sum(map(sentence_freq.get, words)) / (len(words) + 5)
        for sentence, words in words_by_sentence.items()
    }
    top_sentences = heapq.nlargest(count, scores, key=scores.get)
    return " ".join(
        sentence for sentence in words_by_sentence if sentence in top_sentences
    )


def load_extractive_model() -> LanguageModel:
    """Load the default model, which needs no weights and returns a document's most representative sentences."""
    return lambda prompts: list(map(_extract_key_sentences, prompts))


def _extract_answer_sentences(prompt: str, count: int = 2) -> str:
    """Return the context sentences that overlap most with the question, weighting words by inverse sentence frequency."""
    context, _, question = (
        prompt.rpartition("\n\nQuestion:")
        if "\n\nQuestion:" in prompt
        else prompt.rpartition("\n\n")
    )
    question_words = set(re.findall(r"\w+", question.lower()))
    sentences = map(
        str.strip, _SENTENCE.findall(context.partition("\n\n")[2] or context)
    )
    overlaps = {
        sentence: sorted(
            question_words.intersection(re.findall(r"\w+", sentence.lower()))
        )
        for sentence in sentences
    }
    sentence_freq = Counter(word for words in overlaps.values() for word in words)
    scores = {
        sentence: sum(1 / sentence_freq[word] for word in words)
        for sentence, words in overlaps.items()
        if words
    }
    return (
        " ".join(heapq.nlargest(count, scores, key=scores.get))
        or "The passages do not say."
    )


def load_overlap_model() -> LanguageModel:
    """Load the default question-answering model, which quotes from the passages in the prompt.

    Prompts must contain an instruction, the passages and the question, in that order.
    """
    return lambda prompts: list(map(_extract_answer_sentences, prompts))


def _generate_with_fallback(
    model: LanguageModel, prompts: list[str]
) -> list[tuple[str | None, str | None]]:
    """Return a (reply, error) pair per prompt. A failed batch is retried one prompt at a time to isolate failures."""
    try:
        return [(reply, None) for _, reply in zip(prompts, model(prompts), strict=True)]
    except Exception as error:
        if len(prompts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
        return [_generate_with_fallback(model, [prompt])[0] for prompt in prompts]


def generate(
    prompt: Column, load_model: Callable[[], LanguageModel], batch_size: int = 64
) -> Column:
    """Return a struct with the model's ``reply`` or ``error`` for each prompt. The model is loaded once per worker."""

    def load_predict_fn() -> Callable[[pa.Array], list]:
        model = load_model()
        return lambda prompts: _generate_with_fallback(model, prompts.to_pylist())

    return make_model_udf(
        load_predict_fn, "struct<reply:string,error:string>", batch_size
    )(prompt)
