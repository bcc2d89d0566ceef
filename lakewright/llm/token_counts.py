"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text in one scan. The Viterbi recurrence then tracks only
the best score and its token count at each position, so no backpointers or backtracking are needed.

The rules match the unigram model in ``tokenizers``. Scores are summed in double precision. Ties go to the path whose
last piece starts first. A character that is not itself a piece may be treated as unknown, with the vocabulary's minimum
score minus ten. Unknown characters count as one token per UTF-8 byte if the vocabulary has byte pieces; otherwise each
run of them is one token.
"""

import math
import re
from collections.abc import Mapping
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lakewright.llm.batches import WordCache, sliced_udf, split_words, segment_sums
from lakewright.llm.tokens import resolve_tokenizer_path
from lakewright.operators.python_stages import broadcast_with_code

PIECE_VOCABULARY = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
SPACE_MARK = "▁"


class UnigramCounter:
    """Counts the tokens in the highest-scoring segmentation of a text, given a score for each piece."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.keeps_words_apart = " " in scores and not any(
            re.search("[^ ] ", piece) for piece in scores
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in an already normalised text."""
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        # Matches are ordered by end position, then longest first. Only a strictly higher score replaces the best one.
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for position, character in enumerate(text):
            best_score, best_count, length = -math.inf, 0, 0
            while match is not None and match[0] == position:
                length, score = match[1]
                score += scores[-length]
                if score > best_score:
                    best_score = score
                    best_count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self.unknown_score > best_score
            if is_unknown:
                best_score = scores[-1] + self.unknown_score
                best_count = counts[-1] + (
                    len(character.encode())
                    if self.byte_fallback
                    else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(best_count)
        return counts[-1]


class PieceVocabulary:
    """The pieces, scores and normalisation rules of a SentencePiece file. Its broadcast size is that of the file."""

    def __init__(self, vocabulary: str):
        self.definition = resolve_tokenizer_path(vocabulary).read_bytes()
        self.memo = WordCache(pa.int64())

    @cached_property
    def model(self) -> SentencePieceProcessor:
        """The loaded SentencePiece model, used for its pieces and normalisation but never for segmentation."""
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def counter(self) -> UnigramCounter:
        """A token counter over the regular pieces, excluding control, unknown, byte and unused ones."""
        model, ids = self.model, range(len(self.model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        return UnigramCounter(scores, byte_fallback=any(map(model.is_byte, ids)))

    def _each(self, normalised_texts: list[str]) -> pa.Array:
        return pa.array(map(self.counter.count, normalised_texts), pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text. If no piece spans a word boundary, counts are cached per word."""
        normalised_texts = [
            self.model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        if not self.counter.keeps_words_apart:
            return self._each(normalised_texts)
        words = split_words(
            pa.array(normalised_texts, pa.large_string()), at_line_breaks=False
        )
        counts = self.memo.look_up(words.distinct, self._each).to_numpy()
        return pa.array(segment_sums(counts[words.indices], words.offsets))


def with_token_counts(
    documents: DataFrame, vocabulary: str = PIECE_VOCABULARY
) -> DataFrame:
    """Add ``n_tokens``: the length of each text's best unigram segmentation under a SentencePiece file's scores.

    For a unigram model, this equals the tokenizer's own count. A BPE model is also read as a unigram vocabulary, so
    the result is not the count its merges would produce. Empty and null texts have 0 tokens. Rows are counted
    independently, regardless of id, and without a shuffle.
    """
    vocab_broadcast = broadcast_with_code(
        documents.sparkSession, PieceVocabulary(vocabulary)
    )
    return documents.withColumn(
        "n_tokens",
        sliced_udf(lambda texts: vocab_broadcast.value.count(texts), "bigint")("text"),
    )
