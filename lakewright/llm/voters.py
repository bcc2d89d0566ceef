"""Cheap, noisy toxicity voters (labeling functions). Each fires or abstains; the label model learns its reliability."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakewright.llm.terms import (
    MIN_SUPPORT,
    MAX_HITS,
    STEM_MARK,
    TermCounts,
    collect_hits,
    find_terms,
    select_predictive_terms,
)

# Common abusive words in English, followed by German, French and Spanish.
LEXICONS = {
    "insults": """
        clown cretin dimwit dumbass fool idiot idiot+ imbecil+ jerk loser losers moron moron+ scum scumbag trash
        dummkopf trottel abruti connard gilipoll+ imbécil pendej+""".split(),
    "contempt": """
        brainless disgusting dumb pathetic repulsive stupid ugly useless vile worthless
        erbärmli+ widerlic+ dégoûtan+ minable stupide asqueros+ estúpid+""".split(),
    "profanity": """
        asshol+ bastard bitch bitch+ bullshit fuck fuck+ shit shitty
        arschloc+ scheiß+ merde putain mierda""".split(),
}
# RE2 regular expressions for abusive phrases and writing styles.
PATTERNS = {
    "name calling": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|loser|joke|stupid|dumb|waste)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy|hate) (?:you|yourself)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:\b[A-Z]{3,}[ ,]+){3}[A-Z]{3,}!|!!!",
}
# Each lexicon yields two voters: one for any hit and one for repeated hits, which are less likely to be coincidental.
HIT_THRESHOLDS = (1, 2)
_FALSE_POSITIVE_COST = 2


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of voters built from named lexicons and named regex patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @cached_property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        return [
            f"{name}, {hits}+" for name in self.lexicons for hits in HIT_THRESHOLDS
        ] + list(self.patterns)

    @cached_property
    def terms(self) -> list[str]:
        """Sorted distinct terms across all lexicons."""
        return sorted({term for terms in self.lexicons.values() for term in terms})

    @cached_property
    def _members(self) -> list[np.ndarray]:
        """One boolean membership mask over ``terms`` per lexicon."""
        return [
            np.array([term in lexicon for term in self.terms], bool)
            for lexicon in map(set, self.lexicons.values())
        ]

    def pattern_votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of shape (texts, patterns) indicating which patterns match."""
        matches = [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.array(matches, bool).reshape(len(self.patterns), len(texts)).T

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of shape (texts, voters) indicating which voters fire."""
        hits = find_terms(texts, self.terms)
        lexicon_votes = []
        for is_member in self._members:
            occurrences = np.bincount(
                hits.text, hits.count * is_member[hits.term], len(texts)
            )
            lexicon_votes += [occurrences >= threshold for threshold in HIT_THRESHOLDS]
        return np.column_stack([*lexicon_votes, self.pattern_votes(texts)])


def _greedy_set_cover(
    hits: TermCounts, text_weights: np.ndarray, is_eligible: np.ndarray
) -> list[int]:
    """Greedily select eligible terms, each time taking the one with the highest weighted gain on uncovered texts."""
    selected = []
    while True:
        gains = (
            np.bincount(hits.term, text_weights[hits.text], len(is_eligible))
            * is_eligible
        )
        if gains.max(initial=0) < MIN_SUPPORT:
            return selected
        selected.append(int(gains.argmax()))
        is_uncovered = ~np.isin(hits.text, hits.text[hits.term == selected[-1]])
        hits = TermCounts(*(column[is_uncovered] for column in hits))


def mine_lexicons(
    examples: DataFrame, most_hits: int = MAX_HITS
) -> dict[str, list[str]]:
    """Mine lexicons of abusive terms from labeled examples in any language.

    One lexicon contains every word with high support. The others are small set covers of the positive texts, which
    exclude terms that merely co-occur with abuse, such as the other words in a heavily duplicated text.
    """
    candidates = select_predictive_terms(examples)
    labels, hits = collect_hits(
        examples, lambda texts: find_terms(texts, candidates), most_hits
    )
    text_weights = np.where(labels > 0.5, 1.0, -_FALSE_POSITIVE_COST)
    is_stem = np.array([term.endswith(STEM_MARK) for term in candidates], bool)
    has_high_support = (
        np.bincount(hits.term, text_weights[hits.text], len(candidates))
        >= 2 * MIN_SUPPORT
    )
    mined = {
        "mined words": np.flatnonzero(has_high_support & ~is_stem),
        "covering words": _greedy_set_cover(hits, text_weights, ~is_stem),
        "covering stems": _greedy_set_cover(hits, text_weights, is_stem),
        "recurring stems": _greedy_set_cover(
            TermCounts(*(column[hits.count > 1] for column in hits)),
            text_weights,
            is_stem,
        ),
    }
    return {
        name: [candidates[idx] for idx in term_indices]
        for name, term_indices in mined.items()
        if len(term_indices)
    }
