"""Toxicity scoring with weak supervision (Ratner, De Sa, Wu, Selsam and Ré, "Data programming", 2016).

1. Build an ensemble of voters (labeling functions) from the built-in lexicons and patterns, plus lexicons mined from
   any labeled examples.
2. Apply the voters to every document and count the vote patterns in Spark.
3. Fit a label model on those counts to estimate the voters' accuracies and correlations.
4. Use its posteriors as soft labels for a bounded sample of the corpus, and train a logistic regression on that sample.
   The features extend beyond the voters' own terms, so the classifier also learns co-occurring words.

Duplicate texts add no evidence, so every step counts each distinct text once. Both samples also drop near-duplicates,
whose neutral words would otherwise look predictive of their label.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import lengths_to_offsets, sliced_udf, segment_sums
from lakewright.llm.columns import text_or_empty
from lakewright.llm.label_model import LabelModel, fit_label_model
from lakewright.llm.minhash import CirculantMinHash
from lakewright.llm.terms import (
    MAX_HITS,
    TermCounts,
    collect_hits,
    find_terms,
    select_predictive_terms,
)
from lakewright.llm.voters import LEXICONS, PATTERNS, VoterEnsemble, mine_lexicons
from lakewright.operators.python_stages import broadcast_with_code
from lakewright.sources.workspace import materialize

MAX_EXAMPLES = 30_000
# The driver collects one row per observed vote pattern: at most 2**MAX_VOTERS, and a few hundred in practice.
MAX_VOTERS = 20
TOXICITY_THRESHOLD = 0.3

_L2_PENALTY = 0.1
_MAX_NEWTON_STEPS = 40
_ROWS_PER_BLOCK = 256
# An approximate Newton step is sufficient because the next iteration corrects it.
_RELATIVE_RESIDUAL_TOLERANCE = 0.1
# Two texts with similarity 0.75 collide in at least one band 95% of the time, enough to remove most near-duplicates.
_NEAR_DEDUP_MINHASH = CirculantMinHash(bands=8, universe_bits=20)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features: a count for each of the ``terms``, followed by a match indicator per pattern."""

    terms: Sequence[str]
    panel: VoterEnsemble

    def __len__(self) -> int:
        return len(self.terms) + len(self.panel.patterns)

    def find(self, texts: pa.Array) -> TermCounts:
        """Return the sparse feature counts, sorted by text index."""
        text_idx, pattern_idx = np.nonzero(self.panel.pattern_votes(texts))
        pattern_hits = text_idx, len(self.terms) + pattern_idx, np.ones_like(text_idx)
        hits = TermCounts(
            *map(np.concatenate, zip(find_terms(texts, self.terms), pattern_hits))
        )
        order = np.argsort(hits.text, kind="stable")
        return TermCounts(*(column[order] for column in hits))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model that produced its training labels. Feature values are log2(1 + count)."""

    features: FeatureExtractor
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        hits = self.features.find(texts)
        weighted_sums = np.bincount(
            hits.text, self.weights[hits.term] * np.log2(1 + hits.count), len(texts)
        )
        return pa.array(_sigmoid(self.bias + weighted_sums))

    def voter_accuracies(self) -> dict[str, float]:
        """Map each voter's name to the estimated probability that it is correct when it fires."""
        return dict(
            zip(
                self.features.panel.names,
                self.label_model.accuracies.tolist(),
                strict=True,
            )
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` for a positive definite operator using the conjugate gradient method."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    while (
        squared_residual := residual @ residual
    ) > _RELATIVE_RESIDUAL_TOLERANCE**2 * (target @ target):
        product = matvec(direction)
        step_size = squared_residual / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_residual * direction
    return solution


def _fit_logistic(
    hits: TermCounts, labels: np.ndarray, width: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and a bias to soft labels using Newton's method.

    Texts without features contribute only to the bias. The Hessian is never materialized, so memory scales with the
    number of hits rather than with ``width`` squared.
    """
    lengths = np.bincount(hits.text, minlength=len(labels))
    blocks = []
    for start in range(0, max(1, len(labels)), _ROWS_PER_BLOCK):
        rows = slice(start, start + _ROWS_PER_BLOCK)
        hit_slice = slice(*np.searchsorted(hits.text, [rows.start, rows.stop]))
        blocks.append((rows, hits.term[hit_slice], np.log2(1 + hits.count[hit_slice])))

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        sums = [
            segment_sums(
                weights.take(terms) * values, lengths_to_offsets(lengths[rows])
            )
            for rows, terms, values in blocks
        ]
        return weights[-1] + np.concatenate(sums)

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _L2_PENALTY / 2 * weights @ weights

    def weighted_column_sums(row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(width)
        for rows, terms, values in blocks:
            sums += np.bincount(
                terms, row_weights[rows].repeat(lengths[rows]) * values, width
            )
        return np.append(sums, row_weights.sum())

    def hessian_vector_product(curvature: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return (
            weighted_column_sums(curvature * compute_logits(vector))
            + _L2_PENALTY * vector
        )

    weights = np.zeros(width + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(compute_logits(weights))
        curvature, gradient = (
            probs * (1 - probs),
            weighted_column_sums(probs - labels) + _L2_PENALTY * weights,
        )
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, curvature), gradient
        )
        if gradient @ step < 1e-8:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])


def _sample_examples(texts: DataFrame, keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``keys_df`` by ``digest``, deduplicated ignoring ids, and join their texts.

    The limit bounds the broadcast. Each text is looked up by just one of its ids, so duplicates are never shuffled.
    """
    dedup_cols = [name for name in keys_df.columns if name != "doc_id"]
    sampled_df = (
        keys_df.groupBy(*dedup_cols)
        .agg(F.min("doc_id").alias("doc_id"))
        .orderBy(*dedup_cols)
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled_df), ["doc_id", "digest"])
        .groupBy(*dedup_cols)
        .agg(F.max("text").alias("text"))
    )


def drop_near_duplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep the examples of a bounded sample that have the lowest ``digest`` in all of their MinHash buckets.

    Examples are deduplicated within each class (``label`` above 0.5 or not), because near-identical texts with and
    without an insult are the most informative training pairs.
    """
    hasher = broadcast_with_code(sample_df.sparkSession, _NEAR_DEDUP_MINHASH)
    examples = materialize(sample_df)
    buckets = sliced_udf(
        lambda texts: hasher.value.sketch(texts).field("buckets"), "array<bigint>"
    )("text")
    bucketed_df = examples.select("digest", "label", F.explode(buckets).alias("bucket"))
    bucket_min_df = bucketed_df.groupBy("bucket", F.col("label") > 0.5).agg(
        F.min(F.struct("digest", "label")).alias("first")
    )
    retained_df = (
        bucket_min_df.groupBy("first")
        .count()
        .filter(F.col("count") == _NEAR_DEDUP_MINHASH.bands)
        .select("first.*")
    )
    return examples.join(
        F.broadcast(materialize(retained_df)), retained_df.columns, "left_semi"
    )


def _fit_voters(
    texts: DataFrame, examples: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    if not 0 < len(ensemble.names) <= MAX_VOTERS:
        raise ValueError(
            f"a panel needs from 1 to {MAX_VOTERS} voters, not {len(ensemble.names)}"
        )
    bit_masks = 1 << np.arange(len(ensemble.names))
    vote_pattern = sliced_udf(
        lambda values: pa.array(ensemble.votes(values) @ bit_masks), "bigint"
    )("text")
    votes_df = texts.unionByName(examples, allowMissingColumns=True).select(
        "digest", vote_pattern.alias("pattern"), "label"
    )
    pattern_counts = votes_df.distinct().groupBy("pattern", "label").count().toArrow()
    sorted_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in sorted_counts.columns)
    return fit_label_model(patterns[:, None] & bit_masks > 0, counts, labels)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    most_examples: int = MAX_EXAMPLES,
    most_hits: int = MAX_HITS,
) -> ToxicityModel:
    """Train a toxicity classifier from a corpus and optional ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    The label model is fitted on the votes for all distinct texts. ``most_examples`` caps both the labeled sample used
    to mine lexicons and the classifier's training sample, and ``most_hits`` caps the feature hits in each. Rows with a
    null label or id yield no example, and duplicate texts yield one example per distinct label. If the corpus is empty,
    the model scores every text 0.5.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    ids_df = texts.select("doc_id", "digest").dropna(subset="doc_id")
    labels = ids_df.limit(0).withColumn("toxic", F.lit(0)) if labels is None else labels
    labeled_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("double").alias("label")
    ).dropna()
    examples = drop_near_duplicate_examples(
        _sample_examples(
            texts, ids_df.join(labeled_df.distinct(), "doc_id"), most_examples
        )
    )

    ensemble = VoterEnsemble(
        {**lexicons, **mine_lexicons(examples, most_hits)}, patterns
    )
    label_model = _fit_voters(texts, examples, ensemble)

    posterior_udf = sliced_udf(
        lambda values: pa.array(label_model.posterior(ensemble.votes(values))), "double"
    )
    train_df = drop_near_duplicate_examples(
        _sample_examples(texts, ids_df, most_examples).withColumn(
            "label", posterior_udf("text")
        )
    )
    features = FeatureExtractor(
        sorted({*ensemble.terms, *select_predictive_terms(train_df)}), ensemble
    )
    posteriors, hits = collect_hits(train_df, features.find, most_hits)
    return ToxicityModel(
        features, *_fit_logistic(hits, posteriors, len(features)), label_model
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if the score is at least ``threshold``, else 0.

    Empty and null texts get the same score as any text without features. Scores depend only on the text, not the id,
    and no shuffle is needed.
    """
    scored_df = documents.withColumn("score", sliced_udf(model.score, "double")("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
