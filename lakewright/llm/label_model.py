"""A generative label model for weak supervision: noisy labelling functions (LFs) conditioned on a latent label.

Each LF fires with a probability that depends on the label and on the vote of at most one other LF. The dependencies
form a spanning forest over the strongest correlations that the label does not explain, following Chow and Liu (1968),
so correlated LFs are not double-counted. The probabilities, forest and prior are fitted by expectation maximisation.

Fitting requires only the count of each vote pattern, which is a small table regardless of corpus size.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_PSEUDO_COUNT = 0.1
# Weaker correlations are attributed to the label. If all were modelled, the LFs could fully explain each other and
# make the label meaningless.
_MIN_CORRELATION = 0.5
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
# This many known labels have half the total weight of the corpus. With many more, they approach its full weight.
_LABEL_PRIOR_STRENGTH = 100


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[label, i, j, a, b]`` is P(label, LF i votes a, LF j votes b)."""

    joint: np.ndarray

    @property
    def _marginals(self) -> np.ndarray:
        """The joint probability of each label and each LF's vote."""
        return self.joint[:, :, 0].sum(axis=-1)

    @property
    def prior(self) -> float:
        """The estimated fraction of positive texts."""
        return float(self._marginals[1, 0].sum())

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated precision of each LF: the probability that it is correct when it fires."""
        fire_probs = self._marginals[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The matrix of pairwise correlations between LF votes, after controlling for the label."""
        priors = np.array([1 - self.prior, self.prior])
        fire_probs = self._marginals[:, :, 1]
        covariance = (
            self.joint[..., 1, 1]
            - fire_probs[:, :, None] * fire_probs[:, None, :] / priors[:, None, None]
        ).sum(axis=0)
        std_devs = np.sqrt((fire_probs - fire_probs**2 / priors[:, None]).sum(axis=0))
        return covariance / np.outer(std_devs, std_devs)

    @cached_property
    def parents(self) -> np.ndarray:
        """The index of each LF's parent in the dependency forest, or -1 for a root."""
        weights = np.abs(self.correlations)
        parents = np.full(self.joint.shape[1], -1)
        visited = np.arange(len(parents)) == 0
        while not visited.all():
            cut_weights = np.where(visited[:, None] & ~visited, weights, -1)
            parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
            parents[child], visited[child] = (
                parent if weights[parent, child] > _MIN_CORRELATION else -1
            ), True
        return parents

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        votes = votes.astype(np.intp)
        lf_indices = np.arange(len(self.parents))
        is_root = (self.parents < 0)[:, None, None]
        pair_probs = np.where(
            is_root,
            self._marginals[:, :, None, :],
            self.joint[:, self.parents, lf_indices],
        )
        log_conditionals = np.log(pair_probs / pair_probs.sum(axis=-1, keepdims=True))[
            :, lf_indices, votes[:, self.parents], votes
        ]
        log_negative, log_positive = np.log(
            [[1 - self.prior], [self.prior]]
        ) + log_conditionals.sum(axis=-1)
        return np.exp(log_positive - np.logaddexp(log_negative, log_positive))


def _maximize_likelihood(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=-1)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    expected_counts = np.array(
        [
            one_hot.T * (counts * probs) @ one_hot
            for probs in (1 - posteriors, posteriors)
        ]
    )
    joint = (
        expected_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        + _PSEUDO_COUNT
    )
    return LabelModel(joint / joint[:, 0, 0].sum())


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray | None = None
) -> LabelModel:
    """Fit the model to vote patterns and their counts.

    ``labels`` is 0 or 1 for patterns from labelled texts, and NaN otherwise. Labels are optional, but they prevent the
    latent class from drifting to some other feature that the LFs have in common.
    """
    labels = np.full(len(votes), np.nan) if labels is None else labels
    is_labelled = ~np.isnan(labels)
    label_weight = max(
        1.0,
        counts[~is_labelled].sum()
        / (counts[is_labelled].sum() + _LABEL_PRIOR_STRENGTH),
    )
    weights = np.where(is_labelled, label_weight, 1.0) * counts
    posteriors = np.where(is_labelled, labels, 1 - 0.98 * 0.5 ** votes.sum(axis=1))
    for _ in range(_MAX_ITERATIONS):
        model = _maximize_likelihood(votes, weights, posteriors)
        posteriors, prev_posteriors = (
            np.where(is_labelled, labels, model.posterior(votes)),
            posteriors,
        )
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
