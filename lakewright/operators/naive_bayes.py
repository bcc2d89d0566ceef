"""Categorical Naive Bayes, trained with a single Spark aggregation and applied to Arrow batches in plain Python."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The model stores every distinct value of every feature, so high-cardinality features such as IDs are rejected.
MOST_VALUES = 2**20


@dataclass(frozen=True)
class NaiveBayes:
    """Binary classifier defined by the ``prior`` log odds of the positive class and per-value log-likelihood ratios.

    For each feature, ``evidence`` holds one ratio per entry in ``values``, plus a final one for unseen values.
    """

    output: str
    prior: float
    values: Mapping[str, pa.Array]
    evidence: Mapping[str, np.ndarray]

    def __call__(self, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return the positive-class probability of each row, keyed by the ``output`` column name."""
        log_odds = np.full(len(rows), self.prior)
        for feature, values in self.values.items():
            indices = pc.index_in(
                rows[feature].cast(values.type), values, skip_nulls=False
            )
            log_odds += self.evidence[feature][indices.fill_null(-1).to_numpy()]
        return {self.output: np.exp(-np.logaddexp(0, -log_odds))}


def fit_naive_bayes(
    examples: DataFrame, features: Sequence[str], label: str, output: str
) -> NaiveBayes:
    """Fit a model on rows with a non-null boolean label, using Laplace smoothing. Null features count as a category."""
    grouped = examples.filter(F.col(label).isNotNull()).groupingSets(
        [[feature] for feature in features], *features
    )
    feature_index = F.array_position(F.array(*map(F.grouping, features)), 0) - 1
    class_counts = F.count_if(label).alias("_true"), F.count_if(~F.col(label)).alias(
        "_false"
    )
    counts = (
        grouped.agg(feature_index.alias("_place"), *class_counts)
        .limit(MOST_VALUES + 1)
        .toArrow()
    )
    if len(counts) > MOST_VALUES:
        raise ValueError(
            f"the features {list(features)} have more than {MOST_VALUES} values"
        )

    by_feature = {
        name: counts.filter(pc.field("_place") == i) for i, name in enumerate(features)
    }
    totals = {
        col: pc.sum(by_feature[features[0]][col], min_count=0).as_py()
        for col in ("_true", "_false")
    }

    def log_likelihoods(table: pa.Table, class_col: str) -> np.ndarray:
        return np.log(
            (np.append(table[class_col].to_numpy(), 0) + 1)
            / (totals[class_col] + len(table) + 1)
        )

    return NaiveBayes(
        output,
        math.log((totals["_true"] + 1) / (totals["_false"] + 1)),
        {name: table[name].combine_chunks() for name, table in by_feature.items()},
        {
            name: log_likelihoods(table, "_true") - log_likelihoods(table, "_false")
            for name, table in by_feature.items()
        },
    )
