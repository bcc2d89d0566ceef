"""A factorization machine with embeddings stored in DataFrames, trained by alternating least squares (ALS).

Each value of a categorical feature has a bias and a latent vector. So does each numeric feature, scaled by its
standardized value. A prediction is the sum of a row's biases and the pairwise dot products of its vectors
(Rendle, 2010).

With the other features fixed, the prediction is linear in one feature's weights. Updating a feature therefore takes one
aggregation to build the normal equations per value, and a small linear solve for each. Partial aggregation before the
shuffle means that a skewed value costs no more than any other, and the result does not depend on partitioning.
Categorical weights are never collected to the driver, so their cardinality can be as high as the row count.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import from_matrix, to_matrix
from lakewright.operators.joins import look_up
from lakewright.operators.preparation import number
from lakewright.session import run_in_parallel
from lakewright.sources.workspace import materialize

# Maximum magnitude of an initial vector element. Numeric features start larger, so that categorical features learn
# their slopes in the first epoch.
_CATEGORICAL_INIT_SCALE = 0.1
_NUMERIC_INIT_SCALE = 0.5


@dataclass(frozen=True)
class Training:
    """ALS hyperparameters. Each epoch moves every feature in turn ``learning_rate`` of the way to its current optimum.

    ``ridge`` is the L2 penalty on all weights. Vectors get an extra ``ridge_per_row`` for each row that has the value.
    """

    epochs: int = 3
    learning_rate: float = 1.0
    vector_size: int = 4
    ridge: float = 0.1
    ridge_per_row: float = 0.01
    seed: int = 1

    def __post_init__(self):
        if (
            self.epochs < 1
            or self.vector_size < 0
            or self.ridge <= 0
            or not 0 < self.learning_rate < 2
        ):
            raise ValueError(
                "training needs an epoch, a positive ridge and a learning rate between 0 and 2"
            )


def _key(value: Column) -> Column:
    """Hash a categorical value into a join key. Nulls also get a key, and integer width does not affect the hash."""
    return F.xxhash64(value.cast("string"))


def _sum(terms: Iterator[str]) -> str:
    return f"({' + '.join(terms) or '0D'})"


@dataclass(frozen=True)
class FactorizationMachine:
    """Model weights, each stored as a bias followed by a latent vector.

    ``categories`` holds a DataFrame of ``value`` and ``weights`` per categorical feature, and ``numbers`` a list per
    numeric feature. ``scales`` holds the mean and standard deviation of each numeric feature and of the ``target``.
    """

    target: str
    vector_size: int
    scales: Mapping[str, Sequence[float]]
    categories: Mapping[str, DataFrame]
    numbers: Mapping[str, Sequence[float]]

    def standardized(self, name: str) -> Column:
        """Return the z-score of a numeric feature or the target. Missing values are imputed with the mean."""
        mean, stddev = self.scales[name]
        return F.coalesce((number(name) - mean) / stddev, F.lit(0.0))

    def inputs(self) -> dict[str, Column]:
        """Return the expressions that convert raw features into model inputs, keyed by column name."""
        keys = {f"_key{i}": _key(F.col(name)) for i, name in enumerate(self.categories)}
        return keys | {
            f"_number{i}": self.standardized(name)
            for i, name in enumerate(self.numbers)
        }

    def with_sums(self, inputs_df: DataFrame, without: str | None = None) -> DataFrame:
        """Add ``_weightsN`` per categorical feature, and the weight sums and ``_score`` excluding ``without``."""
        joined_df = inputs_df
        dims = range(self.vector_size + 1)
        for i, weights_df in enumerate(self.categories.values()):
            lookup_df = weights_df.select(
                _key(F.col("value")).alias(f"_key{i}"),
                F.col("weights").alias(f"_weights{i}"),
            )
            joined_df = look_up(
                joined_df, lookup_df, [f"_key{i}"], "left", keys_from=inputs_df
            )

        def get_terms(dim: int) -> list[str]:
            exprs = {
                name: f"coalesce(_weights{i}[{dim}], 0D)"
                for i, name in enumerate(self.categories)
            }
            exprs |= {
                name: f"_number{i} * {self.numbers[name][dim]!r}D"
                for i, name in enumerate(self.numbers)
            }
            return [term for name, term in exprs.items() if name != without]

        interactions = (
            f"_sum{dim} * _sum{dim} - {_sum(f'{term} * {term}' for term in get_terms(dim))}"
            for dim in dims[1:]
        )
        sums_df = joined_df.selectExpr(
            "*", *(f"{_sum(get_terms(dim))} AS _sum{dim}" for dim in dims)
        )
        return sums_df.selectExpr("*", f"_sum0 + {_sum(interactions)} / 2 AS _score")

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Categorical values not seen in training contribute nothing."""
        mean, stddev = self.scales[self.target]
        scored_df = self.with_sums(df.withColumns(self.inputs()))
        return scored_df.select(
            *df.drop("predicted").columns,
            (F.col("_score") * stddev + mean).alias("predicted"),
        )

    def table(self) -> DataFrame:
        """Union the categorical weights into one DataFrame of ``feature``, string ``value``, ``bias`` and ``vector``."""
        feature_dfs = (
            weights_df.withColumn("feature", F.lit(name))
            for name, weights_df in self.categories.items()
        )
        bias = F.col("weights")[0].alias("bias")
        vector = F.slice("weights", 2, self.vector_size).alias("vector")
        return reduce(DataFrame.unionByName, feature_dfs).select(
            "feature", "value", bias, vector
        )


def untrained(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    target: str,
    config: Training,
) -> FactorizationMachine:
    """Initialize a model from the data's scales and distinct values, with zero biases and small seeded vectors."""
    if (
        not categorical_cols
        or len({*categorical_cols, *numeric_cols, target})
        != len(categorical_cols) + len(numeric_cols) + 1
    ):
        raise ValueError("the model needs a category, and no column may have two roles")
    moments_df = train_df.agg(
        *(
            F.array(F.avg(number(name)), F.stddev_pop(number(name)))
            for name in [*numeric_cols, target]
        )
    )
    scales = {
        name: (mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip([*numeric_cols, target], moments_df.first())
    }

    def init_weights(feature: str) -> DataFrame:
        hashes = (
            F.hash("value", F.lit(f"{feature} {dim} {config.seed}"))
            for dim in range(config.vector_size)
        )
        weights = F.array(
            F.lit(0.0),
            *(hash_col * (_CATEGORICAL_INIT_SCALE / 2**31) for hash_col in hashes),
        )
        values_df = train_df.select(
            F.col(feature).cast("string").alias("value")
        ).distinct()
        return materialize(values_df.withColumn("weights", weights))

    weight_dfs = run_in_parallel(train_df.sparkSession, init_weights, categorical_cols)
    rng = np.random.default_rng(config.seed)
    vectors = rng.uniform(
        -_NUMERIC_INIT_SCALE,
        _NUMERIC_INIT_SCALE,
        (len(numeric_cols), config.vector_size),
    ).tolist()
    numeric_weights = {
        name: [0.0, *vector] for name, vector in zip(numeric_cols, vectors)
    }
    return FactorizationMachine(
        target,
        config.vector_size,
        scales,
        dict(zip(categorical_cols, weight_dfs)),
        numeric_weights,
    )


def _solve_normal_equations(statistics: np.ndarray, config: Training) -> np.ndarray:
    """Solve the regularized normal equations for each row of ``statistics`` and return the updated weights.

    Each row holds a count, the old weights, the right-hand side and the upper triangle of the Gram matrix.
    """
    size = config.vector_size + 1
    counts, old_weights, rhs, upper_triangles = np.split(
        statistics, [1, 1 + size, 1 + 2 * size], axis=1
    )
    matrices, (row_idx, col_idx) = np.empty(
        (len(statistics), size, size)
    ), np.triu_indices(size)
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = upper_triangles
    matrices += config.ridge * np.eye(size)
    matrices += config.ridge_per_row * counts[..., None] * np.diag(np.arange(size) > 0)
    return old_weights + config.learning_rate * (
        np.linalg.solve(matrices, rhs[..., None])[..., 0] - old_weights
    )


def _sufficient_statistics(scale: str, old_weights: Sequence[str]) -> Column:
    """Build the aggregate that ``_solve_normal_equations`` takes, for a feature multiplied by ``scale`` in each row."""
    design = [scale, *(f"{scale} * _sum{dim}" for dim in range(1, len(old_weights)))]
    rhs = (f"sum({term} * (_total - _rows * _score))" for term in design)
    upper_triangle = (
        f"sum(_rows * {left} * {right})"
        for left, right in combinations_with_replacement(design, 2)
    )
    return F.expr(
        f"array({', '.join(['double(sum(_rows))', *old_weights, *rhs, *upper_triangle])})"
    ).alias("statistics")


def _update_feature_weights(
    model: FactorizationMachine,
    aggregated_df: DataFrame,
    feature: str,
    config: Training,
) -> FactorizationMachine:
    sums_df = model.with_sums(aggregated_df, without=feature)
    if feature in model.numbers:
        old_weights = [f"{weight!r}D" for weight in model.numbers[feature]]
        statistics = sums_df.agg(
            _sufficient_statistics(
                f"_number{list(model.numbers).index(feature)}", old_weights
            )
        ).first()
        weights = _solve_normal_equations(
            np.nan_to_num(np.array(statistics, float)), config
        )[0]
        return replace(model, numbers={**model.numbers, feature: weights.tolist()})

    def solve(statistics: pa.Array) -> pa.Array:
        return from_matrix(_solve_normal_equations(to_matrix(statistics), config))

    feature_idx = list(model.categories).index(feature)
    old_weights = [
        f"first(_weights{feature_idx}[{dim}])" for dim in range(model.vector_size + 1)
    ]
    equations_df = sums_df.groupBy(F.col(f"_key{feature_idx}").alias("key")).agg(
        _sufficient_statistics("1D", old_weights)
    )
    joined_df = equations_df.join(
        model.categories[feature].select("value", _key(F.col("value")).alias("key")),
        "key",
    )
    weights_df = materialize(
        joined_df.select(
            "value",
            arrow_function(solve, "array<double>")("statistics").alias("weights"),
        )
    )
    return replace(model, categories={**model.categories, feature: weights_df})


def train(
    model: FactorizationMachine, train_df: DataFrame, config: Training
) -> Iterator[FactorizationMachine]:
    """Yield the model after each epoch over the labeled rows. Rows with identical features are aggregated up front."""
    labeled_df = train_df.filter(number(model.target).isNotNull())
    grouped = labeled_df.groupBy(
        *(column.alias(name) for name, column in model.inputs().items())
    )
    aggregated_df = materialize(
        grouped.agg(
            F.count("*").alias("_rows"),
            F.sum(model.standardized(model.target)).alias("_total"),
        )
    )
    for _ in range(config.epochs):
        for feature in [*model.categories, *model.numbers]:
            model = _update_feature_weights(model, aggregated_df, feature, config)
        yield model
