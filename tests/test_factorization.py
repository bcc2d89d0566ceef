"""Tests for the factorization machine, using least-squares references and synthetic feature interactions."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lakewright.operators import factorization
from lakewright.operators.factorization import Training
from lakewright.plans.models import category_vectors
from lakewright.plans.models.pipelines import Recipe
from lakewright.plans.models.registry import RegisteredModel
from lakewright.session import create_small_df
from tests.support import assert_rows, run_sql


def _score(terms):
    return sum(term[0] for term in terms) + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_epoch_matches_ridge_regression_per_feature_value(spark):
    rng = np.random.default_rng(0)
    colours = rng.choice(["red", "Red", "", None], 600, p=[0.7, 0.1, 0.1, 0.1])
    sizes = rng.integers(0, 9, 600)
    x, y = rng.normal(3, 2, (2, 600))
    schema = "id int, colour string, size int, x double, y double"
    train_df = create_small_df(spark, zip(range(600), colours, sizes, x, y), schema)
    config = Training(epochs=1, learning_rate=0.7, vector_size=2)
    initial_model = factorization.untrained(
        train_df, ["colour", "size"], ["x"], "y", config
    )
    (model,) = factorization.train(initial_model, train_df.repartition(5), config)

    weights = {
        (row.feature, row.value): np.array([row.bias, *row.vector])
        for row in initial_model.table().collect()
    }
    weights["x", None] = np.array(initial_model.numbers["x"])
    scaled_x, scaled_y = ((values - values.mean()) / values.std() for values in (x, y))
    features = zip(colours, sizes, scaled_x)
    rows = [
        {("colour", colour): 1, ("size", str(size)): 1, ("x", None): value}
        for colour, size, value in features
    ]
    for key in sorted(weights, key=lambda weight_key: weight_key[0]):
        design, residuals = [], []
        for row, target in (
            (row, target) for row, target in zip(rows, scaled_y) if key in row
        ):
            other_terms = [
                scale * weights[other_key]
                for other_key, scale in row.items()
                if other_key != key
            ]
            design.append(row[key] * np.array([1, *sum(other_terms)[1:]]))
            residuals.append(target - _score(other_terms))
        design = np.array(design)
        penalty = np.diag([0.1, *[0.1 + 0.01 * len(residuals)] * 2])
        weights[key] += 0.7 * (
            np.linalg.solve(design.T @ design + penalty, design.T @ residuals)
            - weights[key]
        )
    scores = np.array(
        [_score([scale * weights[key] for key, scale in row.items()]) for row in rows]
    )
    assert_rows(
        model.transform(train_df).select("id", "predicted"),
        enumerate((scores * y.std() + y.mean()).tolist()),
    )


def test_embeddings_learn_interaction_missed_by_additive_model(spark, tmp_path):
    rng = np.random.default_rng(1)
    user_factors, film_factors = rng.normal(size=(2, 25, 2))
    pairs = rng.integers(0, 25, (4000, 2))
    splits = [
        "train" if (user + 3 * film) % 7 else "validation" for user, film in pairs
    ]
    ratings = [
        (*pair, user_factors[pair[0]] @ film_factors[pair[1]], split)
        for pair, split in zip(pairs, splits)
    ]
    ratings_df = create_small_df(
        spark, ratings, "user int, film int, rating double, split string"
    )
    registered = RegisteredModel(spark, str(tmp_path), "ratings")
    spec = Recipe("rating", categories=["user", "film"])
    for config in (
        Training(epochs=1, vector_size=0),
        Training(epochs=4, vector_size=3),
    ):
        category_vectors.train_embedding_model(ratings_df, spec, registered, config)

    (additive_metrics,), history = (
        version.facts["history"] for version in registered.versions.commits()
    )
    assert [epoch["epoch"] for epoch in history] == [1, 2, 3, 4]
    assert history[-1]["train_loss"] < history[0]["train_loss"]
    assert history[-1]["validation_mse"] < additive_metrics["validation_mse"] / 10
    assert_rows(
        registered.versions.read().selectExpr("feature", "size(vector)"),
        [("user", 3), ("film", 3)] * 25,
    )

    model = category_vectors.load_vector_model(registered)
    mae_df = model.transform(ratings_df.where("split = 'validation'")).selectExpr(
        "avg(abs(predicted - rating))"
    )
    assert mae_df.first()[0] == pytest.approx(history[-1]["validation_mae"])
    unseen_df = model.transform(
        create_small_df(
            spark, [(99, 99), (None, None), (99, 1)], "user bigint, film bigint"
        )
    )
    assert all(
        (row.predicted == model.scales["rating"][0]) == (row.film != 1)
        for row in unseen_df.collect()
    )


def test_line_revenue_mse_is_below_half_of_common_slope_baseline(spark, tables):
    columns, rows = run_sql(
        """SELECT DISTINCT channel, order_number, item_sk, quantity, ext_sales_price::DOUBLE AS revenue, d_year
           FROM channel_sales JOIN date_dim ON sold_date_sk = date_sk WHERE quantity + revenue IS NOT NULL""",
        tables,
    )
    sales = pd.DataFrame(rows, columns=columns)
    item_means = (
        sales[sales.d_year < 2001].groupby("item_sk")[["quantity", "revenue"]].mean()
    )
    centred = sales[item_means.columns] - item_means.reindex(sales.item_sk).to_numpy()
    slope = np.polyfit(*centred[sales.d_year < 2001].to_numpy().T, 1)[0]
    sales["baseline_error"] = centred.revenue - slope * centred.quantity

    scored = (
        category_vectors.category_vector_regression(spark, tables)
        .toPandas()
        .merge(sales, validate="1:1")
    )
    assert (
        len(scored) == (sales.d_year >= 2001).sum()
        and (scored.actual == scored.revenue).all()
    )
    assert ((scored.split == "test") == (scored.d_year > 2001)).all() and np.isfinite(
        scored.predicted
    ).all()
    test_set = scored[scored.split == "test"].dropna()
    assert ((test_set.predicted - test_set.actual) ** 2).mean() < (
        test_set.baseline_error**2
    ).mean() / 2


def test_county_forecast_rmse_is_below_half_of_mean_baseline(spark, small):
    forecast = category_vectors.county_vector_forecast(spark, small).toPandas()
    assert (
        math.sqrt(((forecast.predicted - forecast.actual) ** 2).mean())
        < forecast.actual.std() / 2
    )


@pytest.mark.parametrize(
    "wrong", [{"epochs": 0}, {"learning_rate": 2}, {"ridge": 0}, {"vector_size": -1}]
)
def test_invalid_training_config_is_rejected(wrong):
    with pytest.raises(ValueError):
        Training(**wrong)
