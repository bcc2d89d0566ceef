"""Test distributed mini-batch training against numerical gradients and a sequential reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.operators.minibatch import SGDConfig, Network, train_epoch
from lakewright.plans.models import parallel_training
from lakewright.plans.models.registry import RegisteredModel
from lakewright.session import create_small_df
from tests.support import settings, fail_on_nth_call

LAYER_SIZES = [3, 5, 4, 2]
FEATURES = np.random.default_rng(0).normal(size=(90, 3))
LABELS = (FEATURES[:, 0] * FEATURES[:, 1] > 0).astype(int)


def _create_training_df(spark):
    return create_small_df(
        spark,
        zip(range(90), FEATURES.tolist(), LABELS),
        "id int, features array<double>, label int",
    )


def test_step_matches_numerical_gradient_with_momentum():
    def compute_loss(weights):
        return (
            -Network(LAYER_SIZES, weights[None])
            .forward(FEATURES)[1][np.arange(90), LABELS]
            .mean()
        )

    weights, velocity = np.random.default_rng(1).normal(
        size=Network.untrained(LAYER_SIZES, 1).state.shape
    )
    gradient = (
        np.array(
            [
                compute_loss(weights + delta) - compute_loss(weights - delta)
                for delta in np.eye(len(weights)) * 5e-7
            ]
        )
        * 1e6
    )
    network = Network(LAYER_SIZES, np.array([weights, velocity]))
    assert network.step(
        FEATURES, LABELS, SGDConfig(learning_rate=0.1, momentum=0.5)
    ) == pytest.approx(90 * compute_loss(weights))
    assert network.state[0] == pytest.approx(
        weights - 0.1 * (0.5 * velocity + gradient), abs=1e-7
    )


def test_epoch_matches_weighted_average_of_local_sgd(spark):
    initial_network = Network.untrained(LAYER_SIZES, 1)
    sgd_config = SGDConfig(batch_size=4)
    shuffle_key = F.xxhash64("id", F.lit(7), F.lit(1))
    assignments = (
        _create_training_df(spark)
        .orderBy(shuffle_key)
        .select("id", F.pmod(F.hash(shuffle_key), F.lit(3)))
        .collect()
    )
    weighted_state_sum = np.zeros_like(initial_network.state)
    total_loss = 0.0
    for worker in range(3):
        local_network, ids = Network(
            LAYER_SIZES, initial_network.state.copy()
        ), np.array(
            [row_id for row_id, partition_id in assignments if partition_id == worker]
        )
        total_loss += sum(
            local_network.step(FEATURES[batch_ids], LABELS[batch_ids], sgd_config)
            for batch_ids in np.split(ids, range(4, len(ids), 4))
        )
        weighted_state_sum += local_network.state * len(ids)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        network, mean_loss = train_epoch(
            initial_network, _create_training_df(spark), "id", 7, 3, sgd_config
        )
    assert network.state == pytest.approx(
        weighted_state_sum / 90
    ) and mean_loss == pytest.approx(total_loss / 90)


def test_resumed_training_matches_uninterrupted_weights(spark, tmp_path, monkeypatch):
    def train(stop_at):
        monkeypatch.setattr(
            parallel_training, "train_epoch", fail_on_nth_call(train_epoch, stop_at)
        )
        return parallel_training.train_in_parallel(
            _create_training_df(spark),
            "id",
            LAYER_SIZES,
            registered_model,
            3,
            workers=2,
        )

    registered_model = RegisteredModel(spark, str(tmp_path), "network")
    train(stop_at=4)
    with pytest.raises(KeyboardInterrupt):
        train(stop_at=3)
    assert train(stop_at=2) == 2
    uninterrupted, resumed = (
        parallel_training.load_network(registered_model.versions, version)
        for version in (1, 2)
    )
    assert (
        resumed.state == pytest.approx(uninterrupted.state)
        and len(registered_model.versions.get().facts["losses"]) == 3
    )


def test_classifies_held_out_digits(spark, small, tmp_path):
    rows = parallel_training.digit_minibatch_training(
        spark, small, registry=str(tmp_path), workers=2
    ).collect()
    losses = (
        RegisteredModel(spark, str(tmp_path), parallel_training.MODEL_NAME)
        .versions.get()
        .facts["losses"]
    )
    assert (
        np.mean([row.label == row.predicted for row in rows]) > 0.7
        and losses[-1] < losses[0] / 2
    )
