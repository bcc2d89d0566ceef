"""Data-parallel mini-batch training of the digit network, with checkpoints between epochs."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.vectors import argmax
from lakewright.operators.checksums import fingerprint
from lakewright.operators.metrics import compute_overall_metrics
from lakewright.operators.minibatch import SGDConfig, Network, train_epoch
from lakewright.plans.datasets.images import IMAGE_SIZE
from lakewright.plans.models.digits import NUM_CLASSES, load_digit_images
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.models.scoring import PREDICTION_SCHEMA
from lakewright.session import create_empty_df
from lakewright.sources.commits import CommittedTable, store
from lakewright.sources.images import GREY_PNG
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

MODEL_NAME = "digit_minibatch_network"
# With model averaging, parallel SGD steps don't accumulate, so the default worker count targets this many per worker per epoch.
MIN_STEPS = 32


def _save_network(table: CommittedTable, network: Network, **facts: object) -> int:
    weights, momentum = network.state
    state_table = pa.table(
        {"place": np.arange(len(weights)), "weight": weights, "momentum": momentum}
    )
    return table.replace(
        table.spark.createDataFrame(state_table).coalesce(1),
        sizes=list(network.sizes),
        **facts,
    ).number


def load_network(table: CommittedTable, version: int | None = None) -> Network:
    """Load a saved network version, defaulting to the latest."""
    commit = table.get(version)
    state_table = table.read(commit.number).toArrow().sort_by("place")
    return Network(
        commit.facts["sizes"],
        np.array([state_table["weight"], state_table["momentum"]]),
    )


def train_in_parallel(
    examples: DataFrame,
    key: str,
    sizes: Sequence[int],
    registered: RegisteredModel,
    epochs: int,
    sgd_config: SGDConfig = SGDConfig(),
    workers: int | None = None,
) -> int:
    """Train a network on materialized examples with ``features`` and ``label`` columns, and return its version number.

    The version's metadata includes the per-epoch ``losses``. After an interruption, a rerun with the same examples and
    settings resumes from the last completed epoch and produces the same weights.
    """
    spark = examples.sparkSession
    data_fingerprint = fingerprint(examples.select(key, "label"))
    max_workers = math.ceil(
        data_fingerprint["rows"] / (MIN_STEPS * sgd_config.batch_size)
    )
    workers = workers or min(spark.sparkContext.defaultParallelism, max_workers)
    settings = {
        "layers": list(sizes),
        "workers": workers,
        "examples": data_fingerprint,
        **asdict(sgd_config),
    }
    checkpoints = CommittedTable(
        spark, f"{registered.folder}/training/{registered.versions.count() + 1}"
    )
    network = Network.untrained(sizes, sgd_config.seed)
    losses = []
    if (
        checkpoints.exists()
        and (checkpoint_metadata := checkpoints.get().facts)["settings"] == settings
    ):
        network = load_network(checkpoints)
        losses = checkpoint_metadata["losses"]
    for epoch in range(len(losses) + 1, epochs + 1):
        network, loss = train_epoch(network, examples, key, epoch, workers, sgd_config)
        losses.append(loss)
        logger.info("epoch %d: loss %.5f", epoch, loss)
        if epoch < epochs:
            _save_network(checkpoints, network, settings=settings, losses=losses)
    return _save_network(registered.versions, network, settings=settings, losses=losses)


def digit_minibatch_training(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    hidden_layers: Sequence[int] = (64,),
    epochs: int = 6,
    batch_size: int = SGDConfig.batch_size,
    learning_rate: float = 0.05,
    momentum: float = SGDConfig.momentum,
    workers: int = 0,
) -> DataFrame:
    """Train a network on the ``digits`` bucket in parallel mini-batches, reload it, and classify the test images.

    If ``workers`` is 0, the worker count is derived from the default parallelism and the number of training images.
    Predictions and evaluation metrics are saved with the model.
    """
    objects = bucket_objects(spark, source, "digits", f"*{GREY_PNG.extension}")

    def load_examples(split: str) -> DataFrame:
        images = load_digit_images(objects, split, GREY_PNG, normalized=False)
        return images.select(
            "object_name",
            "label",
            F.transform("pixels", lambda pixel: pixel / 255).alias("features"),
        )

    train_df = materialize(load_examples("train"))
    if train_df.isEmpty():
        return create_empty_df(spark, PREDICTION_SCHEMA)
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    sizes = [IMAGE_SIZE * IMAGE_SIZE, *hidden_layers, NUM_CLASSES]
    sgd_config = SGDConfig(batch_size, learning_rate, momentum)
    version = train_in_parallel(
        train_df, "object_name", sizes, registered, epochs, sgd_config, workers
    )

    probabilities = load_network(registered.versions, version).probabilities(
        spark, F.col("features")
    )
    scored_df = load_examples("test").withColumn("probabilities", probabilities)
    classified_df = scored_df.withColumn(
        "predicted", argmax(F.col("probabilities"))
    ).select(PREDICTION_SCHEMA.names)
    predictions = store(classified_df, f"{registered.folder}/predictions/{version}")
    registered.record_evaluation(
        version, "test", **compute_overall_metrics(predictions)
    )
    return predictions
