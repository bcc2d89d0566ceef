"""Data-parallel training of a feed-forward classifier using mini-batch SGD with momentum.

Each epoch, Spark shuffles the examples across the workers in a new random order. Every worker starts from the same
weights and momentum and takes one step per mini-batch of its partition, and Spark then averages the resulting
parameters (Zinkevich, Weimer, Li and Smola, 2010). One pass over the data therefore makes many steps, no worker holds
more than one Arrow batch or waits for another, and a failed task simply reprocesses its partition.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import from_matrix, to_matrix
from lakewright.operators.python_stages import broadcast_with_code

# Weights and momentum are broadcast to every task, and take 128 MB at this limit.
MAX_WEIGHTS = 2**23

_SLICE_SIZE = 2**14


@dataclass(frozen=True)
class SGDConfig:
    """SGD hyperparameters.

    Each step is the mini-batch's mean gradient plus ``momentum`` times the previous step, scaled by ``learning_rate``.
    """

    batch_size: int = 32
    learning_rate: float = 0.01
    momentum: float = 0.9
    seed: int = 1


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with the given layer ``sizes``, ReLU activations and a softmax output.

    ``state`` holds the flattened weights in row 0 and their momentum in row 1.
    """

    sizes: Sequence[int]
    state: np.ndarray

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialize a network with variance-preserving random weights and zero momentum."""
        num_weights = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))
        if num_weights > MAX_WEIGHTS:
            raise ValueError(
                f"a network may have {MAX_WEIGHTS} weights, not {num_weights}"
            )
        network = cls(sizes, np.zeros((2, num_weights)))
        rng = np.random.default_rng(seed)
        for layer in network.layers():
            layer[:-1] = rng.normal(0, len(layer) ** -0.5, layer[:-1].shape)
        return network

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's weights, with the biases as the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        flat_weights = np.split(
            self.state[0], np.cumsum([rows * columns for rows, columns in shapes])
        )
        return [weights.reshape(shape) for weights, shape in zip(flat_weights, shapes)]

    def forward(self, inputs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Run a forward pass and return each layer's input and the class log probabilities."""
        layer_inputs = []
        for layer in self.layers():
            layer_inputs.append(np.maximum(inputs, 0) if layer_inputs else inputs)
            inputs = layer_inputs[-1] @ layer[:-1] + layer[-1]
        return layer_inputs, inputs - np.logaddexp.reduce(inputs, axis=1, keepdims=True)

    def step(self, inputs: np.ndarray, labels: np.ndarray, descent: SGDConfig) -> float:
        """Apply one SGD update in place and return the mini-batch's total loss before the update."""
        (layer_inputs, log_probs), gradients = self.forward(inputs), []
        error = (
            np.exp(log_probs) - (labels[:, None] == np.arange(self.sizes[-1]))
        ) / len(labels)
        for layer, activations in zip(reversed(self.layers()), reversed(layer_inputs)):
            gradients += [error.sum(axis=0), (activations.T @ error).ravel()]
            error = error @ layer[:-1].T * (activations > 0)
        self.state[1] = descent.momentum * self.state[1] + np.concatenate(
            gradients[::-1]
        )
        self.state[0] -= descent.learning_rate * self.state[1]
        return -log_probs[np.arange(len(labels)), labels].sum()

    def probabilities(self, spark: SparkSession, features: Column) -> Column:
        """Predict class probabilities from an array column of features."""
        broadcast_network = broadcast_with_code(
            spark, Network(self.sizes, self.state[:1])
        )

        def predict(batch: pa.Array) -> pa.Array:
            return from_matrix(
                np.exp(broadcast_network.value.forward(to_matrix(batch))[1])
            )

        return arrow_function(predict, "array<double>")(features)


def iter_mini_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of exactly ``batch_size``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        buffer = pa.concat_batches([*remainder, batch])
        full_batches_end = len(buffer) - len(buffer) % batch_size
        yield from (
            buffer.slice(start, batch_size)
            for start in range(0, full_batches_end, batch_size)
        )
        remainder = [buffer.slice(full_batches_end)]
    yield from filter(len, remainder)


def train_epoch(
    network: Network,
    examples: DataFrame,
    key: str,
    epoch: int,
    workers: int,
    descent: SGDConfig,
) -> tuple[Network, float]:
    """Train for one epoch and return the updated network and the mean training loss.

    ``examples`` must be non-empty and have ``features``, a zero-based ``label``, and a unique ``key`` that determines
    each row's partition and order. Workers' parameters are averaged, weighted by their example counts.
    """
    broadcast_network = broadcast_with_code(examples.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = Network(
            broadcast_network.value.sizes, broadcast_network.value.state.copy()
        )
        num_examples = 0
        loss = 0.0
        for batch in iter_mini_batches(batches, descent.batch_size):
            loss += local_network.step(
                to_matrix(batch["features"]), batch["label"].to_numpy(), descent
            )
            num_examples += len(batch)
        state_and_loss = np.append(local_network.state, loss / max(1, num_examples))
        for start in range(0, len(state_and_loss), _SLICE_SIZE):
            values = from_matrix(state_and_loss[None, start : start + _SLICE_SIZE])
            yield pa.record_batch(
                {"start": [start], "count": [float(num_examples)], "values": values}
            )

    shuffle_key = F.xxhash64(key, F.lit(epoch), F.lit(descent.seed))
    shuffled_df = (
        examples.repartition(workers, shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("features", "label")
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("values")), F.col("count"))
    ).alias("values")
    slices_df = (
        shuffled_df.mapInArrow(
            train_partition, "start bigint, count double, values array<double>"
        )
        .groupBy("start")
        .agg(weighted_mean)
    )
    averaged = (
        slices_df.toArrow()
        .sort_by("start")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    if not np.isfinite(averaged).all():
        raise ArithmeticError(
            f"training diverged in epoch {epoch}; lower the learning rate"
        )
    return Network(network.sizes, averaged[:-1].reshape(2, -1)), float(averaged[-1])
