"""Digit image classification with a feed-forward network and a nearest-mean baseline for comparison."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.aggregates import mean_vectors
from lakewright.operators.layout import spread
from lakewright.operators.metrics import classification_report, compute_overall_metrics
from lakewright.operators.nearest import find_nearest_centroids
from lakewright.plans.datasets.images import (
    IMAGE_SIZE,
    select_labelled_images,
    normalize_pixels,
)
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.models.scoring import PREDICTION_SCHEMA, classify
from lakewright.session import create_empty_df
from lakewright.sources.commits import CommitLog, store
from lakewright.sources.images import GREY_PNG, ImageFormat, normalize_grey_pixels
from lakewright.sources.objects import bucket_objects
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

NUM_CLASSES = 10
MODEL_NAME = "digit_network"

# Takes train and test DataFrames with label and pixels columns, and returns the test rows with ``predicted`` added.
Classifier = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class NetworkParameters:
    """Network architecture and training hyperparameters. An epoch is one full-batch L-BFGS iteration."""

    hidden_layers: list[int] = field(default_factory=lambda: [64])
    epochs: int = 30
    epochs_per_checkpoint: int = 15
    seed: int = 1


DEFAULT_PARAMETERS = NetworkParameters()


def load_digit_images(
    objects: DataFrame, split: str, image_format: ImageFormat, normalized: bool = True
) -> DataFrame:
    """Return object_name, label and pixels for the images in a split, skipping any that cannot be decoded."""
    images = spread(
        select_labelled_images(
            objects.filter(F.col("object_name").startswith(f"{split}/")),
            1,
            image_format,
        )
    )
    raw_pixels = normalize_grey_pixels(
        F.col("content"), IMAGE_SIZE, IMAGE_SIZE, image_format=image_format
    )
    pixels = normalize_pixels(image_format) if normalized else raw_pixels
    return images.select("object_name", "label", pixels.alias("pixels")).filter(
        F.col("pixels").isNotNull()
    )


def _build_examples(
    objects: DataFrame, split: str, image_format: ImageFormat
) -> DataFrame:
    images = load_digit_images(objects, split, image_format)
    return images.withColumn("features", array_to_vector(F.col("pixels"))).drop(
        "pixels"
    )


def train_network(
    objects: DataFrame,
    registered: RegisteredModel,
    parameters: NetworkParameters = DEFAULT_PARAMETERS,
    image_format: ImageFormat = GREY_PNG,
) -> int | None:
    """Fit and register the network. Return its version, or None if there are no training images.

    Weights and losses are checkpointed during training, and a rerun with the same parameters resumes from them.
    """
    train_df = materialize(
        _build_examples(objects, "train", image_format).select("label", "features")
    )
    if train_df.isEmpty():
        return None
    hyperparams = asdict(parameters)
    checkpoints = CommitLog(
        registered.spark,
        f"{registered.folder}/training/{registered.versions.count() + 1}",
    )
    state = {"parameters": hyperparams, "epochs_done": 0, "losses": [], "weights": None}
    if (
        checkpoints.exists()
        and (saved_state := checkpoints.get().facts)["parameters"] == hyperparams
    ):
        state = saved_state
    logger.info("training %s from epoch %d", hyperparams, state["epochs_done"])
    layers = [IMAGE_SIZE * IMAGE_SIZE, *parameters.hidden_layers, NUM_CLASSES]
    estimator = MultilayerPerceptronClassifier(layers=layers, seed=parameters.seed)

    while True:
        if state["weights"]:
            estimator.setInitialWeights(Vectors.dense(state["weights"]))
        epochs = min(
            parameters.epochs_per_checkpoint, parameters.epochs - state["epochs_done"]
        )
        model = estimator.setMaxIter(epochs).fit(train_df)
        for loss in model.summary().objectiveHistory[1:]:
            state["losses"].append(loss)
            logger.info("epoch %d: loss %.5f", len(state["losses"]), loss)
        state["epochs_done"] += epochs
        if state["epochs_done"] >= parameters.epochs:
            return registered.register(
                model, parameters=hyperparams, losses=state["losses"]
            )
        state["weights"] = model.weights.toArray().tolist()
        checkpoints.record(**state)


def evaluate_network(
    objects: DataFrame,
    registered: RegisteredModel,
    version: int | None = None,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Classify the test images with a registered version (default: latest) and store the predictions and metrics."""
    version = registered.versions.get(version).number
    model = registered.load(MultilayerPerceptronClassificationModel, version)
    scored_df = classify(model, _build_examples(objects, "test", image_format))
    predictions = store(scored_df, f"{registered.folder}/predictions/{version}")
    registered.record_evaluation(
        version, "test", **compute_overall_metrics(predictions)
    )
    return predictions


def digit_classifier_training(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    parameters: NetworkParameters = DEFAULT_PARAMETERS,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Train a new version of the network on the ``digits`` bucket, reload it, and classify the test images."""
    objects = bucket_objects(spark, source, "digits", f"*{image_format.extension}")
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    version = train_network(objects, registered, parameters, image_format)
    if version is None:
        return create_empty_df(spark, PREDICTION_SCHEMA)
    return evaluate_network(objects, registered, version, image_format)


def nearest_mean_classifier(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict the label of the nearest class centroid (mean training image). Ties go to the lower label."""
    centroids = sorted(mean_vectors(train, "label", "pixels").collect())
    if not centroids:
        return test.limit(0).withColumn("predicted", F.col("label"))
    nearest_index = find_nearest_centroids(
        F.col("pixels"), np.array([row.pixels for row in centroids]), 1
    )[0]["cell"]
    return test.withColumn(
        "predicted", F.lit([row.label for row in centroids])[nearest_index]
    )


def classifier_evaluation(
    spark: SparkSession,
    source: str,
    *,
    classifier: Classifier = nearest_mean_classifier,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Return test counts, recall and F1 per digit, plus accuracy and weighted F1 in a row with a null label."""
    objects = bucket_objects(spark, source, "digits", f"*{image_format.extension}")
    train, test = (
        load_digit_images(objects, split, image_format, normalized=False)
        for split in ("train", "test")
    )
    return classification_report(classifier(train, test))
