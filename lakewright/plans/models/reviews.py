"""A six-class review text classifier: logistic regression on features computed independently of the labels."""

import logging
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.functions.text import words
from lakewright.operators.encoders import Encoder
from lakewright.operators.metrics import confusion_matrix, compute_overall_metrics
from lakewright.plans.datasets.reviews import parse_review_lines, with_review_fields
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.models.scoring import classify
from lakewright.session import create_small_df
from lakewright.sources.commits import CommittedTable, store
from lakewright.sources.objects import bucket_objects, object_text
from lakewright.sources.workspace import materialize, new_workspace

logger = logging.getLogger(__name__)

CLASSES = range(6)
MODEL_NAME = "review_classifier"

# Replaces the ``text`` column with ``features``, a fixed-length MLlib vector.
Featurizer = Callable[[DataFrame], DataFrame]


def word_presence(records: DataFrame) -> DataFrame:
    """Encode text as a sparse, binary, hashed bag-of-words vector. This is the default featurizer."""
    hashing_tf = HashingTF(
        inputCol="text", outputCol="features", numFeatures=2**14, binary=True
    )
    return hashing_tf.transform(records.withColumn("text", words(F.col("text")))).drop(
        "text"
    )


def make_embedding_featurizer(encoder: Encoder) -> Featurizer:
    """Return a featurizer that embeds text with a frozen encoder."""
    return lambda records: records.withColumn(
        "features", array_to_vector(encoder.embed(F.col("text")))
    ).drop("text")


def extract_valid_reviews(objects: DataFrame, quarantine_path: str) -> DataFrame:
    """Return split, text and label for lines with text and a known label. Write the rest to ``quarantine_path``."""
    rejection_reason = first_match(
        [
            (~F.col("is_json"), "invalid JSON"),
            (F.col("text").isNull(), "no text"),
            (F.col("label").isin(*CLASSES), None),
        ],
        "no known label",
    )
    lines = materialize(
        parse_review_lines(objects).select(
            "object_name",
            "line_no",
            "split",
            "text",
            "label",
            rejection_reason.alias("problem"),
        )
    )
    invalid_lines = lines.filter(F.col("problem").isNotNull()).select(
        "object_name", "line_no", "problem"
    )
    if (
        invalid_count := CommittedTable(objects.sparkSession, quarantine_path)
        .replace(invalid_lines)
        .facts["total_rows"]
    ):
        logger.warning(
            "%d review lines are not usable; see %s", invalid_count, quarantine_path
        )
    return lines.filter(F.col("problem").isNull()).select("split", "text", "label")


def fit_classifier(
    reviews: DataFrame,
    featurize: Featurizer,
    regularization: float = 0.001,
    max_iter: int = 25,
) -> LogisticRegressionModel:
    """Fit the classifier on the train split.

    One empty-text example is added per class. This smooths the class priors and ensures the model has all six classes
    even when some are missing from the data.
    """
    smoothing_df = create_small_df(
        reviews.sparkSession,
        [("", label) for label in CLASSES],
        "text string, label int",
    )
    train_df = (
        reviews.filter(F.col("split") == "train")
        .select("text", "label")
        .unionByName(smoothing_df)
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=regularization,
        maxIter=max_iter,
        standardization=False,
    )
    return estimator.fit(materialize(featurize(train_df)))


def review_classifier_confusion(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    featurize: Featurizer = word_presence,
) -> DataFrame:
    """Train and register the classifier, record its validation metrics, and return the validation confusion matrix."""
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    reviews = extract_valid_reviews(
        bucket_objects(spark, source, "reviews"), f"{registered.folder}/bad_lines"
    )
    model = fit_classifier(reviews, featurize)
    predictions = materialize(
        classify(model, featurize(reviews.filter(F.col("split") == "validation")))
    )
    registered.record_evaluation(
        registered.register(model), "validation", **compute_overall_metrics(predictions)
    )
    return confusion_matrix(predictions, CLASSES)


def score_review_objects(
    objects: DataFrame,
    registered: RegisteredModel,
    featurize: Featurizer = word_presence,
    version: int | None = None,
) -> DataFrame:
    """Classify objects that each hold one JSON review, using a registered model version.

    ``featurize`` must match the featurizer used in training. Predictions, the names of unreadable objects, and the
    metrics for labelled reviews are saved with the model.
    """
    version = registered.versions.get(version).number
    reviews = with_review_fields(objects, object_text()).select(
        "object_name", "label", "text"
    )
    store(
        reviews.filter(F.col("text").isNull()).select("object_name"),
        f"{registered.folder}/unreadable/{version}",
    )
    model = registered.load(LogisticRegressionModel, version)
    scored_df = classify(model, featurize(reviews.filter(F.col("text").isNotNull())))
    predictions = store(scored_df, f"{registered.folder}/predictions/{version}")
    registered.record_evaluation(
        version, "test", **compute_overall_metrics(predictions)
    )
    return predictions


def review_batch_inference(
    spark: SparkSession,
    source: str,
    *,
    registry: str | None = None,
    featurize: Featurizer = word_presence,
) -> DataFrame:
    """Classify the ``reviews`` bucket's test objects with the latest saved model, training one if there is none."""
    registered = RegisteredModel(
        spark, registry or new_workspace(spark, "models"), MODEL_NAME
    )
    if not registered.versions.exists():
        reviews = extract_valid_reviews(
            bucket_objects(spark, source, "reviews", "train/*"),
            f"{registered.folder}/bad_lines",
        )
        registered.register(fit_classifier(reviews, featurize))
    return score_review_objects(
        bucket_objects(spark, source, "reviews", "test/*.json"), registered, featurize
    )
