"""Exact-size train/test splits and deterministic subsets for smoke tests."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.layout import spread
from lakewright.operators.splits import take_fraction_by_key, split_randomly
from lakewright.sources.commits import CommitLog
from lakewright.sources.objects import bucket_objects, name_matches, put_objects
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import checkpoint, new_workspace


def smoke_test_subset(
    spark: SparkSession, source: str, *, fraction: float = 0.1
) -> DataFrame:
    """Return the first ``fraction`` of documents ordered by id. A smaller subset is always a prefix of a larger one."""
    documents = load_table(spark, source, "documents").select("doc_id", "text")
    return take_fraction_by_key(documents, "doc_id", fraction).select(
        "doc_id", "position", "text"
    )


def train_test_split(
    spark: SparkSession, source: str, *, train_share: float = 0.8, seed: int = 1
) -> DataFrame:
    """Randomly split the orders into train and test, with exactly ``round(count * train_share)`` train rows."""

    def compute_sizes(num_orders: int) -> dict[str, int]:
        train_size = round(num_orders * Fraction(str(train_share)))
        return {"train": train_size, "test": num_orders - train_size}

    return split_randomly(
        load_table(spark, source, "orders").select("o_orderkey"),
        "o_orderkey",
        compute_sizes,
        seed,
    )


def _compute_split_sizes(pairs: int) -> dict[str, int]:
    holdout_size = math.ceil(Fraction(pairs, 5))
    test_size = math.ceil(Fraction(holdout_size, 2))
    return {
        "train": pairs - holdout_size,
        "val": holdout_size - test_size,
        "test": test_size,
    }


def split_annotated_images(objects: DataFrame, output: str, seed: int) -> DataFrame:
    """Pair ``images/STEM.png`` with ``annotations/STEM.txt``, split the pairs 80/10/10, and return them.

    Each run publishes a new folder under ``output``, so no file lingers in the split that another seed gave it. It
    holds ``images/SPLIT``, ``annotations/SPLIT``, a ``manifest`` of those files, and the names that are ``unpaired``.
    """
    name = F.col("object_name")
    is_image = name_matches("images/*.png")
    is_annotation = name_matches("annotations/*.txt")
    files_df = objects.filter(is_image | is_annotation).select(
        name, "content", F.regexp_extract(name, r"(?s)/(.*)\.", 1).alias("stem")
    )
    stems = checkpoint(
        files_df.groupBy("stem").agg(
            F.max(F.when(is_image, name)).alias("image_name"),
            F.max(F.when(is_annotation, name)).alias("annotation_name"),
        )
    )
    is_paired = F.col("image_name").isNotNull() & F.col("annotation_name").isNotNull()
    pairs = split_randomly(stems.filter(is_paired), "stem", _compute_split_sizes, seed)
    target_path = F.array_join(
        F.array_insert(F.split(name, "/", 2), 2, F.col("split")), "/"
    )
    output_df = (
        spread(files_df)
        .join(pairs, "stem")
        .select(name, target_path.alias("placed_as"), "content")
    )
    with CommitLog(objects.sparkSession, output).publish(seed=seed) as commit:
        manifest = put_objects(output_df, commit.folder, "placed_as", "content").drop(
            "content"
        )
        manifest.write.parquet(f"{commit.folder}/manifest")
        stems.filter(~is_paired).write.parquet(f"{commit.folder}/unpaired")
    return pairs


def paired_annotation_split(
    spark: SparkSession, source: str, *, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Split the ``scenes`` bucket into train, val and test directories, keeping each image with its annotation."""
    output = output or new_workspace(spark, "annotated_splits")
    return split_annotated_images(bucket_objects(spark, source, "scenes"), output, seed)
