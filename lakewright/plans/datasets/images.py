"""Convert labelled images stored as ``SPLIT/LABEL/NAME.png`` to tensors, other formats, tar shards and batches."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.text import remove_suffix
from lakewright.operators.layout import spread
from lakewright.operators.ordering import with_row_number
from lakewright.operators.splits import shuffle_into_batches
from lakewright.sources import files
from lakewright.sources.archives import pack_tars, extract_tar_members
from lakewright.sources.commits import CommitLog, store
from lakewright.sources.images import (
    GREY_PNG,
    PGM,
    ImageFormat,
    normalize_grey_pixels,
    decode_image_struct,
    transcode_image,
)
from lakewright.sources.objects import (
    bucket_objects,
    fetch_object,
    put_objects,
    read_objects,
)
from lakewright.sources.workspace import new_workspace

logger = logging.getLogger(__name__)

IMAGE_SIZE = 28

# Subtracting the midpoint and then dividing by it scales pixel values from [0, 255] to [-1, 1].
PIXEL_MIDPOINT = 127.5


def select_labelled_images(
    objects: DataFrame, max_label_digits: int = 9, image_format: ImageFormat = GREY_PNG
) -> DataFrame:
    """Return object_name, split, label and content for objects whose path matches a train or test image."""
    segments = F.split("object_name", "/")
    extension = re.escape(image_format.extension)
    is_valid_path = F.col("object_name").rlike(
        rf"\A(?:train|test)/[0-9]{{1,{max_label_digits}}}/[^/]*{extension}\z"
    )
    return objects.filter(is_valid_path).select(
        "object_name",
        F.get(segments, 0).alias("split"),
        F.get(segments, 1).try_cast("int").alias("label"),
        "content",
    )


def normalize_pixels(image_format: ImageFormat = GREY_PNG) -> Column:
    """Decode ``content`` to 784 row-major pixels in [-1, 1], or null if it is not a complete 28x28 greyscale image."""
    return normalize_grey_pixels(
        F.col("content"),
        IMAGE_SIZE,
        IMAGE_SIZE,
        PIXEL_MIDPOINT,
        PIXEL_MIDPOINT,
        image_format,
    )


def image_tensors(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Decode the ``digits`` bucket into flat, normalised pixel vectors with split and label.

    ``output`` is written in a single pass. Images that fail to decode go to the ``quarantined=true`` partition.
    """
    images = spread(
        select_labelled_images(
            bucket_objects(spark, source, "digits"), image_format=image_format
        )
    )
    decoded_df = images.select(
        "object_name", "split", "label", normalize_pixels(image_format).alias("pixels")
    )
    flagged_df = decoded_df.withColumn("quarantined", F.col("pixels").isNull())
    stored_df = store(
        flagged_df, output or new_workspace(spark, "image_tensors"), ["quarantined"]
    )
    return stored_df.filter(~F.col("quarantined")).drop("quarantined")


def publish_images(
    objects: DataFrame, output: str, stored_as: ImageFormat, publish_as: ImageFormat
) -> str:
    """Transcode each labelled image, write it as ``SPLIT/LABEL/NAME``, and return the directory of written images.

    Each run publishes a new directory under ``output``, isolating it from earlier or interrupted runs. The commit
    marker records the object count per split, and ``manifest`` flags images that failed to decode as ``quarantined``.
    """
    spark = objects.sparkSession
    target_name = F.concat(
        remove_suffix(F.col("object_name"), stored_as.extension),
        F.lit(publish_as.extension),
    )
    images = spread(
        select_labelled_images(objects, image_format=stored_as)
    ).withColumns(
        {
            "published_as": target_name,
            "content": transcode_image(F.col("content"), stored_as, publish_as),
        }
    )
    with CommitLog(spark, output).publish(extension=publish_as.extension) as commit:
        files.make_folder(spark, f"{commit.folder}/objects")
        written_df = put_objects(
            images, f"{commit.folder}/objects", "published_as", "content", verbatim=True
        )
        manifest = written_df.withColumn("quarantined", F.col("content").isNull()).drop(
            "content"
        )
        manifest.write.parquet(f"{commit.folder}/manifest")
        published_df = spark.read.parquet(f"{commit.folder}/manifest").filter(
            ~F.col("quarantined")
        )
        commit.facts["objects"] = dict(published_df.groupBy("split").count().collect())
    logger.info("images published per split: %s", commit.facts["objects"])
    return f"{commit.folder}/objects"


def image_dataset_publish(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    stored_as: ImageFormat = GREY_PNG,
    publish_as: ImageFormat = PGM,
) -> DataFrame:
    """Publish the ``digits`` bucket in another format, one object per image, then read back and decode the output."""
    output = output or new_workspace(spark, "published_images")
    published_dir = publish_images(
        bucket_objects(spark, source, "digits"), output, stored_as, publish_as
    )
    images = select_labelled_images(
        read_objects(spark, published_dir), image_format=publish_as
    )
    decoded_df = images.withColumn(
        "image", decode_image_struct(F.col("content"), publish_as)
    )
    return decoded_df.select("object_name", "split", "label", "image.*")


def write_shards(images: DataFrame, output: str, shard_size: int) -> None:
    """Pack labelled images, unmodified, into ``SPLIT/NUMBER.tar`` shards. A partial final shard is kept.

    Images are sorted by file name to interleave the labels. Each run publishes the shards and their ``manifest`` to a
    new directory under ``output``, isolating them from interrupted runs and runs with a different shard size.
    """
    if shard_size < 1:
        raise ValueError("a shard holds at least one image")
    non_null_df = images.filter(F.col("content").isNotNull()).select(
        "object_name", "split", "content"
    )
    numbered_df = with_row_number(
        non_null_df,
        [F.substring_index("object_name", "/", -1), "object_name"],
        ["split"],
    )
    shard_no = F.call_function("div", "position", F.lit(shard_size))
    members = numbered_df.select(
        F.format_string("%s/%08d.tar", "split", shard_no).alias("object_name"),
        "position",
        F.substring_index("object_name", "/", -2).alias("member_name"),
        "content",
    )
    with CommitLog(images.sparkSession, output).publish(
        shard_size=shard_size
    ) as commit:
        shards = put_objects(
            pack_tars(members), commit.folder, "object_name", "content"
        )
        shards.select("object_name").write.parquet(f"{commit.folder}/manifest")


def read_shards(spark: SparkSession, output: str) -> DataFrame:
    """Read the samples from the manifest's shards as split, shard_no, position, member_name, label and content.

    A corrupt shard fails the read, since skipping it would silently shrink the training set.
    """
    commit_dir = CommitLog(spark, output).get().folder
    manifest = spread(
        spark.read.schema("object_name string").parquet(f"{commit_dir}/manifest")
    )
    members = extract_tar_members(
        manifest.withColumn(
            "content", fetch_object(spark, commit_dir, F.col("object_name"))
        )
    )
    integrity_check = F.assert_true(
        F.col("error").isNull(), F.concat_ws(": ", "object_name", "error")
    ).isNull()
    return members.filter(integrity_check).select(
        F.substring_index("object_name", "/", 1).alias("split"),
        F.regexp_extract("object_name", r"(\d+)\.tar", 1)
        .cast("bigint")
        .alias("shard_no"),
        "position",
        "member_name",
        F.substring_index("member_name", "/", 1).try_cast("int").alias("label"),
        "content",
    )


def image_tar_shards(
    spark: SparkSession, source: str, *, output: str | None = None, shard_size: int = 10
) -> DataFrame:
    """Pack the ``digits`` bucket into tar shards, then read back each sample with its size and SHA-256 checksum."""
    output = output or new_workspace(spark, "image_shards")
    write_shards(
        select_labelled_images(bucket_objects(spark, source, "digits", "*.png")),
        output,
        shard_size,
    )
    return (
        read_shards(spark, output)
        .withColumn("size_bytes", F.octet_length("content").cast("bigint"))
        .withColumn("content_sha256", F.sha2("content", 256))
        .drop("content")
    )


def shuffled_worker_batches(
    spark: SparkSession,
    source: str,
    *,
    seed: int = 0,
    workers: int = 2,
    batch_size: int = 32,
) -> DataFrame:
    """Shuffle the training images with a seed and assign them to workers in batches. Only object names are read."""
    samples = bucket_objects(spark, source, "digits", "train/*.png").select(
        "object_name"
    )
    return shuffle_into_batches(samples, "object_name", seed, workers, batch_size)
