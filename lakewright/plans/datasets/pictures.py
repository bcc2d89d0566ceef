"""Load a directory of labelled colour or greyscale images of any size as normalised tensors.

Spark's image data source decodes PNG, JPEG, GIF and BMP, and column expressions reorder the samples, so no image data
passes through Python. Images are not resized, and the only join is against the small set of rejected files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import once
from lakewright.functions.numbers import first_match
from lakewright.session import batched_listing
from lakewright.sources.commits import store
from lakewright.sources.objects import read_objects
from lakewright.sources.scanned_files import relative_file_path
from lakewright.sources.workspace import materialize

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg", "gif", "bmp")

# PNG and JPEG signatures and trailers, plus the JPEG start-of-scan marker, as one character per byte.
_PNG_START = "\x89PNG\r\n\x1a\n"
_PNG_END = "IEND\xaeB`\x82"
_JPEG_START = "\xff\xd8"
_JPEG_SCAN = "\xff\xda"
_JPEG_END = "\xff\xd9"
# PNG bit depth and colour type (bytes 25-26, 1-based) for 16-bit greyscale without and with alpha.
_GREY_16_BIT_MARKERS = ("\x10\x00", "\x10\x04")


def _is_image_file(name: Column) -> Column:
    return name.contains("/") & F.lower(F.substring_index(name, ".", -1)).isin(
        *IMAGE_EXTENSIONS
    )


def _scan_image_files(
    spark: SparkSession, folder: str, source_format: str, column: str
) -> DataFrame:
    with batched_listing(spark):
        files_df = spark.read.load(folder, source_format, recursiveFileLookup=True)
    name = relative_file_path(spark, folder)
    return files_df.filter(_is_image_file(name)).select(
        name.alias("object_name"), column
    )


def _bytes_to_string(column: str) -> Column:
    """Decode a binary column to a string with one character per byte, so that Spark can search and split it."""
    return F.decode(column, "ISO-8859-1")


def _detect_image_error(content: Column) -> Column:
    """Detect errors the decoder misses: it silently pads truncated images and corrupts 16-bit greyscale ones."""
    is_png = content.startswith(_PNG_START)
    after_last_scan = F.substring_index(content, _JPEG_SCAN, -1)
    return first_match(
        [
            (is_png & ~content.contains(_PNG_END), "cut off"),
            (
                content.startswith(_JPEG_START) & ~after_last_scan.contains(_JPEG_END),
                "cut off",
            ),
            (
                is_png & F.substring(content, 25, 2).isin(*_GREY_16_BIT_MARKERS),
                "16-bit grey",
            ),
        ]
    )


def _to_channels_first(mean: float, std: float) -> Column:
    """Convert interleaved BGR ``samples`` to normalised, channels-first RGB, dropping any alpha channel."""
    num_pixels = F.col("width") * F.col("height")
    last_channel = F.col("channels") - 1

    def normalize_sample(index: Column) -> Column:
        sample = F.col("samples")[
            index % num_pixels * F.col("nChannels")
            + last_channel
            - F.call_function("div", index, num_pixels)
        ]
        return ((F.ascii(sample) / 255 - mean) / std).cast("float")

    return F.transform(
        F.sequence(F.lit(0), num_pixels * F.col("channels") - 1), normalize_sample
    )


def decode_images(
    spark: SparkSession, folder: str, mean: float = 0.5, std: float = 0.5
) -> DataFrame:
    """Decode the ``LABEL/...`` images in a directory to object_name, label, width, height, channels, pixels and error.

    ``channels`` is 1 for greyscale and 3 for colour. ``pixels`` holds (sample / 255 - mean) / std for each channel in
    row-major order from the top left. For invalid images, only object_name, label and ``error`` are populated.
    """
    raw_df = _scan_image_files(spark, folder, "binaryFile", "content").withColumn(
        "content", once(_bytes_to_string("content"))
    )
    invalid_df = materialize(
        raw_df.select(
            "object_name", _detect_image_error(F.col("content")).alias("error")
        ).dropna()
    )
    images = _scan_image_files(spark, folder, "image", "image").join(
        invalid_df, "object_name", "left_anti"
    )
    samples_df = images.select(
        "object_name",
        "image.*",
        once(F.split(_bytes_to_string("image.data"), "")).alias("samples"),
    )
    channels_df = samples_df.withColumn("channels", F.least("nChannels", F.lit(3)))
    is_decoded = F.col("width") > 0
    tensor_cols = {name: F.col(name) for name in ("width", "height", "channels")} | {
        "pixels": _to_channels_first(mean, std)
    }
    tensors = channels_df.select(
        "object_name",
        *(F.when(is_decoded, value).alias(name) for name, value in tensor_cols.items()),
        F.when(~is_decoded, "undecodable").alias("error"),
    )
    combined_df = tensors.unionByName(invalid_df, allowMissingColumns=True)
    return combined_df.select(
        "object_name",
        F.substring_index("object_name", "/", 1).alias("label"),
        *tensors.columns[1:],
    )


def load_images(
    spark: SparkSession, folder: str, output: str, mean: float = 0.5, std: float = 0.5
) -> DataFrame:
    """Write and return the tensors from ``decode_images``. All other image files are listed in ``output/quarantine``.

    This includes files that Spark's readers skip: empty files and names starting with ``_`` or ``.``.
    """
    decoded_df = decode_images(spark, folder, mean, std)
    stored_df = store(
        decoded_df.withColumn("refused", F.col("error").isNotNull()),
        f"{output}/tensors",
        ["refused"],
    )
    skip_reason = first_match(
        [
            (F.col("size_bytes") == 0, "empty"),
            (F.col("object_name").rlike(r"(?:\A|/)[._]"), "hidden"),
        ]
    )
    files_df = read_objects(spark, folder).filter(_is_image_file(F.col("object_name")))
    skipped_df = (
        files_df.select("object_name", skip_reason.alias("error"))
        .dropna()
        .join(stored_df, "object_name", "left_anti")
    )
    store(
        stored_df.filter("refused").select(skipped_df.columns).union(skipped_df),
        f"{output}/quarantine",
    )
    return stored_df.filter(~F.col("refused")).drop("error", "refused")
