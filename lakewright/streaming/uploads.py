"""Process each uploaded object once, triggered by its upload notification."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.numbers import first_match
from lakewright.operators.detection import Detector, detect_boxes, load_default_detector
from lakewright.operators.extraction import NO_EXTRACTORS, Extractors, extract_text
from lakewright.operators.joins import filter_new_rows
from lakewright.operators.layout import spread
from lakewright.plans.lakehouse.compaction import compact
from lakewright.session import create_small_df
from lakewright.sources.commits import CommittedTable, read_committed_table
from lakewright.sources.images import GREY_PNG, ImageFormat
from lakewright.sources.objects import (
    OBJECTS_PREFIX,
    bucket_objects,
    metadata_field,
    read_objects_by_name,
)
from lakewright.sources.tables import stream_table
from lakewright.sources.workspace import cached, new_workspace
from lakewright.streaming.events import extract_upload_notifications
from lakewright.streaming.sinks import StreamRun, await_queries

BATCHES_PER_COMPACTION = 64
MOST_PUSHED_NAMES = 10_000

# Returns exactly one result row per object, including its object_name. Missing objects are passed with null content.
Processor = Callable[[DataFrame], DataFrame]


def describe_documents(
    objects: DataFrame, extractors: Extractors = NO_EXTRACTORS
) -> DataFrame:
    """Extract each document's text and metadata. If there is no text, ``status`` gives the reason."""
    title = metadata_field("title").alias("title")
    extracted_df = extract_text(objects, extractors)
    return extracted_df.select(
        "object_name", "status", "text", "content_type", "size_bytes", title
    )


def describe_pictures(
    pictures: DataFrame,
    load_detector: Callable[[], Detector] = load_default_detector,
    min_confidence: float = 0.5,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Return each image's bounding ``boxes`` that meet ``min_confidence`` and its ``status``: ok, missing or undecodable."""
    status = first_match(
        [
            (F.col("content").isNull(), "missing"),
            (F.col("boxes").isNull(), "undecodable"),
        ],
        "ok",
    )
    boxes = detect_boxes(F.col("content"), load_detector, min_confidence, image_format)
    return pictures.withColumn("boxes", boxes).select(
        "object_name", status.alias("status"), "boxes"
    )


def _name_pushdown_filter(names: DataFrame) -> Column:
    """Build a pushdown predicate on ``object_name``: an IN list for small batches, otherwise a min/max range."""
    collected_names = [name for (name,) in names.take(MOST_PUSHED_NAMES + 1)]
    if len(collected_names) <= MOST_PUSHED_NAMES:
        return F.col("object_name").isin(collected_names)
    return F.col("object_name").between(
        *names.agg(F.min("object_name"), F.max("object_name")).first()
    )


def fetch_uploaded_objects(names: DataFrame, source: str, bucket: str) -> DataFrame:
    """Fetch objects by name. A missing object yields a row with only ``object_name`` set.

    Object-store sources are read directly by name, without listing the bucket. For table sources, the name filter is
    pushed down to the scan so that it skips row groups that cannot match.
    """
    if source.startswith(OBJECTS_PREFIX):
        return read_objects_by_name(
            spread(names), source.removeprefix(OBJECTS_PREFIX) + bucket
        )
    objects = bucket_objects(names.sparkSession, source, bucket).filter(
        _name_pushdown_filter(names)
    )
    missing_names = names.join(
        objects.select("object_name"), "object_name", "left_anti"
    )
    return (
        spread(objects)
        .join(names, "object_name")
        .unionByName(missing_names, allowMissingColumns=True)
    )


def start_upload_processing(
    deliveries: DataFrame,
    objects_source: str,
    bucket: str,
    process: Processor,
    output: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Fetch the objects in a bucket's upload notifications, apply ``process`` and append to ``output/results``.

    Object names are deduplicated against the results table, so duplicate notifications and replayed batches add no
    rows, and no streaming state grows with the number of objects. Results are sorted by name so that each batch's
    lookup can skip most of the data.
    """
    results = CommittedTable(deliveries.sparkSession, f"{output}/results")
    empty_df = create_small_df(deliveries.sparkSession, [], "object_name string")
    results.create(
        process(fetch_uploaded_objects(empty_df, objects_source, bucket)).schema
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as uploaded_names:
            existing_results = results.read().filter(
                _name_pushdown_filter(uploaded_names)
            )
            with cached(
                filter_new_rows(uploaded_names, existing_results, ["object_name"])
            ) as new_names:
                if not new_names.count():
                    return
                new_results = process(
                    fetch_uploaded_objects(new_names, objects_source, bucket)
                )
                commit = results.append(new_results.sortWithinPartitions("object_name"))
        if commit.number % BATCHES_PER_COMPACTION == 0:
            compact(results, sort_by=["object_name"])

    return [
        run.for_each_batch(
            extract_upload_notifications(deliveries, bucket), "uploads", process_batch
        )
    ]


def _process_pending_uploads(
    spark: SparkSession, source: str, bucket: str, process: Processor, output: str
) -> DataFrame:
    deliveries = stream_table(spark, source, "bucket_events")
    await_queries(
        start_upload_processing(
            deliveries, source, bucket, process, output, StreamRun.catch_up(output)
        )
    )
    return read_committed_table(spark, f"{output}/results")


def extract_text_on_upload(
    spark: SparkSession,
    source: str,
    *,
    bucket: str = "corpus",
    output: str | None = None,
    extractors: Extractors = NO_EXTRACTORS,
) -> DataFrame:
    """Incrementally extract text and metadata from each document with an upload notification."""
    process = partial(describe_documents, extractors=extractors)
    return _process_pending_uploads(
        spark, source, bucket, process, output or new_workspace(spark, "extracted_text")
    )


def detect_objects_on_upload(
    spark: SparkSession,
    source: str,
    *,
    bucket: str = "frames",
    output: str | None = None,
    load_detector: Callable[[], Detector] = load_default_detector,
    min_confidence: float = 0.5,
    image_format: ImageFormat = GREY_PNG,
) -> DataFrame:
    """Return the bounding boxes that meet ``min_confidence`` for each image with an upload notification.

    The stored results also include missing and undecodable images.
    """

    def process(pictures: DataFrame) -> DataFrame:
        return describe_pictures(pictures, load_detector, min_confidence, image_format)

    results = _process_pending_uploads(
        spark, source, bucket, process, output or new_workspace(spark, "detections")
    )
    return results.select("object_name", F.inline("boxes"))
