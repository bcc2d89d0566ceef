"""Ingest object-store webhook deliveries into an event log and a table of the latest event per file.

A payload is either a notification with a ``Records`` array, or a single file event with a ``data`` object.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.evaluation import once
from lakewright.functions.numbers import first_match
from lakewright.functions.parsing import (
    is_json,
    extract_json_fields,
    parse_json,
    parse_whole,
)
from lakewright.operators.aggregates import first_per_key
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import stream_table
from lakewright.sources.workspace import new_workspace
from lakewright.streaming.sinks import StreamRun, await_queries

# Parse records as strings first so that a schema mismatch in one record does not affect the others.
_PAYLOAD_SCHEMA = """
    Records array<string>, event_type string,
    data struct<bucket_name: string, file_name: string, file_size: string>"""
_RECORD_SCHEMA = "eventName string, s3 struct<bucket: struct<name: string>, object: struct<key: string, size: string>>"


def _parse_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn(
        "document", once(parse_json(F.col("payload"), _PAYLOAD_SCHEMA))
    )


def _entry_struct(
    event_name: Column, bucket: Column, key: Column, size: Column
) -> Column:
    size_bytes = parse_whole(size).alias("size_bytes")
    return F.struct(
        event_name.alias("event_name"),
        bucket.alias("bucket"),
        key.alias("object_name"),
        size_bytes,
    )


def _notification_entries() -> Column:
    def to_entry(record: Column) -> Column:
        return _entry_struct(
            record.eventName,
            record.s3.bucket["name"],
            record.s3.object.key,
            record.s3.object.size,
        )

    return F.transform(
        F.transform(
            "document.Records", lambda text: extract_json_fields(text, _RECORD_SCHEMA)
        ),
        to_entry,
    )


def _payload_entries() -> Column:
    """Return the log entries of a parsed payload, or null if it matches neither payload format."""
    data = F.col("document.data")
    file_event = _entry_struct(
        F.col("document.event_type"), data.bucket_name, data.file_name, data.file_size
    )
    return F.coalesce(
        _notification_entries(), F.when(data.isNotNull(), F.array(file_event))
    )


def extract_log_entries(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into one row per record. Names are neither unescaped nor case-folded."""
    records = _parse_deliveries(deliveries).select(
        "event_id",
        "event_ts",
        F.posexplode(_payload_entries()).alias("record_no", "entry"),
    )
    return records.select("event_id", "event_ts", "record_no", "entry.*")


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that produce no log entries, with a rejection ``reason``."""
    record_count = F.array_size("document.Records")
    reason = first_match(
        [
            (F.col("payload").isNull(), "no payload"),
            (F.col("document").isNull() & ~is_json(F.col("payload")), "invalid JSON"),
            (record_count == 0, "no records"),
            (record_count.isNull() & F.col("document.data").isNull(), "unknown shape"),
        ]
    )
    return (
        _parse_deliveries(deliveries)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop("document")
    )


def extract_upload_notifications(deliveries: DataFrame, bucket: str) -> DataFrame:
    """Return the ``object_name`` of each upload notification for a bucket, without deduplicating."""
    is_upload = F.col("event_name").startswith("s3:ObjectCreated") & (
        F.col("bucket") == bucket
    )
    records = _parse_deliveries(deliveries).select(F.inline(_notification_entries()))
    return records.filter(is_upload & F.col("object_name").isNotNull()).select(
        "object_name"
    )


def start_event_log(
    deliveries: DataFrame, namespace: Namespace, table: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append each delivery's entries to a log table, and deliveries with no entries to ``TABLE_quarantine``."""
    return [
        run.to_table(extract_log_entries(deliveries), namespace, table),
        run.to_table(
            get_rejected_deliveries(deliveries), namespace, f"{table}_quarantine"
        ),
    ]


def bucket_event_log(
    spark: SparkSession, source: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Incrementally load deliveries into the ``event_log`` table. Redelivered events are not deduplicated."""
    namespace = namespace or Namespace.scratch(spark, "events")
    deliveries = stream_table(spark, source, "bucket_events")
    await_queries(
        start_event_log(
            deliveries, namespace, "event_log", StreamRun.catch_up(namespace.location)
        )
    )
    return namespace.read("event_log")


def latest_events(spark: SparkSession, output: str) -> CommittedTable:
    """Return the table of the latest event per file name, ranked by event time and then ID, not arrival order."""
    return CommittedTable(spark, f"{output}/latest")


def start_latest_events(
    deliveries: DataFrame, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Upsert file events into the latest-events table. Delete events are stored like any other event."""
    data = F.col("document.data")
    name, bucket, size = (
        data[field].alias(field) for field in ("file_name", "bucket_name", "file_size")
    )
    events = _parse_deliveries(deliveries).select(
        name, "event_id", "event_ts", "document.event_type", bucket, size
    )
    latest_df = first_per_key(
        events.dropna(subset="file_name"),
        ["file_name"],
        ["event_ts", "event_id"],
        last=True,
    )
    return [
        run.upsert(
            latest_df,
            ["file_name"],
            "latest",
            latest_events(deliveries.sparkSession, output),
        )
    ]


def latest_file_event(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Process pending deliveries and return the latest event for each file name."""
    output = output or new_workspace(spark, "latest_events")
    await_queries(
        start_latest_events(
            stream_table(spark, source, "bucket_events"),
            output,
            StreamRun.catch_up(output),
        )
    )
    return latest_events(spark, output).read()
