"""Publish taxi trips as framed Avro messages and ingest them into files, tables and a running aggregate.

Each ``start_`` function takes a message stream and returns its active queries. The job entry points process the
available messages in a source's ``trip_topic`` and return the stored result. Rerunning with the same ``output`` resumes
from the checkpoint.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.formatting import zero_pad
from lakewright.functions.numbers import WIDE_MONEY, first_match, to_amount, total
from lakewright.functions.parsing import parse_double, parse_timestamp, parse_whole
from lakewright.operators.layout import spread
from lakewright.sources import avro
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable, store
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.objects import bucket_objects
from lakewright.sources.tables import stream_table
from lakewright.sources.workspace import materialize, new_workspace
from lakewright.streaming.sinks import StreamRun, await_queries
from lakewright.streaming.topics import publish_to_folder

logger = logging.getLogger(__name__)

# Trip record fields and their Avro types, in schema order.
TRIP_FIELDS = {
    "vendor_id": "long",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code_id": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "long",
    "do_location_id": "long",
    "payment_type": "long",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}
FIRST_SCHEMA_ID = 1
TRIP_SCHEMAS = {
    FIRST_SCHEMA_ID: TRIP_FIELDS,
    2: TRIP_FIELDS | {"congestion_surcharge": "double"},
}
TRIP_CSV_LAYOUT = CsvLayout(
    {
        name: "bigint" if avro_type == "long" else avro_type
        for name, avro_type in TRIP_FIELDS.items()
    }
)

_POSITION_COLUMNS = ["topic_partition", "msg_offset"]
_ORIGIN_COLUMNS = ["object_name", "line_no"]

SchemasById = Mapping[int, avro.RecordSchema]


def _csv_field(name: str) -> Column:
    """Parse a CSV field as its non-nullable Avro type. Missing doubles become NaN and strings are left unchanged."""
    text = TRIP_CSV_LAYOUT.field(name)
    by_type = {
        "long": parse_whole(text),
        "double": F.coalesce(parse_double(text), F.lit(float("nan"))),
        "string": text,
    }
    return by_type[TRIP_FIELDS[name]].alias(name)


def _has_invalid_long() -> Column:
    return reduce(
        or_,
        (
            TRIP_CSV_LAYOUT.value(name).isNull()
            for name, avro_type in TRIP_FIELDS.items()
            if avro_type == "long"
        ),
    )


def _encode_lines(lines: DataFrame, *keep: Column | str) -> DataFrame:
    """Encode each CSV line as a ``msg_value``, dropping lines with the wrong field count or an invalid integer."""
    message = avro.encode(
        F.struct(*map(_csv_field, TRIP_FIELDS)), TRIP_FIELDS, FIRST_SCHEMA_ID
    )
    return lines.filter(TRIP_CSV_LAYOUT.fits & ~_has_invalid_long()).select(
        *keep, message.alias("msg_value")
    )


def _read_folder_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = spark.read.text(input_dir, pathGlobFilter="*.csv", recursiveFileLookup=True)
    return TRIP_CSV_LAYOUT.with_fields(
        lines.select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )
    )


def encode_trip_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode the trips in a directory's CSV files as messages. Files are read in splits, so they can be any size."""
    return _encode_lines(_read_folder_lines(spark, input_dir))


def get_rejected_trip_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file``, ``line`` and ``reason`` for each non-header line that ``encode_trip_folder`` drops."""
    reason = first_match(
        [
            (~TRIP_CSV_LAYOUT.fits, f"expected {len(TRIP_FIELDS)} fields"),
            (_has_invalid_long(), "not a whole number"),
        ]
    )
    lines = _read_folder_lines(spark, input_dir).filter(
        F.col("line") != ",".join(TRIP_FIELDS)
    )
    return lines.select("file", "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def trip_topic_publish(
    spark: SparkSession, source: str, *, output: str | None = None, partitions: int = 3
) -> DataFrame:
    """Publish the ``trips`` bucket's CSV files as messages. The other trip jobs can use ``output`` as their source.

    Lines that cannot be encoded are written to ``output/quarantine``.
    """
    output = output or new_workspace(spark, "trip_topic")
    objects = bucket_objects(spark, source, "trips", "*.csv")
    store(
        TRIP_CSV_LAYOUT.rejects(
            objects, F.when(_has_invalid_long(), "not a whole number")
        ),
        f"{output}/quarantine",
    )
    lines = TRIP_CSV_LAYOUT.lines(spread(objects.select("object_name", "content")))
    payloads = materialize(
        _encode_lines(lines, "object_name", F.col("line_no").cast("bigint"))
    )
    topic_df = publish_to_folder(
        payloads, _ORIGIN_COLUMNS, f"{output}/trip_topic.parquet", partitions
    )
    logger.info("%d trip messages are published in %s", topic_df.count(), output)
    return topic_df.select(*_ORIGIN_COLUMNS, *_POSITION_COLUMNS, "msg_value")


def _decode_messages(
    messages: DataFrame, schemas: SchemasById | None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Drop null-valued messages and add ``schema_id`` and the decoded ``trip``, which is null if decoding fails.

    Without ``schemas``, all messages use the first schema. This is safe because later versions only append fields.
    """
    value = F.col("msg_value")
    writer_schema_id = (
        avro.schema_id(value)
        if schemas
        else F.when(avro.has_valid_header(value), FIRST_SCHEMA_ID)
    )
    trip = avro.decode(
        value, F.col("schema_id"), schemas or {FIRST_SCHEMA_ID: TRIP_FIELDS}, keep
    )
    return (
        messages.filter(value.isNotNull())
        .withColumn("schema_id", writer_schema_id)
        .withColumn("trip", trip)
    )


def decode_trips(
    messages: DataFrame,
    schemas: SchemasById | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each decodable message's partition, offset and trip fields, plus ``schema_id`` if ``schemas`` is given."""
    decoded_df = _decode_messages(messages, schemas, keep).filter(
        F.col("trip").isNotNull()
    )
    return decoded_df.select(
        *_POSITION_COLUMNS, *(["schema_id"] if schemas else []), "trip.*"
    )


def get_undecodable_trips(
    messages: DataFrame, schemas: SchemasById | None = None
) -> DataFrame:
    """Return the partition, offset, value and ``reason`` for each non-null message that ``decode_trips`` drops."""
    known_schemas = schemas or {FIRST_SCHEMA_ID: TRIP_FIELDS}
    minimal_projection = [name for schema in known_schemas.values() for name in schema][
        :1
    ]
    reason = first_match(
        [
            (~avro.has_valid_header(F.col("msg_value")), "not a framed message"),
            (F.col("schema_id").isin(*known_schemas), "incomplete record"),
        ],
        "unknown schema id",
    )
    failures = _decode_messages(messages, schemas, minimal_projection).filter(
        F.col("trip").isNull()
    )
    return failures.select(*_POSITION_COLUMNS, "msg_value", reason.alias("reason"))


def start_trips_to_parquet(
    messages: DataFrame, output: Namespace | str, run: StreamRun
) -> list[StreamingQuery]:
    """Append decoded trips to ``trips`` and undecodable messages to ``quarantine``, in a directory or a namespace."""
    return [
        run.append(decode_trips(messages), output, "trips"),
        run.append(get_undecodable_trips(messages), output, "quarantine"),
    ]


def trip_stream_to_parquet(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Decode the trip topic into a Parquet directory, processing each message exactly once."""
    output = output or new_workspace(spark, "trip_files")
    messages = stream_table(spark, source, "trip_topic")
    await_queries(start_trips_to_parquet(messages, output, StreamRun.catch_up(output)))
    return spark.read.schema(decode_trips(messages).schema).parquet(f"{output}/trips")


def start_trips_to_table(
    messages: DataFrame,
    namespace: Namespace,
    table: str,
    run: StreamRun,
    schemas: SchemasById = TRIP_SCHEMAS,
) -> list[StreamingQuery]:
    """Append trips of all known schema versions to one table, and undecodable messages to ``TABLE_quarantine``."""
    return [
        run.to_table(decode_trips(messages, schemas), namespace, table),
        run.to_table(
            get_undecodable_trips(messages, schemas), namespace, f"{table}_quarantine"
        ),
    ]


def trip_stream_to_table(
    spark: SparkSession,
    source: str,
    *,
    namespace: Namespace | None = None,
    schemas: SchemasById = TRIP_SCHEMAS,
) -> DataFrame:
    """Stream the trip topic into the ``trips`` table, decoding each message with its writer schema."""
    namespace = namespace or Namespace.scratch(spark, "trips")
    messages = stream_table(spark, source, "trip_topic")
    await_queries(
        start_trips_to_table(
            messages,
            namespace,
            "trips",
            StreamRun.catch_up(namespace.location),
            schemas,
        )
    )
    return namespace.read("trips")


def _build_archive_rows(messages: DataFrame, segment_size: int) -> DataFrame:
    start_offset = F.col("msg_offset") - F.pmod("msg_offset", F.lit(segment_size))
    segmented_df = messages.withColumn("segment", zero_pad(start_offset, 10))
    # Repartition so each batch writes one file per segment. Decode afterwards, as raw values are cheaper to shuffle.
    repartitioned_df = segmented_df.repartition("topic_partition", "segment")
    return _decode_messages(repartitioned_df, TRIP_SCHEMAS).select(
        *segmented_df.columns, "schema_id", "trip.*"
    )


def start_topic_archive(
    messages: DataFrame,
    output: Namespace | str,
    run: StreamRun,
    segment_size: int = 10_000,
) -> list[StreamingQuery]:
    """Archive every non-null message, decoded where possible, under ``topic_partition=P/segment=START``.

    A segment is a fixed offset range, so a message's output partition does not depend on its arrival time. The archive
    is written to ``segments``, in a directory or a namespace.
    """
    archive_df = _build_archive_rows(messages, segment_size)
    return [run.append(archive_df, output, "segments", ["topic_partition", "segment"])]


def trip_topic_archive(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    segment_size: int = 10_000,
) -> DataFrame:
    """Archive the trip topic, then read the archive back and return per-segment statistics."""
    output = output or new_workspace(spark, "trip_archive")
    messages = stream_table(spark, source, "trip_topic")
    await_queries(
        start_topic_archive(messages, output, StreamRun.catch_up(output), segment_size)
    )
    return (
        spark.read.schema(_build_archive_rows(messages, segment_size).schema)
        .parquet(f"{output}/segments")
        .groupBy(
            "topic_partition", F.col("segment").cast("bigint").alias("start_offset")
        )
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.sum(F.octet_length("msg_value")).alias("value_bytes"),
        )
    )


def revenue_summary(spark: SparkSession, output: str) -> CommittedTable:
    """Return the table of trip counts and revenue by pickup date and zone."""
    return CommittedTable(spark, f"{output}/summary")


def start_daily_revenue(
    messages: DataFrame, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Aggregate trips by pickup date and zone, including all late data. Unparseable pickup times get a null date."""
    trips = decode_trips(
        messages, keep=["pickup_datetime", "pu_location_id", "total_amount"]
    ).select(
        parse_timestamp(F.col("pickup_datetime")).cast("date").alias("pickup_date"),
        "pu_location_id",
        to_amount("total_amount").alias("amount"),
    )
    keys = ["pickup_date", "pu_location_id"]
    revenue = total("amount", as_type=WIDE_MONEY)
    summary = trips.groupBy(*keys).agg(
        F.count("*").alias("trips"), revenue.alias("revenue")
    )
    return [
        run.upsert(
            summary, keys, "summary", revenue_summary(messages.sparkSession, output)
        )
    ]


def trip_stream_daily_revenue(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update trip counts and revenue by pickup date and zone from the trip topic."""
    output = output or new_workspace(spark, "trip_revenue")
    await_queries(
        start_daily_revenue(
            stream_table(spark, source, "trip_topic"),
            output,
            StreamRun.catch_up(output),
        )
    )
    return revenue_summary(spark, output).read()
