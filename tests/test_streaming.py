"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts.

The events and malformed messages built here are synthetic.
"""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakewright.operators.detection import Box
from lakewright.session import create_small_df
from lakewright.sources.commits import read_committed_table
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.tables import stream_table
from lakewright.streaming import events, topics, trips, uploads
from lakewright.streaming.file_drops import start_csv_load
from lakewright.streaming.sinks import StreamRun, await_queries
from tests import brute_force
from tests.support import (
    add_file,
    assert_rows,
    physical_plan,
    read_records,
    settings,
    make_object_records,
    write_tables,
)


def uncommit_last_batch(folder):
    """Simulate a crash just before the last batch commits, for every checkpoint under the folder."""
    for commits_dir in folder.glob("**/checkpoint/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_incrementally_with_replay(spark, job, folder, table, records, **job_kwargs):
    """Run a job after each of three out-of-order input batches, forcing a batch replay after the second."""
    for batch_index in (2, 0, 1):
        result_df = job(
            spark,
            add_file(folder / "source", table, records[batch_index::3]),
            **job_kwargs,
        )
        if batch_index == 0:
            uncommit_last_batch(folder)
    return result_df


def position(message):
    return message["topic_partition"], message["msg_offset"]


@pytest.fixture
def messages(tables):
    return read_records(tables, "trip_topic")


def test_trips_are_written_to_parquet_exactly_once(spark, messages, tmp_path):
    result_df = run_incrementally_with_replay(
        spark,
        trips.trip_stream_to_parquet,
        tmp_path,
        "trip_topic",
        messages,
        output=str(tmp_path),
    )
    non_null_messages = [
        message for message in messages if message["msg_value"] is not None
    ]
    decoded = {
        position(message): brute_force.decode_avro_record(
            message["msg_value"], trips.TRIP_FIELDS
        )
        for message in non_null_messages
    }
    assert_rows(
        result_df,
        [
            (*partition_offset, *record)
            for partition_offset, record in decoded.items()
            if record
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "topic_partition", "msg_offset"
    )
    assert_rows(
        quarantined_df,
        [
            partition_offset
            for partition_offset, record in decoded.items()
            if not record
        ],
    )


def test_all_trip_schema_versions_are_written_to_one_table(
    spark, messages, tmp_path, namespace
):
    result_df = run_incrementally_with_replay(
        spark,
        trips.trip_stream_to_table,
        tmp_path,
        "trip_topic",
        messages,
        namespace=namespace,
    )
    non_null_messages = [
        message for message in messages if message["msg_value"] is not None
    ]
    expected = []
    for message in non_null_messages:
        version = int.from_bytes(message["msg_value"][1:5])
        if version in (1, 2) and (
            record := brute_force.decode_avro_record(
                message["msg_value"], trips.TRIP_SCHEMAS[version]
            )
        ):
            expected.append((*position(message), version, *(*record, None)[:18]))
    assert_rows(result_df, expected)
    reasons = Counter(
        row.reason for row in namespace.read("trips_quarantine").collect()
    )
    assert set(reasons) == {
        "not a framed message",
        "incomplete record",
        "unknown schema id",
    }
    assert reasons.total() == len(non_null_messages) - len(expected)


def test_schema_evolution_adds_new_columns(spark, tmp_path, namespace):
    schemas = {}
    for version, schema, values in [
        (7, {"a": "long"}, (1,)),
        (9, {"b": "string", "a": "long"}, ("x", 2)),
    ]:
        schemas[version] = schema
        value = brute_force.encode_avro_message(version, schema, values)
        message = {"topic_partition": 0, "msg_offset": version, "msg_value": value}
        source = add_file(tmp_path, "trip_topic", [message])
        result_df = trips.trip_stream_to_table(
            spark, source, namespace=namespace, schemas=schemas
        )
    assert_rows(result_df, [(0, 7, 7, 1, None), (0, 9, 9, 2, "x")])


def test_archive_is_independent_of_arrival_order(spark, tables, messages, tmp_path):
    result_df = run_incrementally_with_replay(
        spark,
        trips.trip_topic_archive,
        tmp_path,
        "trip_topic",
        messages,
        output=str(tmp_path),
    )
    assert_rows(result_df, trips.trip_topic_archive(spark, tables))
    assert list(
        tmp_path.glob("segments/topic_partition=0/segment=0000010000/*.snappy.parquet")
    )
    archived_df = spark.read.parquet(f"{tmp_path}/segments")
    assert (
        0
        < archived_df.filter("total_amount IS NULL").count()
        < archived_df.count() / 10
    )


def test_revenue_counts_every_message_once(spark, messages, tmp_path):
    job = trips.trip_stream_daily_revenue
    result_df = run_incrementally_with_replay(
        spark, job, tmp_path, "trip_topic", messages, output=str(tmp_path)
    )
    groups = defaultdict(list)
    for record in filter(
        None,
        (
            brute_force.decode_avro_record(message["msg_value"], trips.TRIP_FIELDS)
            for message in messages
        ),
    ):
        trip = dict(zip(trips.TRIP_FIELDS, record))
        pickup_date = (
            datetime.fromisoformat(trip["pickup_datetime"]).date()
            if trip["pickup_datetime"]
            else None
        )
        groups[pickup_date, trip["pu_location_id"]].append(trip["total_amount"])

    def sum_revenue(amounts):
        rounded_amounts = [
            Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount in amounts
            if abs(amount) < 1e13
        ]
        return sum(rounded_amounts) if rounded_amounts else None

    assert_rows(
        result_df,
        [
            (*group_key, len(amounts), sum_revenue(amounts))
            for group_key, amounts in groups.items()
        ],
    )


def expected_messages(files):
    def parse_double(text):
        return float(text) if text.lstrip("-")[:1].isdigit() else math.nan

    parsers = [
        {"long": int, "double": parse_double, "string": str}[field_type]
        for field_type in trips.TRIP_FIELDS.values()
    ]
    for file in files:
        for line_no, line in list(enumerate(file["content"].decode().splitlines(), 1))[
            1:
        ]:
            try:
                values = [
                    parse(text)
                    for parse, text in zip(parsers, line.split(","), strict=True)
                ]
            except ValueError:
                yield file["object_name"], line_no, None
            else:
                yield file["object_name"], line_no, brute_force.encode_avro_message(
                    1, trips.TRIP_FIELDS, values
                )


def test_published_topic_has_contiguous_offsets_and_is_readable_downstream(
    spark, tables, tmp_path
):
    files = read_records(tables, "bucket_objects", bucket="trips")
    topic = str(tmp_path / "topic")
    trips.trip_topic_publish(
        spark, write_tables(tmp_path, bucket_objects=files[-1:]), output=topic
    )
    published_df = trips.trip_topic_publish(spark, tables, output=topic)
    lines = list(expected_messages(files))
    assert_rows(
        published_df.select("object_name", "line_no", "msg_value"),
        [line for line in lines if line[2]],
    )
    rejected_df = read_committed_table(spark, f"{topic}/quarantine").select(
        "object_name", "line_no"
    )
    assert_rows(rejected_df, [line[:2] for line in lines if not line[2]])
    offsets = dict(
        published_df.groupBy("topic_partition")
        .agg(F.sort_array(F.collect_list("msg_offset")))
        .collect()
    )
    assert offsets == {
        partition: list(range(len(offsets[partition]))) for partition in range(3)
    }
    assert trips.trip_stream_to_parquet(spark, topic).count() == published_df.count()


def test_trip_folder_is_encoded_across_input_splits(spark, small, tmp_path):
    files = read_records(small, "bucket_objects", bucket="trips")
    for index, file in enumerate(files):
        (tmp_path / f"{index}.csv").write_bytes(file["content"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        encoded_df = trips.encode_trip_folder(spark, str(tmp_path))
        assert_rows(
            encoded_df,
            [(message,) for *_, message in expected_messages(files) if message],
        )
        rejected_count = trips.get_rejected_trip_lines(spark, str(tmp_path)).count()
    assert (
        rejected_count
        == sum(message is None for *_, message in expected_messages(files))
        > 0
    )


def test_kafka_records_are_converted_to_message_schema(spark, tiny):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topics.kafka_to_messages(
        create_small_df(spark, [(None, b"v", "trips", 2, 7, None)], schema)
    )
    assert messages_df.dtypes == stream_table(spark, tiny, "trip_topic").dtypes
    assert_rows(messages_df, [(7, 2, None, None, b"v")])


def test_revenue_summary_rejects_writes_from_different_checkpoint(
    spark, tiny, tmp_path
):
    summary = trips.trip_stream_daily_revenue(
        spark, tiny, output=str(tmp_path)
    ).collect()
    new_run = StreamRun(str(tmp_path / "another"), None)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        await_queries(
            trips.start_daily_revenue(
                stream_table(spark, tiny, "trip_topic"), str(tmp_path), new_run
            )
        )
    assert_rows(trips.revenue_summary(spark, str(tmp_path)).read(), summary)


def test_query_failure_stops_all_awaited_queries(spark, tiny, tmp_path):
    events_df = stream_table(spark, tiny, "bucket_events")
    run = StreamRun(str(tmp_path), "1 second")
    failing_df = events_df.filter(F.assert_true(F.col("event_id") < 0).isNull())
    queries = [
        run.to_folder(events_df, "a", f"{tmp_path}/out_a"),
        run.to_folder(failing_df, "b", f"{tmp_path}/out_b"),
    ]
    with pytest.raises(StreamingQueryException):
        await_queries(queries)
    assert not any(query.isActive for query in queries)


def test_csv_files_load_once_regardless_of_modification_time(
    tmp_path, namespace, caplog
):
    folder = tmp_path / "drops"
    layout = CsvLayout({"a": "string", "b": "int"})
    folder.mkdir()
    initial_files = {
        "1.csv": b"a,b\r\n x,\r\n x,\r\nshort\r\n",
        "1.txt": b"h\n1,2",
        "_4.csv": b"h\n4,4",
    }
    for batch in ({}, initial_files, {"2 b.csv": b"h\ny,z", "3.csv": b"\xff"}):
        for name, content in batch.items():
            (folder / name).write_bytes(content)
        if "2 b.csv" in batch:
            os.utime(folder / "2 b.csv", (10**9, 10**9))
            uncommit_last_batch(tmp_path)
        await_queries(
            start_csv_load(
                str(folder),
                layout,
                namespace,
                "landed",
                StreamRun.catch_up(str(tmp_path)),
            )
        )
    assert_rows(
        namespace.read("landed"),
        [("1.csv", " x", None), ("1.csv", " x", None), ("2 b.csv", "y", "z")],
    )
    assert_rows(
        namespace.read("landed_quarantine").select("object_name", "line_no"),
        [("1.csv", 4), ("3.csv", None)],
    )
    assert "such as _4.csv, will not be loaded" in caplog.text


def test_event_jobs_are_independent_of_arrival_order(
    spark, tables, tmp_path, namespace
):
    bucket_events = read_records(tables, "bucket_events")
    log_df = run_incrementally_with_replay(
        spark,
        events.bucket_event_log,
        tmp_path,
        "bucket_events",
        bucket_events,
        namespace=namespace,
    )
    assert_rows(log_df, events.bucket_event_log(spark, tables))
    assert log_df.filter("record_no = 0").count() + namespace.read(
        "event_log_quarantine"
    ).count() == len(bucket_events)
    folder = tmp_path / "latest"
    latest_df = run_incrementally_with_replay(
        spark,
        events.latest_file_event,
        folder,
        "bucket_events",
        bucket_events,
        output=str(folder),
    )
    assert_rows(latest_df, events.latest_file_event(spark, tables))


def test_malformed_payloads_are_logged_or_quarantined(spark, tmp_path, namespace):
    payloads = [
        '{"Records": [null, {"s3": {"object": {"key": "a%20B", "size": 1.5}}}], "data": {"file_name": "no"}}',
        '{"Records": "none", "event_type": "put", "data": {"file_size": "12"}}',
        '{"Records": [], "data": {}}',
        '{"data": "text"}',
        '[{"data": {}}]',
        '{"data": {}} trailing',
        None,
    ]
    bucket_events = [
        {"event_id": event_id, "payload": payload}
        for event_id, payload in enumerate(payloads)
    ]
    log_df = events.bucket_event_log(
        spark, write_tables(tmp_path, bucket_events=bucket_events), namespace=namespace
    )
    expected = [
        (0, 0, None, None, None),
        (0, 1, None, "a%20B", None),
        (1, 0, "put", None, 12),
    ]
    assert_rows(log_df.drop("event_ts", "bucket"), expected)
    reasons = [
        "no records",
        "unknown shape",
        "unknown shape",
        "invalid JSON",
        "no payload",
    ]
    assert_rows(
        namespace.read("event_log_quarantine").select("event_id", "reason"),
        enumerate(reasons, 2),
    )


def test_large_payload_with_unexpected_record_schemas_is_logged(spark):
    records = [
        5,
        {"s3": [1], "eventName": "odd"},
        {"s3": {"bucket": "b", "object": {"key": "k", "size": 3}}},
    ]
    payload = json.dumps({"note": "x" * 21_000_000, "data": [{}], "Records": records})
    events_df = create_small_df(
        spark,
        [(1, None, payload)],
        "event_id bigint, event_ts timestamp_ntz, payload string",
    )
    expected = [
        (0, None, None, None, None),
        (1, "odd", None, None, None),
        (2, None, None, "k", 3),
    ]
    assert_rows(
        events.extract_log_entries(events_df).drop("event_id", "event_ts"), expected
    )


def get_notified_objects(source, bucket):
    """Map each object name in the bucket's ObjectCreated events to its stored record, or an empty dict if missing."""
    objects_by_name = {
        obj["object_name"]: obj
        for obj in read_records(source, "bucket_objects", bucket=bucket)
    }
    names = set()
    for event in read_records(source, "bucket_events"):
        try:
            records = json.loads(event["payload"] or "").get("Records", [])
        except ValueError:
            continue
        created_entities = (
            record["s3"]
            for record in records
            if record["eventName"].startswith("s3:ObjectCreated")
        )
        names |= {
            entity["object"]["key"]
            for entity in created_entities
            if entity["bucket"]["name"] == bucket and "object" in entity
        }
    return {name: objects_by_name.get(name, {}) for name in names}


def make_bucket_event(bucket, *names):
    s3_entities = (
        {"bucket": {"name": bucket}, "object": {"key": key}} for key in names
    )
    records = [
        {"eventName": "s3:ObjectCreated:Put", "s3": entity} for entity in s3_entities
    ]
    return {"event_id": 1, "payload": json.dumps({"Records": records})}


def run_on_sample_uploads(spark, job, tables, folder):
    write_tables(
        folder / "source", bucket_objects=read_records(tables, "bucket_objects")
    )
    return run_incrementally_with_replay(
        spark,
        job,
        folder,
        "bucket_events",
        read_records(tables, "bucket_events"),
        output=str(folder),
    )


def test_extracted_text_matches_reference_implementation(spark, tables, tmp_path):
    def get_expected_result(name, content):
        if content is None:
            return "missing", None
        if not name.endswith((".txt", ".json", ".html")):
            return "unsupported", None
        try:
            return "ok", (
                brute_force.ReferencePageParser(content.decode()).text
                if name.endswith(".html")
                else content.decode()
            )
        except UnicodeDecodeError:
            return "undecodable", None

    expected = []
    for name, obj in get_notified_objects(tables, "corpus").items():
        title = json.loads(obj.get("metadata") or "{}").get("title")
        status, text = get_expected_result(name, obj.get("content"))
        expected.append(
            (name, status, text, obj.get("content_type"), obj.get("size_bytes"), title)
        )
    assert_rows(
        run_on_sample_uploads(spark, uploads.extract_text_on_upload, tables, tmp_path),
        expected,
    )


def test_custom_extractor_failures_are_isolated_per_object(spark, tmp_path):
    contents = {
        "good.hex": "6869",
        "bad.hex": "zz",
        "other.bin": "",
        "empty.txt": "",
        "latin.txt": b"\xe9",
    }
    source = write_tables(
        tmp_path,
        bucket_objects=make_object_records("corpus", contents),
        bucket_events=[make_bucket_event("corpus", *contents, "gone.txt", "good.hex")],
    )
    extractors = {".hex": lambda body: bytes.fromhex(body.decode()).decode()}
    result_df = uploads.extract_text_on_upload(spark, source, extractors=extractors)
    expected = [
        ("good.hex", "ok", "hi"),
        ("bad.hex", "failed", None),
        ("other.bin", "unsupported", None),
        ("empty.txt", "ok", ""),
        ("latin.txt", "undecodable", None),
        ("gone.txt", "missing", None),
    ]
    assert_rows(result_df.select("object_name", "status", "text"), expected)


def test_upload_processing_reads_only_notified_objects(spark, tmp_path):
    (tmp_path / "corpus").mkdir()
    (tmp_path / "corpus" / "_10:30.txt").write_text("wanted")
    (tmp_path / "secret.txt").write_text("outside the bucket")
    # Listing the bucket or opening this entry would fail because of the symlink loop.
    (tmp_path / "corpus" / "loop.txt").symlink_to("loop.txt")
    source = write_tables(
        tmp_path,
        bucket_events=[
            make_bucket_event("corpus", "_10:30.txt", "gone.txt", "../secret.txt")
        ],
    )
    events_df = stream_table(spark, source, "bucket_events")
    output = f"{tmp_path}/out"
    process = uploads.describe_documents
    run = StreamRun.catch_up(output)
    await_queries(
        uploads.start_upload_processing(
            events_df, f"objects:{tmp_path}/", "corpus", process, output, run
        )
    )
    missing = [(name, "missing", None, None) for name in ("gone.txt", "../secret.txt")]
    expected = [("_10:30.txt", "ok", "wanted", 6), *missing]
    assert_rows(
        read_committed_table(spark, f"{output}/results").select(
            "object_name", "status", "text", "size_bytes"
        ),
        expected,
    )


def test_object_name_filter_is_pushed_down_to_table_scan(spark, tiny, monkeypatch):
    def get_pushed_filters():
        names_df = create_small_df(spark, [("a",), ("c",)], "object_name string")
        plan = physical_plan(uploads.fetch_uploaded_objects(names_df, tiny, "corpus"))
        return [line for line in plan.splitlines() if line.startswith("PushedFilters")]

    assert get_pushed_filters() and all(
        "In(object_name, [a,c])" in line for line in get_pushed_filters()
    )
    monkeypatch.setattr(uploads, "MOST_PUSHED_NAMES", 1)
    assert all(
        "LessThanOrEqual(object_name,c)" in line for line in get_pushed_filters()
    )


def test_detections_match_reference_flood_fill(spark, tables, tmp_path):
    frames = get_notified_objects(tables, "frames")
    images = {
        name: brute_force.decode_png_pixels(obj.get("content"))
        for name, obj in frames.items()
    }
    boxes = [
        (name, *box)
        for name, pixels in images.items()
        for box in brute_force.flood_fill_boxes(pixels or [])
    ]
    detections_df = run_on_sample_uploads(
        spark, uploads.detect_objects_on_upload, tables, tmp_path
    )
    assert_rows(detections_df, [box for box in boxes if box[5] >= 0.5])


def test_detection_uses_custom_detector_and_reports_failures(spark, tmp_path):
    def load_detector():
        return lambda image: [
            Box(0, 0, image.shape[1], image.shape[0], confidence, 7)
            for confidence in (0.2, 0.3)
        ]

    contents = {
        "a.png": brute_force.png([[0, 0, 0]]),
        "cut.png": brute_force.png([[9]])[:-1],
    }
    source = write_tables(
        tmp_path,
        bucket_objects=make_object_records("frames", contents),
        bucket_events=[make_bucket_event("frames", *contents, "gone.png")],
    )
    detections_df = uploads.detect_objects_on_upload(
        spark,
        source,
        output=str(tmp_path),
        load_detector=load_detector,
        min_confidence=0.3,
    )
    assert_rows(detections_df, [("a.png", 0, 0, 3, 1, 0.3, 7)])
    statuses_df = read_committed_table(spark, f"{tmp_path}/results").select(
        "object_name", "status"
    )
    assert_rows(
        statuses_df,
        [("a.png", "ok"), ("cut.png", "undecodable"), ("gone.png", "missing")],
    )
