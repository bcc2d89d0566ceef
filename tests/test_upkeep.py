"""Tests that compaction and table replacement avoid unnecessary rewrites and lose no data when interrupted."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakewright.operators.checksums import fingerprint
from lakewright.plans.lakehouse import compaction
from lakewright.session import create_small_df
from lakewright.sources import files
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable, store
from lakewright.sources.tables import stream_table
from lakewright.streaming.sinks import StreamRun, await_queries
from tests.support import add_file, assert_rows, physical_plan, fail_on_nth_call

EDGE_CASE_PARTITION_VALUES = ["007", "a b/c=%3A:é", None]


def get_input_files(df):
    return {row[0] for row in df.select(F.input_file_name()).distinct().collect()}


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "the table"))
    schema = "id int, part string"
    table.append(
        create_small_df(
            spark, enumerate([*EDGE_CASE_PARTITION_VALUES, *"uvwxyz"]), schema
        ),
        ["part"],
    )
    untouched_files = get_input_files(table.read().filter("part >= 'u'"))
    for _ in range(2):
        table.append(
            create_small_df(spark, enumerate(EDGE_CASE_PARTITION_VALUES), schema),
            ["part"],
        )
        rows = table.read().collect()
        compaction.compact(table)
        assert_rows(table.read(), rows)
        assert (
            untouched_files < get_input_files(table.read())
            and len(get_input_files(table.read())) == 9
        )
        assert len(table.get().facts["loads"]) == 2


def test_multiple_appends_are_read_in_one_partition_pruned_scan(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    for batch_id in range(3):
        rows = [(batch_id, part) for part in EDGE_CASE_PARTITION_VALUES]
        table.append(create_small_df(spark, rows, "id int, part string"), ["part"])
    filtered_df = table.read().filter("part = '007'")
    assert_rows(filtered_df, [(batch_id, "007") for batch_id in range(3)])
    assert (
        physical_plan(filtered_df).count("PartitionFilters") == 1
        and table.read().count() == 9
    )


def test_larger_target_size_merges_previously_compacted_files(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    table.append(
        spark.range(30_000, numPartitions=20).select(F.xxhash64("id").alias("x"))
    )
    compaction.compact(table, 60_000, sort_by=["x"])
    file_stats = (
        table.read().groupBy(F.input_file_name()).agg(F.min("x"), F.max("x")).collect()
    )
    ranges = sorted(row[1:] for row in file_stats)
    assert 1 < len(ranges) < 20 and all(
        previous[1] < current[0] for previous, current in zip(ranges, ranges[1:])
    )
    compaction.compact(table)
    assert (len(get_input_files(table.read())), table.read().count()) == (1, 30_000)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_interrupted_optimize_preserves_data_and_completes_on_rerun(
    spark, namespace, monkeypatch, file_format
):
    def append(partition_values):
        namespace.append(
            "facts",
            create_small_df(spark, enumerate(partition_values), "id int, part string"),
        )

    def get_file_counts():
        return sorted(
            row.files
            for row in compaction.get_table_statistics(namespace, "facts").collect()
        )

    namespace.create("facts", "id int, part string", ["part"], file_format)
    append([*EDGE_CASE_PARTITION_VALUES, "quiet"])
    append(EDGE_CASE_PARTITION_VALUES)
    rows = namespace.read("facts").collect()
    untouched_files = get_input_files(namespace.read("facts").filter("part = 'quiet'"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Namespace, "move_to", fail_on_nth_call(Namespace.move_to, 2))
        compaction.optimize(namespace, "facts")
    assert_rows(namespace.read("facts"), rows)
    assert get_file_counts() == [1, 1, 2, 2]

    compaction.optimize(namespace, "facts")
    assert_rows(namespace.read("facts"), rows)
    optimized_files = get_input_files(namespace.read("facts"))
    compaction.optimize(namespace, "facts")
    assert (
        untouched_files < optimized_files == get_input_files(namespace.read("facts"))
        and get_file_counts() == [1] * 4
    )
    append(["007"])
    assert_rows(namespace.read("facts"), [*rows, (0, "007")])


def test_unpartitioned_table_is_optimized_and_stays_writable(spark, namespace):
    namespace.replace("numbers", spark.range(9, numPartitions=3))
    assert compaction.optimize(namespace, "numbers").first().files == 3
    assert len(get_input_files(namespace.read("numbers"))) == 1
    namespace.append("numbers", spark.range(9, 10))
    assert_rows(namespace.read("numbers"), spark.range(10))


@pytest.mark.parametrize(("failing_rename", "rows"), [(1, 2), (2, 5)])
def test_table_is_recovered_after_failed_rename(
    spark, namespace, monkeypatch, failing_rename, rows
):
    namespace.replace("numbers", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            Namespace, "_rename", fail_on_nth_call(Namespace._rename, failing_rename)
        )
        namespace.replace("numbers", spark.range(5))
    reopened = Namespace(spark, namespace.name)
    assert reopened.tables() == ["numbers"] and reopened.read("numbers").count() == rows


def test_registered_table_exposes_current_snapshot_as_parquet_folder(
    spark, namespace, tmp_path
):
    table = CommittedTable(spark, str(tmp_path / "output"))
    store(spark.range(9), table.root)
    for write in (table.replace, table.append):
        write(spark.range(2), recipe="kept")
        namespace.register("current", table)
        assert_rows(namespace.read("current"), table.read())
        assert_rows(
            spark.read.parquet(namespace.details("current")["location"]), table.read()
        )
    assert (table.get().facts["total_rows"], table.get().facts["recipe"]) == (4, "kept")


def _create_partitioned_df(spark, num_partitions, rows_per_partition):
    return spark.range(
        num_partitions * rows_per_partition, numPartitions=num_partitions
    ).selectExpr("xxhash64(id) AS id", "'a é' AS part")


@pytest.mark.parametrize("keys", [["part"], []])
def test_optimize_merges_small_files_without_rewriting_large_files(
    spark, namespace, keys
):
    def get_file_names_and_inodes():
        paths = (
            Path(unquote(uri).removeprefix("file:"))
            for uri in get_input_files(namespace.read("facts"))
        )
        return {(path.name, path.stat().st_ino) for path in paths}

    namespace.create("facts", "id bigint, part string", keys)
    namespace.append("facts", _create_partitioned_df(spark, 20, 9000))
    large_files = get_file_names_and_inodes()
    namespace.append("facts", _create_partitioned_df(spark, 6, 1))
    original_fingerprint = fingerprint(namespace.read("facts"))
    compaction.optimize(namespace, "facts", 50_000)
    assert (
        len(large_files) == 20
        and large_files < get_file_names_and_inodes()
        and len(get_file_names_and_inodes()) == 21
    )
    optimized_files = get_input_files(namespace.read("facts"))
    compaction.optimize(namespace, "facts", 50_000)
    assert (
        get_input_files(namespace.read("facts")) == optimized_files
        and fingerprint(namespace.read("facts")) == original_fingerprint
    )


def test_compaction_converges_in_one_run_when_merged_files_shrink(
    spark, namespace, tmp_path
):
    df = spark.range(24, numPartitions=24)
    table = CommittedTable(spark, str(tmp_path / "stored"))
    namespace.replace("numbers", df)
    table.append(df)
    compaction.optimize(namespace, "numbers", 2000)
    compaction.compact(table, 2000)
    for compacted_df in (namespace.read("numbers"), table.read()):
        assert len(get_input_files(compacted_df)) == 1
        assert_rows(compacted_df, df)


def test_compaction_is_planned_when_file_count_can_be_reduced(spark):
    sizes = {
        "saves one": [90] * 10,
        "one small": [500, 10],
        "all large": [100, 100],
        "mixed": [500] * 20 + [1, 1],
    }
    listing_df = create_small_df(
        spark,
        [(part, size) for part in sizes for size in sizes[part]],
        "part string, length bigint",
    )
    plan_df = compaction.plan_compaction(listing_df, ["part"], 100)
    assert_rows(plan_df.select("part", "new_files"), [("saves one", 9), ("mixed", 1)])


@pytest.fixture
def deliver(spark, tmp_path, namespace):
    """Return a helper that streams one document per source into the partitioned table and returns all rows sent so far."""
    sent_rows = []

    def stream_batch(sources):
        batch = [
            {"doc_id": len(sent_rows) + index, "source": source}
            for index, source in enumerate(sources)
        ]
        sent_rows.extend(tuple(record.values()) for record in batch)
        stream_df = stream_table(
            spark, add_file(tmp_path, "documents", batch), "documents"
        ).select("doc_id", "source")
        await_queries(
            [
                StreamRun.catch_up(str(tmp_path)).to_table(
                    stream_df, namespace, "sink", ["source"]
                )
            ]
        )
        return sent_rows

    return stream_batch


def test_stream_resumes_after_sink_table_is_compacted(namespace, deliver):
    deliver([*EDGE_CASE_PARTITION_VALUES, "quiet"])
    untouched_files = get_input_files(namespace.read("sink").filter("source = 'quiet'"))
    for _ in range(2):
        sent_rows = deliver(EDGE_CASE_PARTITION_VALUES)
        compaction.optimize(namespace, "sink")
        assert_rows(namespace.read("sink"), sent_rows)
        assert (
            untouched_files < get_input_files(namespace.read("sink"))
            and len(get_input_files(namespace.read("sink"))) == 4
        )


def test_interrupted_batch_and_compaction_cause_no_data_loss_or_duplicates(
    namespace, deliver, monkeypatch
):
    deliver("abc")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "rename", fail_on_nth_call(files.rename, 3, OSError))
        deliver("abc")
    rows = namespace.read("sink").collect()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Namespace, "move_to", fail_on_nth_call(Namespace.move_to, 2))
        compaction.optimize(namespace, "sink")
    assert len(rows) == 5
    assert_rows(namespace.read("sink"), rows)
    sent_rows = deliver("a")
    assert_rows(namespace.read("sink"), sent_rows)


def test_sink_table_is_compacted_by_name_across_schema_changes(
    spark, tmp_path, namespace
):
    for doc_id in range(3):
        stream_df = stream_table(
            spark,
            add_file(tmp_path, "labels", [{"doc_id": doc_id, "toxic": 1}]),
            "labels",
        )
        labels_df = stream_df if doc_id else stream_df.drop("toxic")
        await_queries(
            [StreamRun.catch_up(str(tmp_path)).to_table(labels_df, namespace, "log")]
        )
        compaction.optimize(namespace, "log")
    assert_rows(namespace.read("log"), [(0, None, None), (1, None, 1), (2, None, 1)])
    assert len(get_input_files(namespace.read("log"))) == 1


def test_optimize_rejects_streaming_file_sink_folder(spark, tiny, namespace):
    labels_df = stream_table(spark, tiny, "labels")
    await_queries(
        [
            StreamRun.catch_up(namespace.location).append(
                labels_df, namespace.location, "log"
            )
        ]
    )
    namespace.create("log", labels_df.schema)
    with pytest.raises(ValueError, match="sink of a stream"):
        compaction.optimize(namespace, "log")
