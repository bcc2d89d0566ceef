"""Tests for commits, the catalog, object storage and file formats. Edge-case strings and names are synthetic."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewright.session import run_in_parallel, create_small_df
from lakewright.sources import files, objects
from lakewright.sources.catalog import Namespace, conform_to_schema
from lakewright.sources.commits import CommitLog, CommittedTable, store
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.formats import FORMATS, export, read_export
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace, get_shared_folder
from tests.support import (
    assert_rows,
    parquet_file_mtimes,
    make_failing_df,
    create_objects_df,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    'say "hi", \\ ok\\',
    '"',
    '""',
    "a\nb\r\nc\rd\n",
    "#comment",
    "\\N",
    "null",
    "\ufeff𝒵\u2028é",
    "nul\x00byte",
]


def test_committed_table_supports_append_replace_and_time_travel(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    table.append(spark.range(2))
    table.append(spark.range(0))
    table.append(spark.range(2, 3))
    table.replace(table.read().filter("id > 0"))
    snapshots = [
        sorted(row.id for row in table.read(version).collect())
        for version in (1, 2, 3, 4)
    ]
    assert snapshots == [[0, 1], [0, 1], [0, 1, 2], [1, 2]]
    assert_rows(
        table.history(),
        [
            (1, "append", 2, 2),
            (2, "append", 0, 2),
            (3, "append", 1, 3),
            (4, "replace", 2, 2),
        ],
    )
    first_folder, empty_folder, third_folder, _ = (
        commit.folder for commit in table.commits()
    )
    assert (table.unused_folders(keep=2), set(table.unused_folders())) == (
        [empty_folder],
        {first_folder, empty_folder, third_folder},
    )
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(FileNotFoundError):
        table.read(5)


def test_incomplete_commit_is_not_visible_to_readers(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.publish() as commit:
        spark.range(5, 9).write.parquet(commit.folder)
        raise KeyboardInterrupt
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(make_failing_df(spark.range(9)))
    assert table.count() == 1
    assert_rows(table.read(), [(0,), (1,)])


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError), log.publish(writer="slow"):
        log.record(writer="quick")
    assert [commit.facts for commit in log.commits()] == [{"writer": "quick"}]


def test_commit_numbers_are_sequential(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert [log.record().number for _ in range(18)] == list(range(1, 19))


def test_store_preserves_partition_column_type_and_position(spark, tmp_path):
    df = create_small_df(
        spark, [("007", 1), (None, 2), ("a/b=c", 3)], "code string, value int"
    )
    stored_df = store(df, str(tmp_path), ["code"])
    assert stored_df.dtypes == df.dtypes
    assert_rows(stored_df, df)


def test_workspace_is_under_checkpoint_dir(spark):
    assert new_workspace(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(session)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: 1 / divisor, [1, 0])


def test_table_replace_is_atomic(spark, namespace):
    namespace.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        namespace.replace("numbers", make_failing_df(spark.range(5)))
    assert namespace.tables() == ["numbers"]
    assert_rows(load_table(spark, namespace.source, "numbers"), [(0,), (1,)])


def test_drop_table_preserves_data_files(spark, namespace, tmp_path):
    namespace.create("numbers", "id bigint, part string", ["part"])
    namespace.append("numbers", spark.range(2).withColumn("part", F.lit("01")))
    original_mtimes = parquet_file_mtimes(tmp_path / "name space")
    namespace.drop("numbers")
    namespace.drop("numbers")
    assert original_mtimes and parquet_file_mtimes(tmp_path) == original_mtimes
    namespace.create("numbers", "id bigint, part string", ["part"])
    assert_rows(namespace.read("numbers"), [(0, "01"), (1, "01")])


def test_managed_tables_and_unsafe_names_are_rejected(spark, namespace):
    spark.range(1).write.saveAsTable(namespace.qualified("managed"))
    with pytest.raises(ValueError, match="could delete data"):
        namespace.replace("managed", spark.range(2))
    with pytest.raises(ValueError, match="identifier"):
        Namespace(spark, "a; DROP NAMESPACE b")
    with pytest.raises(ValueError, match="folder name"):
        files.child_path("/backups", "../elsewhere")


def test_conform_to_schema_casts_and_trims_only_spaces(spark):
    df = create_small_df(
        spark, [(" \ta ", "12", 0)], "name string, size string, unused int"
    )
    assert conform_to_schema(df, "size int, name string", trim=True).collect() == [
        (12, "\ta")
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123456)
    records = [
        (row_id, "train", text, timestamp, text)
        for row_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_small_df(
        spark,
        records,
        "id int, split string, text string, at timestamp_ntz, last string",
    )
    export(df.limit(1), str(tmp_path), file_format, ["split"])
    export(df, str(tmp_path), file_format, ["split"])
    assert_rows(read_export(spark, str(tmp_path)), records)
    export(df.limit(0), str(tmp_path), file_format, ["split"])
    assert read_export(spark, str(tmp_path)).isEmpty()


@given(
    st.lists(
        st.text(alphabet="./%_a:2E𝒵", max_size=90), min_size=2, max_size=2, unique=True
    )
)
def test_storage_keys_are_safe_and_distinct(names):
    keys = [objects.storage_key(name) for name in names]
    assert keys[0] != keys[1]
    assert all(
        0 < len(part.encode()) <= 255 and part[0] not in "._"
        for key in keys
        for part in key.split("/")
    )


def test_objects_are_stored_under_root_and_round_trip(spark, tmp_path):
    contents = {
        "a b/é+.txt": b"1",
        "../escape": b"2",
        "/abs": b"3",
        "霧" * 250 + ".txt": b"4",
        "x.gz": b"",
        "no": None,
    }
    root = tmp_path / "the root"
    objects_df = create_objects_df(spark, contents).select("object_name", "content")
    for _ in range(2):
        assert_rows(
            objects.put_objects(objects_df, str(root), "object_name", "content"),
            objects_df,
        )
    assert list(tmp_path.iterdir()) == [root]
    assert sum(path.is_file() for path in root.rglob("*")) == 5
    non_null_df = objects_df.filter("content IS NOT NULL")
    assert_rows(
        non_null_df.select(
            "object_name", objects.fetch_object(spark, str(root), F.col("object_name"))
        ),
        non_null_df,
    )
    listing_df = objects.bucket_objects(
        spark, f"objects:{tmp_path}/", "the root", "a b/*.txt"
    )
    assert_rows(
        listing_df.select("object_name", "size_bytes", "content"),
        [("a b/é+.txt", 1, b"1")],
    )


def test_large_objects_are_fetched_in_multiple_batches(spark, tmp_path):
    (tmp_path / "large").write_bytes(bytes(20 * 2**20))
    name_col = F.when(F.col("id") >= 0, "large")
    sizes_df = spark.range(5, numPartitions=1).select(
        "id", F.length(objects.fetch_object(spark, str(tmp_path), name_col))
    )
    assert_rows(sizes_df, [(row_id, 20 * 2**20) for row_id in range(5)])


def test_object_store_results_preserve_request_order(tmp_path):
    folder = objects.ObjectFolder(tmp_path.as_uri())
    folder.has_folders = False
    names = [f"n{index}" for index in range(20)]
    bodies = [bytes(index) for index in range(20)]
    list(folder.for_each(folder.write, names, bodies))
    assert list(folder.for_each(folder.read, names)) == bodies


def test_name_matches_treats_only_asterisk_as_wildcard(spark):
    objects_df = create_objects_df(
        spark, dict.fromkeys(["a_b/c/d.csv", "axb/d.csv", "a_b/d.CSV"], "")
    )
    assert_rows(
        objects_df.filter(objects.name_matches("a_b/*.csv")).select("object_name"),
        [("a_b/c/d.csv",)],
    )


def test_csv_lines_are_either_parsed_or_rejected(spark):
    layout = CsvLayout({"name": "string", "size": "int"})
    contents = {
        "a": "h,h\r\n x,1\r\n\r\nshort\n,n/a\nlast,3",
        "empty": "",
        "binary": b"h,h\n\xff,1\n",
        "absent": None,
    }
    objects_df = create_objects_df(spark, contents)
    assert_rows(
        layout.records(objects_df),
        [("a", 2, " x", 1), ("a", 5, None, None), ("a", 6, "last", 3)],
    )
    field_count_errors = [
        ("a", 3, "", "expected 2 fields"),
        ("a", 4, "short", "expected 2 fields"),
    ]
    encoding_errors = [
        (name, None, None, "not UTF-8 text") for name in ("binary", "absent")
    ]
    assert_rows(layout.rejects(objects_df), field_count_errors + encoding_errors)
