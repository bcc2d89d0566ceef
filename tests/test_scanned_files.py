"""Tests for filtering scanned files by folder."""

from lakewright.session import create_small_df
from lakewright.sources.scanned_files import file_folder, is_in_folders

PARTITION_VALUES = ["plain", "it's", "a b/c", "${x}\\", "50%"]


def _write_and_read_parquet(spark, root, partition_by):
    create_small_df(
        spark, enumerate(PARTITION_VALUES), "number int, key string"
    ).write.parquet(str(root), partitionBy=partition_by)
    return spark.read.parquet(str(root))


def test_folder_filter_selects_matching_rows_with_special_characters(spark, tmp_path):
    df = _write_and_read_parquet(spark, tmp_path / "load", ["key"])
    for base_folder in (None, "load"):
        folders = dict(df.select("key", file_folder(base_folder)).collect())
        assert folders["plain"] == (
            "key=plain/" if base_folder else f"file:{tmp_path}/load/key=plain"
        )
        filtered_df = df.filter(
            is_in_folders([folders[key] for key in PARTITION_VALUES[1:]], base_folder)
        )
        assert {row.key for row in filtered_df.collect()} == set(PARTITION_VALUES[1:])
    assert df.filter(is_in_folders([])).isEmpty()


def test_unpartitioned_table_has_empty_relative_path(spark, tmp_path):
    assert _write_and_read_parquet(spark, tmp_path / "load", []).filter(
        is_in_folders([""], "load")
    ).count() == len(PARTITION_VALUES)


def test_files_in_other_folders_are_not_opened(spark, tmp_path):
    schema = _write_and_read_parquet(spark, tmp_path / "load", ["key"]).schema
    (tmp_path / "load/key=other").mkdir()
    # This file is deliberately invalid, so any attempt to read it fails.
    (tmp_path / "load/key=other/part.parquet").write_text("not Parquet")
    df = spark.read.schema(schema).parquet(str(tmp_path / "load"))
    assert df.filter(is_in_folders(["key=plain/"], "load")).collect() == [(0, "plain")]
