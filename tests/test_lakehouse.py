"""Lakehouse load and maintenance tests: correctness, idempotency and crash recovery. Corrupt files are synthetic."""

import csv
import gzip
import io
import math
import statistics
import tarfile
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakewright.plans.lakehouse import (
    backups,
    compaction,
    copying,
    dense_arrays,
    dumps,
    prices,
    warehouse,
    weather,
)
from lakewright.plans.retail.sales import brand_sales
from lakewright.session import create_small_df
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable
from lakewright.sources.schemas import RETAIL_SCHEMAS
from lakewright.sources.tables import load_table
from tests.brute_force import build_tar_archive
from tests.support import (
    assert_rows,
    parquet_file_mtimes,
    create_objects_df,
    physical_plan,
    read_records,
    make_object_records,
    write_tables,
)


def parse_or_none(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def read_sample_observations(source):
    def parse_float(text):
        value = parse_or_none(float, text)
        return value if value is not None and math.isfinite(value) else None

    for record in read_records(source, "bucket_objects", bucket="weather"):
        try:
            archive = tarfile.open(
                fileobj=io.BytesIO(gzip.decompress(record["content"]))
            )
        except (EOFError, OSError, TypeError):
            continue
        for member in filter(tarfile.TarInfo.isfile, archive):
            for line in archive.extractfile(member).read().decode().splitlines()[1:]:
                if len(fields := next(csv.reader([line]))) == 28:
                    station, day, latitude, longitude, _, name, temp = fields[:7]
                    timestamp = parse_or_none(
                        lambda text: datetime.strptime(text, "%Y-%m-%d"), day
                    )
                    yield station or None, timestamp, parse_float(
                        latitude
                    ), parse_float(longitude), name or None, parse_float(temp)


def station_line(station="007", day="2020-01-31", temp="  5.5", fields=28):
    values = [station, day, "1", "inf", "", 'A ""B"", C', temp] + [""] * (fields - 7)
    return ",".join(f'"{value}"' for value in values)


def station_file(*lines):
    return "\r\n".join(["header", *lines, ""]).encode()


def test_weather_jobs_match_python_reference(spark, tables):
    observations = list(read_sample_observations(tables))
    assert_rows(weather.weather_archive_load(spark, tables), observations)
    temps_by_station_year = defaultdict(list)
    for station, timestamp, *_, temp in observations:
        if timestamp:
            temps_by_station_year[station, timestamp.year].append(temp)
    means = []
    for key, temps in temps_by_station_year.items():
        readings = [temp for temp in temps if temp is not None]
        means.append(
            (
                *key,
                len(temps),
                len(readings),
                statistics.fmean(readings) if readings else None,
            )
        )
    assert_rows(weather.weather_yearly_means(spark, tables), means)
    station_means = [row for row in means if row[0] == means[0][0]]
    assert_rows(
        weather.weather_yearly_means(spark, tables, station=means[0][0]), station_means
    )


def test_interrupted_weather_load_resumes_without_duplicates(
    spark, namespace, monkeypatch
):
    well_formed_lines = [
        station_line(),
        station_line(),
        station_line("", "2020-02-30", "n/a"),
    ]
    malformed_lines = ["", station_line(fields=27), station_line(fields=29)]
    first_archive = build_tar_archive(
        {"dir": None, "a.csv": station_file(*well_formed_lines, *malformed_lines)}
    )
    archives = {
        "1.tar.gz": first_archive,
        "cut.tar.gz": first_archive[:-4],
        "absent.tar.gz": None,
    }
    original_append = Namespace.append

    def interrupt_after_one_row(self, table, df):
        original_append(self, table, df.filter("line_no = 2"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Namespace, "append", interrupt_after_one_row)
        weather.load_archives(create_objects_df(spark, archives), namespace, "obs")
    assert namespace.read("obs").count() == 1

    archives["2.tar.gz"] = build_tar_archive({"b.csv": station_file(station_line())})
    for _ in range(2):
        weather.load_archives(create_objects_df(spark, archives), namespace, "obs")
    default_row = ("007", datetime(2020, 1, 31), 1.0, None, 'A "B", C', 5.5)
    unparseable_row = (None, None, 1.0, None, 'A "B", C', None)
    loaded_df = namespace.read("obs")
    assert_rows(
        loaded_df.select(*weather.OBSERVATION_COLUMNS),
        [default_row] * 3 + [unparseable_row],
    )
    problem_counts_df = namespace.read("obs_problems").groupBy("archive").count()
    assert_rows(
        problem_counts_df, [("1.tar.gz", 3), ("cut.tar.gz", 1), ("absent.tar.gz", 1)]
    )
    assert "PartitionFilters: [isnotnull(station" in physical_plan(
        weather.compute_yearly_means(loaded_df, "007")
    )


def test_dump_conversion_preserves_edge_case_values(spark, tmp_path, caplog):
    contents = {
        "named.dat": '1|" a|b "|\n2|"say ""hi""\r\nthen\rstop"|\n3||\n3||\n',
        "misnamed.dat": " x |#y\r\n#z|\\\r\n|\r\n",
        "empty.dat": "",
        "ignored.txt": "1",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    layouts = {
        "named": dumps.DumpLayout(
            ["id", "note"], trailing_separator=True, line_breaks=True
        ),
        "misnamed": dumps.DumpLayout(["only"]),
        "empty": dumps.DumpLayout(["id"]),
    }
    for _ in range(2):
        converted = dumps.convert_dumps(
            spark, str(tmp_path), str(tmp_path / "out"), layouts
        )
    columns = {name: df.columns for name, df in converted.items()}
    assert columns == {
        "empty": ["id"],
        "misnamed": ["_c0", "_c1"],
        "named": ["id", "note"],
    }
    assert_rows(
        converted["named"],
        [("1", " a|b "), ("2", 'say "hi"\r\nthen\rstop'), ("3", None), ("3", None)],
    )
    assert_rows(converted["misnamed"], [(" x ", "#y"), ("#z", "\\"), (None, None)])
    assert "2 columns, but 1 names" in caplog.text


def test_dump_output_file_count_scales_with_source_size(spark, tmp_path):
    (tmp_path / "t.dat").write_text("12345678|\n" * 350)
    df = dumps.convert_dump(
        spark, str(tmp_path / "t.dat"), str(tmp_path / "t"), dumps.DumpLayout(), 1000
    )
    assert (len(df.inputFiles()), df.count()) == (3, 350)


def test_single_block_dump_produces_target_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dumps, "SOURCE_BYTES_PER_FILE", 1000)
    num_files = spark.sparkContext.defaultParallelism + 1
    (tmp_path / "t.dat").write_text("12345678|\n" * 100 * num_files)
    df = dumps.convert_dump(
        spark, str(tmp_path / "t.dat"), str(tmp_path / "t"), dumps.DumpLayout(), 1000
    )
    assert len(df.inputFiles()) == num_files


def test_multiline_dumps_require_line_breaks_option(spark, tmp_path):
    def convert(text, **layout):
        (tmp_path / "t.dat").write_bytes(text.encode())
        return dumps.convert_dumps(
            spark, str(tmp_path), str(tmp_path), {"t": dumps.DumpLayout(**layout)}
        )["t"]

    assert_rows(convert('5" disk|a\r\nb|\r\n'), [('5" disk', "a"), ("b", None)])
    multiline = '1|"two\r\nlines"\r\n2|\r\n3|x\r\n'
    assert_rows(
        convert(multiline, line_breaks=True, crlf=True),
        [("1", "two\r\nlines"), ("2", None), ("3", "x")],
    )
    with pytest.raises(RuntimeError, match="line_breaks"):
        convert(multiline)


@pytest.mark.parametrize("ragged_line", ["3|", "3|4|5|", "3|4|5"])
def test_dump_conversion_fails_on_inconsistent_field_count(
    spark, tmp_path, ragged_line
):
    (tmp_path / "bad.dat").write_text(f"1|2|\n{ragged_line}\n")
    with pytest.raises(RuntimeError, match="bad.dat"):
        dumps.convert_dumps(
            spark,
            str(tmp_path),
            str(tmp_path),
            {"bad": dumps.DumpLayout(trailing_separator=True)},
        )


@pytest.fixture
def retail(tmp_path, tiny):
    tables = {name: read_records(tiny, name) for name in RETAIL_SCHEMAS}
    line = {"order_number": 1, "item_sk": 1, "channel": " store "}
    november_sk = next(
        day["date_sk"] for day in tables["date_dim"] if day["d_moy"] == 11
    )
    sales = [
        line,
        line,
        line | {"sold_date_sk": november_sk},
        line | {"sold_date_sk": november_sk - 1},
    ]
    return write_tables(
        tmp_path / "retail", **tables | {"channel_sales": sales, "channel_returns": []}
    )


def test_warehouse_load_reload_query_and_drop(spark, retail, namespace):
    warehouse.drop_tables(namespace)
    summary = warehouse.retail_warehouse_load(
        spark, retail, warehouse=namespace
    ).collect()
    assert ("channel_sales", None, 2, 10) in summary
    assert_rows(
        warehouse.retail_warehouse_load(spark, retail, warehouse=namespace), summary
    )
    assert namespace.tables() == sorted(RETAIL_SCHEMAS)
    report_df = brand_sales(spark, namespace.source)
    assert report_df.count() == 1 and "dynamicpruning" in physical_plan(report_df)
    warehouse.drop_tables(namespace)
    assert namespace.tables() == []


def test_copy_rewrites_partial_tables_and_continues_after_failures(
    spark, retail, namespace
):
    copying.copy_tables(retail, namespace, ["date_dim"])
    mtimes_before = parquet_file_mtimes(namespace.location)
    namespace.create("shoppers", RETAIL_SCHEMAS["shoppers"])
    namespace.append("shoppers", load_table(spark, retail, "shoppers").limit(3))
    report_df = copying.copy_tables(
        retail, namespace, ["date_dim", "nowhere", "shoppers", "channel_returns"]
    )
    assert [row.action for row in report_df.collect()] == [
        "skipped",
        "failed",
        "copied",
        "copied",
    ]
    assert mtimes_before.items() <= parquet_file_mtimes(namespace.location).items()
    assert_rows(namespace.read("shoppers"), load_table(spark, retail, "shoppers"))


def test_resumed_copy_only_copies_fact_tables(spark, retail):
    row_counts = {name: len(read_records(retail, name)) for name in RETAIL_SCHEMAS}
    actions = ["skipped"] * 4 + ["copied"] * 3
    expected = [
        (name, action, count, count)
        for (name, count), action in zip(row_counts.items(), actions)
    ]
    assert_rows(copying.resumable_table_copy(spark, retail).drop("seconds"), expected)


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create a table with one large file, many small files in one partition and a few in each of the others."""

    def make_df(start, end, day, num_files):
        return spark.range(start, end, numPartitions=num_files).select(
            "id", day.alias("day"), F.xxhash64("id").alias("x")
        )

    table = CommittedTable(spark, str(tmp_path))
    table.append(make_df(0, 20_000, F.lit(1), 1), ["day"])
    table.append(
        make_df(20_000, 20_060, F.nullif(F.col("id") % 3, F.lit(0)).cast("int"), 4),
        ["day"],
    )
    table.append(make_df(30_000, 60_000, F.lit(9), 24), ["day"])
    return table


def test_compaction_merges_only_small_files(fragmented):
    rows = fragmented.read().collect()
    large_files = set(fragmented.read(1).inputFiles())
    stats_before = compaction.compact(fragmented, 100_000)
    stats_after = (
        compaction.get_file_statistics(fragmented).select("day", "files").collect()
    )
    assert_rows(
        stats_before.select("day", "files"), [(None, 4), (1, 5), (2, 4), (9, 24)]
    )
    assert_rows(
        stats_after,
        [
            (None, 1),
            (1, 2),
            (2, 1),
            (9, stats_before.filter("day = 9").first().bytes // 100_000),
        ],
    )
    assert large_files <= set(fragmented.read().inputFiles())
    assert_rows(fragmented.read(), rows)
    assert_rows(fragmented.read(3), rows)
    assert_rows(
        compaction.compact(fragmented, 100_000).select("day", "files"), stats_after
    )
    assert fragmented.count() == 4


def test_compaction_does_not_commit_on_row_mismatch(fragmented, monkeypatch):
    repartition = compaction._deal_into_files
    monkeypatch.setattr(
        compaction,
        "_deal_into_files",
        lambda *args: repartition(*args).filter("id <> 20001"),
    )
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        compaction.compact(fragmented)
    assert (fragmented.count(), fragmented.read().count()) == (3, 50_060)


def test_compaction_of_empty_and_unpartitioned_tables(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path))
    table.append(spark.range(0))
    compaction.compact(table)
    table.append(spark.range(9, numPartitions=3))
    compaction.compact(table)
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 9)


def test_add_column_does_not_rewrite_data_files(spark, namespace):
    namespace.create("lines", "id bigint")
    namespace.append("lines", spark.range(1))
    mtimes_before = parquet_file_mtimes(namespace.location)
    for _ in range(2):
        namespace.add_column("lines", "share", "double")
    assert parquet_file_mtimes(namespace.location) == mtimes_before
    assert_rows(namespace.read("lines"), [(0, None)])
    with pytest.raises(ValueError, match="another type"):
        namespace.add_column("lines", "share", "string")


def test_prices_use_latest_valid_close_and_forward_fill_gaps(spark, tmp_path):
    def make_csv(*closes):
        return "\n".join(
            ["header", *(f"2024-01-0{day},,,,{close}," for day, close in closes)]
        )

    contents = {
        "007.csv": make_csv((1, 100), (2, 1), (4, 99), (2, 110), (2, 0)),
        "A B.csv": make_csv((3, 5), (5, "inf")),
    }
    source = write_tables(
        tmp_path, bucket_objects=make_object_records("market", contents)
    )
    growth_df = prices.ticker_cumulative_growth(spark, source)
    expected = [
        ("007", date(2024, 1, 1), 100.0, False, None, None),
        ("007", date(2024, 1, 2), 110.0, False, 0.1, 1.1),
        ("007", date(2024, 1, 3), 110.0, True, 0.0, 1.1),
        ("007", date(2024, 1, 4), 99.0, False, -0.1, 0.99),
        ("A B", date(2024, 1, 3), 5.0, False, None, None),
        ("A B", date(2024, 1, 4), 5.0, True, 0.0, 1.0),
    ]
    assert_rows(growth_df, expected)


def test_backups_reject_overwrites_and_verify_integrity_on_restore(
    spark, namespace, tmp_path
):
    records = [(1, [math.nan, None, -0.0]), (2, []), (3, None)]
    namespace.replace(
        "vectors", create_small_df(spark, records, "id int, values array<float>")
    )
    namespace.replace("nothing", spark.range(0))
    root = str(tmp_path / "backups")
    with pytest.raises(Exception, match="unknown"):
        backups.create_backup(namespace, ["vectors", "unknown"], root, "monday")
    with pytest.raises(backups.BackupError, match="never finished"):
        backups.restore_backup(namespace, root, "monday")

    backups.create_backup(namespace, ["vectors", "nothing"], root, "monday")
    with pytest.raises(backups.BackupError, match="not be overwritten"):
        backups.create_backup(namespace, ["nothing"], root, "monday")
    namespace.drop("vectors")
    assert_rows(
        backups.restore_backup(namespace, root, "monday"),
        [("vectors", 3, 3, True), ("nothing", 0, 0, True)],
    )
    assert_rows(namespace.read("vectors"), records)

    for backup_dir in (tmp_path / "backups").glob("monday/*/vectors"):
        namespace.read("vectors").limit(1).write.parquet(str(backup_dir), "append")
    with pytest.raises(backups.BackupError, match="altered"):
        backups.restore_backup(namespace, root, "monday")


def test_array_slices_preserve_nulls_and_prune_tile_partitions(spark, tmp_path):
    arrays = [(1, [0.0, None, math.nan, 3.0, 4.0]), (2, [9.0, 8.0]), (3, [7.0])]
    df = create_small_df(
        spark, [*arrays, (4, []), (5, None)], "id int, values array<float>"
    )
    dense_arrays.write_cells(df, "id", "values", str(tmp_path), tile_width=2)
    slice_df = dense_arrays.read_slice(spark, str(tmp_path), 1, 2)
    assert_rows(slice_df, [(1, 2, [None, math.nan]), (2, 1, [8.0])])
    assert "PartitionFilters: [isnotnull(tile" in physical_plan(slice_df)
    assert_rows(
        dense_arrays.read_slice(spark, str(tmp_path), 0, 99).drop("cell_count"), arrays
    )
