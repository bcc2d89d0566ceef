"""Tests for block-split CSV reads, image loading and large directory listings. Corrupt inputs are synthetic."""

import csv
import io
import math
import random
import tracemalloc
from bisect import bisect_right
from datetime import UTC, date, datetime
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pyarrow.fs
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakewright.plans.datasets.pictures import decode_images, load_images
from lakewright.sources import files, listing
from lakewright.sources.commits import read_committed_table
from lakewright.sources.csv_files import CsvFormat, read_csv, scan_lines
from lakewright.sources.objects import read_objects
from lakewright.streaming.file_drops import start_typed_csv_load
from lakewright.streaming.sinks import StreamRun, await_queries
from tests.support import assert_rows, physical_plan, settings, fail_on_nth_call

SMALL_BLOCKS = {
    "spark.sql.files.maxPartitionBytes": 4096,
    "spark.sql.files.openCostInBytes": 0,
}


def _build_edge_case_csv(
    num_rows: int, separator: str = ","
) -> tuple[bytes, list[tuple], list[int]]:
    """Return CSV bytes written by Python's csv module, the valid rows, and the line numbers of rows missing a field."""
    rng = random.Random(num_rows)
    buffer = io.StringIO()
    notes = (
        "".join(rng.choices('ab,;\t"\\ é𝒵#', k=rng.randrange(30)))
        for _ in range(num_rows)
    )
    rows = [
        (row_id, None if row_id % 9 == 0 else note)[: 2 - (row_id % 50 == 7)]
        for row_id, note in enumerate(notes)
    ]
    csv.writer(buffer, delimiter=separator, quoting=csv.QUOTE_STRINGS).writerows(
        [("number", "a note"), *rows]
    )
    malformed_line_nos = [row[0] + 2 for row in rows if len(row) == 1]
    return (
        buffer.getvalue().encode(),
        [row for row in rows if len(row) == 2],
        malformed_line_nos,
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_csv_split_across_tasks_loads_or_rejects_every_line(spark, tmp_path, separator):
    content, rows, malformed_line_nos = _build_edge_case_csv(2000, separator)
    (tmp_path / "a b+%20é.csv").write_bytes(content)
    with settings(spark, SMALL_BLOCKS):
        assert (
            scan_lines(spark, str(tmp_path))
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 10
        )
        valid_df, rejected_df = read_csv(
            spark, str(tmp_path), CsvFormat("id int, line string", separator)
        )
    assert_rows(valid_df, rows)
    assert_rows(
        rejected_df,
        [
            ("a b+%20é.csv", line_no, str(line_no - 2), "expected 2 fields")
            for line_no in malformed_line_nos
        ],
    )


def test_csv_values_are_validated_against_schema(spark, tmp_path):
    valid_cases = {
        '-1,"1.50",NaN,TRUE,2024-02-29,2024-01-01T01:02:03.000004, x ': (
            (
                -1,
                Decimal("1.5"),
                math.nan,
                True,
                date(2024, 2, 29),
                datetime(2024, 1, 1, 1, 2, 3, 4),
                " x ",
            )
        ),
        ',,,,,,""': (*[None] * 6, ""),
        ',,,,,,5" nail': (*[None] * 6, '5" nail'),
        ',,,,,,"' + '""' * 200_000 + '"': (*[None] * 6, '"' * 200_000),
    }
    invalid_cases = {
        "128,,,,,,": "a is not tinyint",
        '"",,,,,,': "a is not tinyint",
        "1.5,,,,,,": "a is not tinyint",
        ",1.25,,,,,": "b is not decimal(3,1)",
        ",,1d,,,,": "c is not double",
        ",,,y,,,": "d is not boolean",
        ",,,,2023-02-29,,": "e is not date",
        ",,,,,2024,": "f is not timestamp_ntz",
        ',,,,,,"open': "misplaced quote",
        ',,,,,,"a"b': "misplaced quote",
        ",,,,,,,": "expected 7 fields",
        "": "expected 7 fields",
    }
    (tmp_path / "a.csv").write_bytes(
        "\n".join([*invalid_cases, *valid_cases]).encode() + b"\n,,,,,,\xff"
    )
    schema = "a tinyint, b decimal(3,1), c double, d boolean, e date, f timestamp_ntz, g string"
    valid_df, rejected_df = read_csv(
        spark, str(tmp_path), CsvFormat(schema, header=False)
    )
    assert_rows(valid_df, valid_cases.values())
    assert_rows(
        rejected_df.select("line", "reason"),
        [*invalid_cases.items(), (",,,,,,�", "not UTF-8 text")],
    )


@pytest.mark.parametrize(
    ("step", "call_no"), [("create_text", 1), ("rename", 2), ("create_text", 2)]
)
def test_interrupted_csv_stream_resumes_without_duplicates(
    spark, tmp_path, namespace, monkeypatch, step, call_no
):
    def load():
        csv_format = CsvFormat("id int, note string")
        run = StreamRun.catch_up(str(tmp_path))
        with settings(spark, SMALL_BLOCKS):
            await_queries(
                start_typed_csv_load(
                    str(tmp_path / "drops"), csv_format, namespace, "notes", run
                )
            )

    (tmp_path / "drops").mkdir()
    content, rows, malformed_line_nos = _build_edge_case_csv(500)
    (tmp_path / "drops" / "1.csv").write_bytes(content)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            files, step, fail_on_nth_call(getattr(files, step), call_no, OSError)
        )
        load()
    (tmp_path / "drops" / "2.csv").write_bytes(content)
    load()
    assert_rows(namespace.read("notes"), rows * 2)
    quarantined_df = namespace.read("notes_quarantine").select("object_name", "line_no")
    assert_rows(
        quarantined_df,
        [
            (name, line_no)
            for name in ("1.csv", "2.csv")
            for line_no in malformed_line_nos
        ],
    )


@pytest.mark.parametrize(("separator", "ending"), [(",", "\r\n"), ("|", "\n")])
def test_multiline_records_are_parsed_across_block_boundaries(
    spark, tmp_path, separator, ending
):
    rng = random.Random(0)
    buffer = io.StringIO()
    rows = []
    expected_rejects = []
    writer = csv.writer(
        buffer, delimiter=separator, lineterminator=ending, quoting=csv.QUOTE_STRINGS
    )
    writer.writerow(["a broken\nheader", "note", "more"])
    fragments = ["a", "é𝒵", ",", "|", '"', "\n", "\r\n", "\r", '\n7,"x","y"\n']
    for row_id in range(1500):
        note, extra = (
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(2)
        )
        row = (
            row_id,
            {400: "no quote\n" * 2000, 900: '"\n' * 5000}.get(row_id, note),
            extra if row_id % 9 else None,
        )
        if row_id % 100 == 7:
            expected_rejects.append(
                (buffer.getvalue().count("\n") + 1, "expected 3 fields")
            )
            writer.writerow(row[:2])
        else:
            rows.append(row)
            writer.writerow(row)
    for name in ("1.csv", "2.csv"):
        (tmp_path / name).write_bytes(buffer.getvalue().encode())
    csv_format = CsvFormat(
        "row int, head string, line string", separator, line_breaks=True
    )
    with settings(spark, SMALL_BLOCKS):
        assert scan_lines(spark, str(tmp_path)).select("block").distinct().count() > 10
        valid_df, rejected_df = read_csv(spark, str(tmp_path), csv_format)
    assert_rows(valid_df, rows * 2)
    assert_rows(rejected_df.select("line_no", "reason"), expected_rejects * 2)


def test_csv_stream_with_unbalanced_quotes_loads_or_quarantines_every_line(
    spark, tmp_path, namespace
):
    (landing_dir := tmp_path / "drops").mkdir()
    (landing_dir / "a.csv").write_bytes(
        b'1,5" nail\n2,"a\nb"\n3,"torn\n4,"next"\n5,"c\n\nd"\n6,"\n\xff"\n7,"end\nof it'
    )
    (landing_dir / "b.csv").write_text('8,"never closed\n' + "9,plain\n" * 20)
    csv_format = CsvFormat(
        "id int, note string", header=False, line_breaks=True, most_record_bytes=100
    )
    for _ in range(2):
        await_queries(
            start_typed_csv_load(
                str(landing_dir),
                csv_format,
                namespace,
                "notes",
                StreamRun.catch_up(str(tmp_path)),
            )
        )
    assert_rows(namespace.read("notes"), [(1, '5" nail'), (2, "a\nb"), (5, "c\n\nd")])
    expected_rejects = [
        ("a.csv", 4, '3,"torn\n4,"next"', "misplaced quote"),
        ("a.csv", 9, '6,"\n�"', "not UTF-8 text"),
        ("a.csv", 11, '7,"end\nof it', "misplaced quote"),
        ("b.csv", 1, '8,"never closed', "record of over 100 bytes"),
        *(
            ("b.csv", line_no, "9,plain", "record of over 100 bytes")
            for line_no in range(2, 22)
        ),
    ]
    assert_rows(namespace.read("notes_quarantine"), expected_rejects)


def _encode_with_jvm(
    spark, pixels: np.ndarray, image_format: str, image_type: str
) -> bytes:
    """Encode a (height, width, channels) array as image bytes using Java's ImageIO."""
    java = spark._jvm.java
    image = java.awt.image.BufferedImage(
        *pixels.shape[1::-1], getattr(java.awt.image.BufferedImage, image_type)
    )
    raster = image.getRaster()
    stream = java.io.ByteArrayOutputStream()
    for (y, x, channel), sample in np.ndenumerate(pixels):
        raster.setSample(x, y, channel, int(sample))
    spark._jvm.javax.imageio.ImageIO.write(image, image_format, stream)
    return bytes(stream.toByteArray())


def test_images_of_mixed_formats_and_sizes_decode_to_tensors(spark, tmp_path):
    noise = np.random.default_rng(0).integers(0, 256, (3, 5, 4))
    gradient = np.arange(256).reshape(8, 32, 1)
    solid_color = np.full((9, 4, 3), [200, 90, 10])
    valid_images = {
        "cat/colour.png": (noise[..., :3], "TYPE_3BYTE_BGR"),
        "cat/deep/clear +é.PNG": (noise, "TYPE_4BYTE_ABGR"),
        "07/grey.png": (gradient, "TYPE_BYTE_GRAY"),
        "a dog/colour.jpg": (solid_color, "TYPE_3BYTE_BGR"),
        "a dog/grey.jpeg": (solid_color[..., 1:2], "TYPE_BYTE_GRAY"),
    }
    contents = {
        name: _encode_with_jvm(spark, pixels, name.split(".")[1], image_type)
        for name, (pixels, image_type) in valid_images.items()
    }
    png = contents["cat/colour.png"]
    jpeg = contents["a dog/colour.jpg"]
    invalid_images = {
        "x/end.png": (png[:-5], "cut off"),
        "x/end.jpg": (jpeg[:-4], "cut off"),
        "x/text.png": (b"no picture", "undecodable"),
        "x/middle.png": (png[:45] + png[-12:], "undecodable"),
        "x/wide.png": (
            _encode_with_jvm(spark, noise[..., :1] * 200, "png", "TYPE_USHORT_GRAY"),
            "16-bit grey",
        ),
        "x/empty.png": (b"", "empty"),
        "x/_draft.png": (png, "hidden"),
    }
    ignored_files = {"x/notes.txt": b"text", "unlabelled.png": png}
    for name, content in (
        contents
        | ignored_files
        | {name: content for name, (content, _) in invalid_images.items()}
    ).items():
        (path := tmp_path / "the folder" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(content)

    images_df = load_images(spark, f"{tmp_path}/the folder", f"{tmp_path}/out")
    tensors = {row.object_name: row for row in images_df.collect()}
    assert set(tensors) == set(valid_images)
    for name, (pixels, _) in valid_images.items():
        channels_first, row = pixels[..., :3].transpose(2, 0, 1), tensors[name]
        assert (row.label, row.channels, row.height, row.width) == (
            name.split("/")[0],
            *channels_first.shape,
        )
        assert row.pixels == pytest.approx(
            channels_first.ravel() / 127.5 - 1, abs=0.03 if "dog" in name else 1e-7
        )
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/out/quarantine"),
        [(name, error) for name, (_, error) in invalid_images.items()],
    )
    plan = physical_plan(decode_images(spark, f"{tmp_path}/the folder"))
    assert "Python" not in plan and "Arrow" not in plan


def test_flat_local_directory_listing_uses_bounded_memory(tmp_path):
    for i in range(20_000):
        (tmp_path / f"{i}.txt").touch()
    tracemalloc.start()
    count = sum(
        1
        for _ in listing.iter_folder_entries(
            pyarrow.fs.LocalFileSystem(), str(tmp_path)
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 20_000 and peak_bytes < 50_000


def test_paginated_listing_is_parallelized_by_key_range(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    names = [f"img-{i:07d}.png" for i in range(6000)] + [
        f"{rng.getrandbits(40):x}" for _ in range(3000)
    ]
    folders = {
        f"{tmp_path}/": sorted([*names, "img-", "img-0003/", "é𝒵"]),
        f"{tmp_path}/img-0003/": ["inner"],
    }

    def pager(path, after):
        """List entries after a key, using the size field to record each entry's offset within the task's range."""
        remaining = enumerate(folders[path][bisect_right(folders[path], after) :])
        return (
            (name, None, None) if name.endswith("/") else (name, offset, 0)
            for offset, name in remaining
        )

    monkeypatch.setattr(listing, "ENTRIES_PER_RANGE", 200)
    entries = (
        read_objects(spark, str(tmp_path), pager=pager)
        .select("object_name", "size_bytes")
        .collect()
    )
    assert sorted(name for name, _ in entries) == sorted(
        [*names, "img-", "img-0003/inner", "é𝒵"]
    )
    assert max(offset for _, offset in entries) < 200


def test_s3_listing_yields_sorted_entries_across_pages():
    def paginate(**request):
        assert request == {
            "Bucket": "bucket",
            "Prefix": "in/",
            "Delimiter": "/",
            "StartAfter": "in/a/",
        }
        metadata = {"Size": 3, "LastModified": datetime.fromtimestamp(2, UTC)}
        yield {
            "CommonPrefixes": [{"Prefix": "in/a/"}, {"Prefix": "in/c/"}],
            "Contents": [{"Key": "in/b", **metadata}],
        }
        yield {"Contents": [{"Key": "in/d", **metadata}]}

    client = SimpleNamespace(get_paginator=lambda _: SimpleNamespace(paginate=paginate))
    entries = list(listing.s3_entries("bucket/in/", "a/", client))
    assert entries == [("b", 3, 2_000_000), ("c/", None, None), ("d", 3, 2_000_000)]
