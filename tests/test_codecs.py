"""Test the Avro, PNG and tar codecs against byte-by-byte reference readers. All corrupt inputs are synthetic."""

import json
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from lakewright.operators.detection import bright_regions
from lakewright.session import create_small_df
from lakewright.sources import avro
from lakewright.sources.archives import extract_tar_members
from lakewright.sources.images import (
    PGM,
    ImageFormat,
    decode_grey,
    normalize_grey_pixels,
    decode_image_struct,
    transcode_image,
)
from tests import brute_force
from tests.support import assert_rows, create_objects_df

SCHEMA = {"count": "long", "name": "string", "price": "double", "last": "long"}
RECORDS = [
    (0, "", math.nan, -1),
    (2**63 - 1, "𝒵é" * 100, -0.0, -(2**63)),
    (63, "a", math.inf, 64),
    (-65, "b", 1e-300, 300),
]
IMAGE_SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=12)


def test_avro_encoding_matches_wire_format(spark):
    records_df = create_small_df(
        spark, RECORDS, "count bigint, name string, price double, last bigint"
    )
    encoded_df = records_df.select(avro.encode(F.struct(*SCHEMA), SCHEMA, 258))
    assert_rows(
        encoded_df,
        [(brute_force.encode_avro_message(258, SCHEMA, record),) for record in RECORDS],
    )
    assert (
        brute_force.encode_avro_message(1, {"a": "long", "b": "string"}, (27, "foo"))
        == b"\0\0\0\0\x01\x36\x06foo"
    )


def test_avro_decoding_matches_reference_on_truncated_and_corrupt_messages(spark):
    rng = random.Random(5)
    valid_messages = [
        brute_force.encode_avro_message(1, SCHEMA, record) for record in RECORDS
    ]
    messages = [
        message[:length]
        for message in valid_messages
        for length in range(len(message) + 1)
    ]
    messages += [
        None,
        valid_messages[0] + b"more",
        valid_messages[0][:5] + b"\xff" * 30,
    ]
    for _ in range(2000):
        corrupted = bytearray(rng.choice(valid_messages))
        corrupted[rng.randrange(min(24, len(corrupted)))] = rng.randrange(256)
        messages.append(bytes(corrupted))
    value = F.col("value")
    messages_df = create_small_df(spark, enumerate(messages), "id int, value binary")
    decoded_df = messages_df.select(
        "id", avro.decode(value, F.when(avro.has_valid_header(value), 1), {1: SCHEMA})
    )
    assert_rows(
        decoded_df,
        [
            (index, brute_force.decode_avro_record(message, SCHEMA))
            for index, message in enumerate(messages)
        ],
    )


def test_avro_accepts_only_flat_schemas():
    def parse_single_field_schema(field_type):
        return avro.parse_record_schema(
            json.dumps(
                {
                    "type": "record",
                    "name": "r",
                    "fields": [{"name": "a", "type": field_type}],
                }
            )
        )

    assert parse_single_field_schema("long") == {"a": "long"}
    with pytest.raises(ValueError, match="not of type"):
        parse_single_field_schema(["null", "long"])


@settings(deadline=None)
@given(st.lists(arrays(np.uint8, IMAGE_SHAPES), max_size=4), st.integers(0, 4))
def test_mixed_size_images_decode_losslessly(images, first_filter):
    contents = [
        brute_force.png(image.tolist(), first_filter + n)
        for n, image in enumerate(images * 2)
    ]
    assert [image.tolist() for image in decode_grey(contents)] == [
        image.tolist() for image in images * 2
    ]


def test_large_image_batch_is_decoded_in_chunks(spark):
    def decode_with_batch_limit(contents):
        if len(contents) > 512:
            raise ValueError(f"{len(contents)} images at once")
        return decode_grey(contents)

    pixels_by_key = {
        key: list(divmod(key, 256))
        for key in range(2000)
        if key % 7 and not 500 < key < 1100
    }
    records = [
        (
            key,
            (
                brute_force.png([pixels_by_key[key]])
                if key in pixels_by_key
                else b"damaged"
            ),
        )
        for key in range(2000)
    ]
    content = F.col("content")
    batch_limited_format = ImageFormat(".png", decode_with_batch_limit)
    images_df = create_small_df(spark, records, "key int, content binary")

    def collect_by_key(column):
        return dict(images_df.select("key", column.alias("image")).dropna().collect())

    assert (
        collect_by_key(
            normalize_grey_pixels(content, 1, 2, image_format=batch_limited_format)
        )
        == pixels_by_key
    )
    assert (
        collect_by_key(decode_image_struct(content, batch_limited_format)["pixels"])
        == pixels_by_key
    )
    expected_pgm = {
        key: b"P5\n2 1\n255\n" + bytes(pixels) for key, pixels in pixels_by_key.items()
    }
    assert (
        collect_by_key(transcode_image(content, batch_limited_format, PGM))
        == expected_pgm
    )


def test_decode_grey_rejects_corrupt_and_non_greyscale_images():
    valid_png = brute_force.png([[1, 2], [3, 4]])
    truncated = [valid_png[:length] for length in range(len(valid_png))]
    bit_flipped = [
        valid_png[:offset] + bytes([valid_png[offset] ^ 1]) + valid_png[offset + 1 :]
        for offset in range(len(valid_png))
    ]
    unsupported = [None, brute_force.png([[1, 2]], colour_type=3)]
    assert all(
        image is None for image in decode_grey(truncated + bit_flipped + unsupported)
    )


@settings(deadline=None)
@given(
    arrays(
        np.uint8,
        IMAGE_SHAPES,
        elements=st.sampled_from([0, 63, 64, 200, 255]),
        fill=st.nothing(),
    )
)
def test_bright_regions_match_flood_fill(image):
    assert_rows(bright_regions(image), brute_force.flood_fill_boxes(image.tolist()))


@pytest.mark.parametrize("mode", ["w", "w:gz"])
def test_tar_extraction_is_all_or_nothing(spark, mode):
    payload = random.Random(1).randbytes(5000)
    valid_archive = brute_force.build_tar_archive(
        {"folder": None, "folder/a": b"1", "b": payload}, mode
    )
    truncated_lengths = (
        [1, 1536, 3000, 7168]
        if mode == "w"
        else [1, 1536, 3000, len(valid_archive) - 1]
    )
    invalid_archives = {
        f"cut {length}": valid_archive[:length] for length in truncated_lengths
    } | {"absent": None, "empty": b"", "text": b"x" * 999}
    members_df = extract_tar_members(
        create_objects_df(spark, invalid_archives | {"whole": valid_archive})
    )
    assert_rows(
        members_df.filter("error IS NULL"),
        [("whole", 0, "folder/a", b"1", None), ("whole", 1, "b", payload, None)],
    )
    assert_rows(
        members_df.filter("error IS NOT NULL").select("object_name"),
        [(name,) for name in invalid_archives],
    )
