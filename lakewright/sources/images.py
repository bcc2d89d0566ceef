"""Decode greyscale images to raw pixel values: PNG, PGM, or any format with a custom decoder.

Spark's image data source only reads files, and applies gamma conversion to greyscale values. Training needs the raw
pixel values, decoded from bytes that may be stored in a table or an archive.
"""

import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.vectors import from_matrix

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Bit depth 8, greyscale, standard compression and filtering, not interlaced.
_GREY_IHDR_FIELDS = bytes([8, 0, 0, 0, 0])

IMAGE_BATCH_SIZE = 512


def _read_filtered_scanlines(content: bytes | None) -> np.ndarray | None:
    """Return the scanlines, each prefixed with its filter type, or None if not a complete 8-bit greyscale PNG."""
    if not content or not content.startswith(_PNG_SIGNATURE):
        return None
    chunks = defaultdict(list)
    offset = len(_PNG_SIGNATURE)
    try:
        while b"IEND" not in chunks:
            chunk_size, chunk_type = struct.unpack_from(">I4s", content, offset)
            data_end = offset + 8 + chunk_size
            if struct.unpack_from(">I", content, data_end)[0] != zlib.crc32(
                content[offset + 4 : data_end]
            ):
                return None
            chunks[chunk_type].append(content[offset + 8 : data_end])
            offset = data_end + 4
        width, height, ihdr_fields = struct.unpack(">II5s", b"".join(chunks[b"IHDR"]))
        decompressor = zlib.decompressobj()
        data = decompressor.decompress(
            b"".join(chunks[b"IDAT"]), height * (width + 1) + 1
        )
    except (struct.error, zlib.error, OverflowError):
        return None
    if (
        ihdr_fields != _GREY_IHDR_FIELDS
        or not decompressor.eof
        or not width * height
        or len(data) != height * (width + 1)
    ):
        return None
    scanlines = np.frombuffer(data, np.uint8).reshape(height, width + 1)
    return scanlines if scanlines[:, 0].max() <= 4 else None


def _unfilter(images: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters for a batch of same-sized images.

    Each pixel is predicted from its left, upper and upper-left neighbours, so each anti-diagonal can be vectorized.
    """
    num_images, height, width = images[:, :, 1:].shape
    filtered = images.transpose(1, 2, 0)
    pixels = np.zeros((height + 1, width + 1, num_images), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left = pixels[y + 1, x]
        up = pixels[y, x + 1]
        up_left = pixels[y, x]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        prediction = np.choose(
            filtered[y, 0], [np.int16(0), left, up, (left + up) >> 1, paeth]
        )
        pixels[y + 1, x + 1] = (filtered[y, x + 1] + prediction) & 0xFF
    return pixels[1:, 1:].transpose(2, 0, 1).astype(np.uint8, order="C")


def decode_grey(contents: Sequence[bytes | None]) -> list[np.ndarray | None]:
    """Decode each image to a (height, width) array, or None if it is not a complete 8-bit greyscale PNG."""
    scanlines_by_shape = defaultdict(dict)
    for index, scanlines in enumerate(map(_read_filtered_scanlines, contents)):
        if scanlines is not None:
            scanlines_by_shape[scanlines.shape][index] = scanlines
    decoded = {}
    for group in scanlines_by_shape.values():
        decoded.update(zip(group, _unfilter(np.stack(list(group.values())))))
    return [decoded.get(index) for index in range(len(contents))]


def _encode_pgm(image: np.ndarray) -> bytes:
    return b"P5\n%d %d\n255\n" % image.shape[::-1] + image.tobytes()


def _decode_pgm(content: bytes) -> np.ndarray:
    header = re.match(rb"P5\s+(\d+)\s+(\d+)\s+255\s", content)
    return np.frombuffer(content, np.uint8, offset=header.end()).reshape(
        int(header[2]), int(header[1])
    )


@dataclass(frozen=True)
class ImageFormat:
    """A file extension, a batch decoder that returns None for unreadable images, and an optional encoder.

    Images are (height, width) arrays of 8-bit greyscale values. Other representations may only be passed to a detector.
    """

    extension: str
    decode: Callable[[Sequence[bytes | None]], list[np.ndarray | None]]
    encode: Callable[[np.ndarray], bytes] | None = None

    @classmethod
    def of(
        cls,
        extension: str,
        decode: Callable[[bytes], np.ndarray],
        encode: Callable[[np.ndarray], bytes] | None = None,
    ) -> "ImageFormat":
        """Build a format from single-image functions, as image libraries provide. Decoder exceptions become None."""

        def decode_or_none(content: bytes | None) -> np.ndarray | None:
            try:
                return None if content is None else decode(content)
            except Exception:
                return None

        return cls(
            extension, lambda contents: list(map(decode_or_none, contents)), encode
        )


GREY_PNG = ImageFormat(".png", decode_grey)
PGM = ImageFormat.of(".pgm", _decode_pgm, _encode_pgm)


def _make_image_udf(
    convert: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that converts and yields at most ``IMAGE_BATCH_SIZE`` images at a time.

    Spark sizes its batches by the encoded bytes, and a decoded image is many times larger.
    """

    def convert_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), IMAGE_BATCH_SIZE):
                yield convert(batch.slice(start, IMAGE_BATCH_SIZE))

    return arrow_function(convert_slices, return_type)


def transcode_image(
    content: Column, source_format: ImageFormat, target_format: ImageFormat
) -> Column:
    """Convert an image to another format, returning null if it cannot be decoded."""

    def transcode(contents: pa.Array) -> pa.Array:
        images = source_format.decode(contents.to_pylist())
        return pa.array(
            [
                None if image is None else target_format.encode(image)
                for image in images
            ],
            pa.binary(),
        )

    return _make_image_udf(transcode, "binary")(content)


def decode_image_struct(content: Column, image_format: ImageFormat) -> Column:
    """Decode an image to a struct of ``width``, ``height`` and row-major ``pixels``, or null if decoding fails."""

    def to_structs(contents: pa.Array) -> pa.Array:
        images = image_format.decode(contents.to_pylist())
        rows = [
            (
                None
                if image is None
                else (*image.shape[::-1], image.ravel().astype(np.int32))
            )
            for image in images
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "width": pa.int32(),
                    "height": pa.int32(),
                    "pixels": pa.list_(pa.int32()),
                }
            ),
        )

    return _make_image_udf(to_structs, "width int, height int, pixels array<int>")(
        content
    )


def normalize_grey_pixels(
    content: Column,
    height: int,
    width: int,
    mean: float = 0.0,
    std: float = 1.0,
    image_format: ImageFormat = GREY_PNG,
) -> Column:
    """Return row-major pixels as (value - mean) / std floats, or null unless the image decodes to exactly this size."""

    def to_pixels(contents: pa.Array) -> pa.Array:
        images = image_format.decode(contents.to_pylist())
        valid_mask = np.array(
            [image is not None and image.shape == (height, width) for image in images],
            bool,
        )
        pixels = np.array(
            [image for image, is_valid in zip(images, valid_mask) if is_valid], np.uint8
        )
        lookup_table = ((np.arange(256) - mean) / std).astype(np.float32)
        vectors = from_matrix(lookup_table[pixels].reshape(-1, height * width))
        return vectors.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    return _make_image_udf(to_pixels, "array<float>")(content)
