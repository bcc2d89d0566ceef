"""Naive row-at-a-time reference implementations of the library's batch operations. They share no code with it."""

import hashlib
import io
import struct
import tarfile
import zlib
from html.parser import HTMLParser

import regex


def split_words(text: str) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text)


def word_counts(text: str) -> list[int]:
    counts = [0] * 384
    for word in split_words(text.lower()):
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 384] += 1
    return counts


def encode_avro_long(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def encode_avro_message(schema_id: int, schema: dict, values) -> bytes:
    message = struct.pack(">BI", 0, schema_id)
    for field_type, value in zip(schema.values(), values, strict=True):
        if field_type == "string":
            message += encode_avro_long(len(value.encode())) + value.encode()
        else:
            message += (
                encode_avro_long(value)
                if field_type == "long"
                else struct.pack("<d", value)
            )
    return message


def decode_avro_record(message: bytes | None, schema: dict) -> tuple | None:
    if not message or message[0] != 0:
        return None
    stream = io.BytesIO(message)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(message) - stream.tell():
            raise EOFError
        return stream.read(size)

    def read_long() -> int:
        zigzag = 0
        for byte_index in range(10):
            byte = read_bytes(1)[0]
            zigzag += byte % 128 * 128**byte_index
            if byte < 128:
                zigzag %= 2**64
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise EOFError

    readers = {
        "long": read_long,
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "string": lambda: read_bytes(read_long()).decode(),
    }
    try:
        read_bytes(5)
        return tuple(readers[field_type]() for field_type in schema.values())
    except (EOFError, UnicodeDecodeError):
        return None


def _png_prediction(pixels: list[list[int]], y: int, x: int, filter_type: int) -> int:
    left = pixels[y][x - 1] if x else 0
    up = pixels[y - 1][x] if y else 0
    upper_left = pixels[y - 1][x - 1] if x and y else 0
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png(pixels: list[list[int]], first_filter: int = 0, colour_type: int = 0) -> bytes:
    """Encode pixels as a PNG, cycling through the five filter types row by row."""
    data = bytearray()
    for y, row in enumerate(pixels):
        filter_type = (first_filter + y) % 5
        data += bytes(
            [
                filter_type,
                *(
                    (value - _png_prediction(pixels, y, x, filter_type)) % 256
                    for x, value in enumerate(row)
                ),
            ]
        )
    header = struct.pack(
        ">IIBBBBB", len(pixels[0]), len(pixels), 8, colour_type, 0, 0, 0
    )
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(data), b"IEND")
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def decode_png_pixels(content: bytes | None) -> list[list[int]] | None:
    """Decode a greyscale PNG with a single IDAT chunk. Return None if it is missing or truncated."""
    if not content or content[-8:-4] != b"IEND":
        return None
    width, height = struct.unpack(">II", content[16:24])
    data = iter(zlib.decompress(content[content.index(b"IDAT") + 4 :]))
    pixels = []
    for y in range(height):
        filter_type = next(data)
        pixels.append([])
        for x in range(width):
            pixels[y].append(
                (next(data) + _png_prediction(pixels, y, x, filter_type)) % 256
            )
    return pixels


def flood_fill_boxes(pixels: list[list[int]]) -> list[tuple]:
    unvisited = {
        (x, y)
        for y, row in enumerate(pixels)
        for x, value in enumerate(row)
        if value >= 64
    }
    boxes = []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbours = unvisited & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
            unvisited -= neighbours
            region.extend(neighbours)
        xs, ys = zip(*region)
        confidence = sum(pixels[y][x] for x, y in region) / len(region) / 255
        is_wide = max(xs) - min(xs) > max(ys) - min(ys)
        boxes.append(
            (
                min(xs),
                min(ys),
                max(xs) + 1,
                max(ys) + 1,
                confidence,
                0 if is_wide else 1,
            )
        )
    return boxes


def build_tar_archive(members: dict[str, bytes | None], mode: str = "w:gz") -> bytes:
    """Build an in-memory tar archive. Members whose content is None become directories."""
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode=mode) as tar:
        for name, content in members.items():
            header = tarfile.TarInfo(name)
            header.type, header.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            tar.addfile(header, io.BytesIO(content or b""))
    return archive.getvalue()


class ReferencePageParser(HTMLParser):
    """Extract a page's text and blocks using the standard library's HTML parser."""

    def __init__(self, page: str):
        super().__init__()
        self.hidden = 0
        self.flow = ""
        self.pieces = [[None, ""]]
        self.feed(page)
        self.close()
        self.text = " ".join(split_words(self.flow))
        self.blocks = [
            (element, " ".join(split_words(text)))
            for element, text in self.pieces
            if split_words(text)
        ]

    def _tag(self, name: str, is_start_tag: bool) -> None:
        if name in ("head", "script", "style"):
            self.hidden += 1 if is_start_tag else -1
        elif not self.hidden:
            self.flow += "" if name in ("a", "b", "i", "span") else " "
            self.pieces[-1][1] += " " if name == "br" else ""
            if regex.fullmatch("h[1-6]|p|li|div|footer", name):
                self.pieces.append([name if is_start_tag else None, ""])

    def handle_starttag(self, tag, attrs):
        self._tag(tag, True)

    def handle_endtag(self, tag):
        self._tag(tag, False)

    def handle_data(self, data):
        if not self.hidden:
            self.flow += data
            self.pieces[-1][1] += data
