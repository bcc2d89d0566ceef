"""Extract blocks from DOCX files and content streams from simple PDFs.

Neither parser interprets page layout. Other document types require a custom parser: a function from bytes to
``TextLine`` rows, such as a wrapper around a PDF library.
"""

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

# The ``kind`` of a row whose text is a page's entire content stream of drawing operators.
DRAWING = "drawing"
LETTER_PAGE_BOX = (0.0, 0.0, 612.0, 792.0)


class TextLine(NamedTuple):
    """A text fragment from a document. Structured formats yield blocks in order, each with a ``kind``.

    Unstructured formats yield strings in any order, with their position in points and their page's bounds (left,
    bottom, right, top) as ``box``. A page without text must still yield a fragment with empty text to be counted.
    """

    page: int | None
    text: str
    kind: str | None = None
    left: float | None = None
    baseline: float | None = None
    font_size: float | None = None
    box: Sequence[float] = LETTER_PAGE_BOX


Parser = Callable[[bytes], Iterable[TextLine]]

_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def parse_docx_blocks(content: bytes) -> Iterator[TextLine]:
    """Yield a DOCX file's headings, paragraphs and tables. ``page`` is None, as DOCX has no pages until rendered."""

    def extract_text(element: ElementTree.Element) -> str:
        nodes = (
            node
            for node in element.iter()
            if node.tag.removeprefix(_WORD_NAMESPACE) in ("t", "p", "tab", "br")
        )
        return "".join(
            node.text or "" if node.tag == f"{_WORD_NAMESPACE}t" else " "
            for node in nodes
        ).strip()

    def classify_paragraph(paragraph: ElementTree.Element) -> str:
        style = "".join(
            node.get(f"{_WORD_NAMESPACE}val", "")
            for node in paragraph.iter(f"{_WORD_NAMESPACE}pStyle")
        )
        return "heading" if style.startswith("Heading") else "text"

    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        body = ElementTree.fromstring(archive.read("word/document.xml")).find(
            f"{_WORD_NAMESPACE}body"
        )
    for block in body:
        if block.tag == f"{_WORD_NAMESPACE}tbl":
            rows = (
                "\t".join(map(extract_text, row.findall(f"{_WORD_NAMESPACE}tc")))
                for row in block.findall(f"{_WORD_NAMESPACE}tr")
            )
            yield TextLine(None, "\n".join(rows), "table")
        else:
            yield TextLine(None, extract_text(block), classify_paragraph(block))


def extract_pdf_content_streams(content: bytes) -> Iterator[TextLine]:
    """Extract each page's content stream. The PDF must be complete and all its fonts must use WinAnsi encoding."""
    if not content.startswith(b"%PDF-") or not content.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF")
    _, *parts = re.split(rb"(?m)^(\d+) \d+ obj\b", content)
    objects = {
        number: re.split(rb"stream\r?\n", body, maxsplit=1)
        for number, body in zip(parts[::2], parts[1::2])
    }
    headers = b" ".join(obj[0] for obj in objects.values())
    if re.search(rb"/(Encrypt|ObjStm)\b", headers) or headers.count(
        b"/BaseFont"
    ) != headers.count(b"/WinAnsiEncoding"):
        raise ValueError(
            "encryption, object streams and other font encodings need a supplied parser"
        )

    def resolve_refs(node: bytes, key: bytes) -> list[list[bytes]]:
        values = re.findall(rb"/" + key + rb"\s*(\[[\d\sR]*\]|\d+ \d+ R)", node)
        return [
            objects[number]
            for value in values[-1:]
            for number in re.findall(rb"(\d+) \d+ R", value)
        ]

    def iter_pages(
        node: bytes, box: Sequence[float]
    ) -> Iterator[tuple[bytes, Sequence[float]]]:
        """Yield each page's content stream and MediaBox. Pages inherit the MediaBox from their ancestor nodes."""
        if media_box_match := re.search(
            rb"/MediaBox\s*(?:(\d+) \d+ R|(\[[^]]*]))", node
        ):
            x1, y1, x2, y2 = map(
                float,
                re.findall(
                    rb"-?[\d.]+", media_box_match[2] or objects[media_box_match[1]][0]
                )[:4],
            )
            box = min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)
        if b"/Kids" not in node:
            contents = resolve_refs(node, b"Contents")
            streams = (
                (b"/Filter" in header, data.rpartition(b"endstream")[0])
                for header, data in contents
            )
            yield b"\n".join(
                zlib.decompress(data) if is_compressed else data
                for is_compressed, data in streams
            ), box
        for (child,) in resolve_refs(node, b"Kids"):
            yield from iter_pages(child, box)

    ((catalog,),) = resolve_refs(content, b"Root")
    ((page_tree,),) = resolve_refs(catalog, b"Pages")
    numbered_pages = enumerate(iter_pages(page_tree, LETTER_PAGE_BOX), 1)
    return (
        TextLine(page, stream.decode("cp1252"), DRAWING, box=box)
        for page, (stream, box) in numbered_pages
    )


def unpack(content: bytes) -> Iterator[TextLine]:
    """Parse a PDF or DOCX file into ``TextLine`` rows, detecting the format by magic bytes rather than file name."""
    if content.startswith(b"%PDF-"):
        return extract_pdf_content_streams(content)
    if content.startswith(b"PK"):
        return parse_docx_blocks(content)
    raise ValueError("neither a PDF nor a DOCX file" if content else "no content")
