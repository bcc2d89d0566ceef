"""Plain-text extraction from HTML that runs in linear time, even on malformed markup."""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.text import normalize_space

INLINE_TAGS = frozenset(["a", "b", "i", "span"])
BLOCK_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "div", "footer"])

_TAG_START = re.compile(r"<(!--|/?[A-Za-z][^\s/<>=]*+|[!?])", re.ASCII)
# Matches the attributes after a tag name. Quoted values may contain anything; an unclosed quote is a literal character.
_TAG_REST = re.compile(r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+""", re.ASCII)
_TAG_REST_BEFORE_NEXT_TAG = re.compile(
    r"""(?:[^<>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+""", re.ASCII
)
_HIDDEN_END_PATTERNS = {
    "!--": re.compile("-->"),
    "script": re.compile(r"</script\s*+>", re.ASCII | re.IGNORECASE),
    "style": re.compile(r"</style\s*+>", re.ASCII | re.IGNORECASE),
}
_BLOCKS_TYPE = pa.list_(pa.struct({"element": pa.string(), "text": pa.string()}))


def scan_tags(page: str) -> Iterator[tuple[str, str, str]]:
    """Tokenize HTML, yielding each text segment with the lowercase name and attributes of the tag that follows it.

    Comments, scripts and styles have the name "". A failed search is never retried over the same characters, which
    keeps the scan linear.
    """
    end_patterns = dict(_HIDDEN_END_PATTERNS)
    text_start = 0
    pos = 0
    failed_scan_end = 0
    while start_match := _TAG_START.search(page, pos):
        name = start_match[1].lower()
        attributes = ""
        pos = start_match.end()
        if name in end_patterns and (end_match := end_patterns[name].search(page, pos)):
            name, pos = "", end_match.end()
        else:
            end_patterns.pop(name, None)
            end = (
                (_TAG_REST if pos > failed_scan_end else _TAG_REST_BEFORE_NEXT_TAG)
                .match(page, pos)
                .end()
            )
            if not page.startswith(">", end):
                failed_scan_end = max(failed_scan_end, end)
                end = _TAG_REST_BEFORE_NEXT_TAG.match(page, pos).end()
            if not page.startswith(">", end):
                continue
            attributes, pos = page[pos:end], end + 1
        yield page[text_start : start_match.start()], name, attributes
        text_start = pos
    yield page[text_start:], "", ""


def _scan_visible(page: str) -> list[tuple[str, str]]:
    """Return (text, tag name) pairs, dropping the head element unless no ``</head>`` or ``<body>`` closes it."""
    segments, head_start = [], None
    for text, name, _ in scan_tags(page):
        if head_start is not None and name in ("/head", "body"):
            segments[head_start:] = [
                (segments[head_start][0], "" if name == "/head" else name)
            ]
            head_start = None
            continue
        if head_start is None and name == "head":
            head_start = len(segments)
        segments.append((text, name))
    return segments


def _extract_page_text(page: str) -> str:
    segments = (
        text if not name or name.lstrip("/") in INLINE_TAGS else f"{text} "
        for text, name in _scan_visible(page)
    )
    return html.unescape("".join(segments))


def _extract_page_blocks(page: str) -> list[tuple[str | None, str]]:
    blocks = [(None, [])]
    for text, name in _scan_visible(page):
        blocks[-1][1].append(f"{text} " if name.lstrip("/") == "br" else text)
        if name.lstrip("/") in BLOCK_TAGS:
            blocks.append((None if name.startswith("/") else name, []))
    return [(element, html.unescape("".join(texts))) for element, texts in blocks]


def html_to_text(page: Column) -> Column:
    """Extract the visible text as a single line. Inline tags are stripped and all other tags act as word separators.

    Comments and the head, script and style elements are dropped. If one is never closed, its text is kept.
    """

    def extract_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [markup and _extract_page_text(markup) for markup in pages.to_pylist()],
            pages.type,
        )

    return normalize_space(arrow_function(extract_text, "string")(page))


def html_blocks(page: Column) -> Column:
    """Split the visible text on block tags into an ordered array of non-empty (element, text) structs.

    ``element`` is the name of the tag that opens the block, or null for text that follows a closing block tag.
    """

    def extract_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_blocks(markup or "") for markup in pages.to_pylist()],
            _BLOCKS_TYPE,
        )

    raw_blocks = arrow_function(
        extract_blocks, "array<struct<element:string,text:string>>"
    )(page)
    normalized_blocks = F.transform(
        raw_blocks,
        lambda block: block.withField("text", normalize_space(block["text"])),
    )
    return F.filter(normalized_blocks, lambda block: block["text"] != "")
