"""Parse an HTML page into a tree of block elements with text in the leaves. Unclosed tags are closed as in a browser."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from lakewright.functions.markup import scan_tags

FURNITURE = "furniture"
ARTICLE = "article"
MAIN = "main"
LOOSE_TEXT = "#text"

# HTML element categories: void (no content), hidden (never rendered as text), inline, and prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas audio video button select textarea".split()
)
# Subsets of the hidden tags: those whose content is raw text, and those that cannot be nested in themselves.
_RAW_TEXT_TAGS = frozenset("title script style noscript iframe textarea".split())
_NON_NESTING_TAGS = _RAW_TEXT_TAGS | {"button", "select"}
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
PROSE_TAGS = HEADING_TAGS | {
    LOOSE_TEXT,
    *"p ul ol li dl dt dd blockquote pre figure table".split(),
}

# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar "
    "header masthead topbar banner footer foot contentinfo copyright "
    "sidebar side rail aside complementary widget related recommended share sharing social "
    "notice cookie cookies consent gdpr popup overlay modal dialog alert newsletter subscribe signup login "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "comment comments reply replies respond discussion feedback".split()
)
# Keywords that distinguish an article header from a page header.
_ARTICLE_WORDS = frozenset("article entry post story".split())

_ATTRIBUTE = re.compile(
    r"""([^\s="'/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar or tag-social describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S*")
# Names generated by build tools, such as 3ad5f, contain no meaningful keywords.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z\d])(?=[A-Za-z\d]*?\d[A-Za-z])[A-Za-z\d]++")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")
_TRUNCATED_TAG = re.compile(r"<(?:[/!A-Za-z][^<]*+)?\Z")
_MAX_DEPTH = 256
# Number of ancestors to check when deciding whether a header belongs to an article.
_MAX_ANCESTOR_LOOKBACK = 6


@dataclass(slots=True)
class Element:
    """A block element that holds either ``children`` or ``text``, with ``linked`` characters of it inside links.

    ``label`` combines the tag with its class, id and role names. ``role`` is ``FURNITURE`` if there is any boilerplate
    signal, and otherwise the role ``declared`` in the markup: ``ARTICLE``, ``MAIN`` or None.
    """

    tag: str
    label: str
    role: str | None = None
    declared: str | None = None
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def _create_element(tag: str, attributes: str, in_article: bool) -> Element:
    """Create an empty element, deriving its label and role from the start tag."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids: they are link anchors that repeat the heading text.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    names = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in name_attrs)
    )
    label = ".".join([tag, *sorted(set(_SERIAL_NUMBER.sub("", names).split()))])
    words = set(map(str.lower, _WORD.findall(_GENERATED_NAME.sub("", names))))
    boilerplate_signals = (words & _BOILERPLATE_WORDS) | (_BOILERPLATE_TAGS & {tag})
    if in_article or tag in HEADING_TAGS or words & _ARTICLE_WORDS:
        boilerplate_signals -= {"header"}
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    declared_role = (
        ARTICLE if attrs.get("itemprop") == "articleBody" else attrs.get("role", tag)
    )
    declared_role = declared_role if declared_role in (ARTICLE, MAIN) else None
    return Element(
        tag,
        label,
        FURNITURE if boilerplate_signals or is_hidden else declared_role,
        declared_role,
    )


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body", "body")]
        self.title = ""
        self.pieces = []
        self.linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        self.pieces.append(html.unescape(text))
        if self.in_link:
            self.linked += len(self.pieces[-1]) + 1

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.linked, len(text))
                self.open[-1].children.append(
                    Element(LOOSE_TEXT, LOOSE_TEXT, text=text, linked=link_chars)
                )
            self.pieces, self.linked = [], 0

    def close_from(self, depth: int) -> None:
        self._end_text()
        while len(self.open) > depth:
            element = self.open.pop()
            if len(element.children) == 1 and element.children[0].tag == LOOSE_TEXT:
                child = element.children.pop()
                element.text, element.linked = child.text, child.linked
                if (
                    element.tag in _SUBHEADING_TAGS
                    and element.text in self.title
                    and 2 * len(child.text) > len(self.title)
                ):
                    element.tag, element.label = "h1", f"{element.label} headline"

    def start(self, tag: str, attributes: str) -> None:
        self.in_link |= tag == "a" and "href" in attributes.lower()
        # A span nested in a boilerplate span needs its own element, or its end tag would close the outer span.
        is_inline = tag in _INLINE_TAGS and (tag != self.open[-1].tag or tag == "a")
        if is_inline and ("class" not in attributes or self.open[-1].tag == "pre"):
            return
        if tag in PROSE_TAGS and not attributes:
            element = Element(tag, tag)
        else:
            element = _create_element(
                tag,
                attributes,
                any(
                    ancestor.declared
                    for ancestor in self.open[-_MAX_ANCESTOR_LOOKBACK:]
                ),
            )
        if is_inline and element.role != FURNITURE:
            return
        depth = min(len(self.open), _MAX_DEPTH)
        while tag not in _INLINE_TAGS and (
            (parent_tag := self.open[depth - 1].tag) == "p"
            or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            depth -= 1
        self.in_link &= depth == len(self.open)
        self.close_from(depth)
        self.open[-1].children.append(element)
        self.open.append(element)

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag in _INLINE_TAGS
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag or (
                tag in HEADING_TAGS and self.open[depth].tag in HEADING_TAGS
            ):
                return self.close_from(depth)
        if tag not in _INLINE_TAGS:
            self.add_text(" ")


class _SkippedElement:
    """Tracks a hidden element that is being skipped and the tags open inside it."""

    def __init__(self, tag: str, ancestors: list[Element]):
        self.tag = tag
        self.around = ancestors
        self.open = Counter([tag])

    def is_cut_short_by(self, name: str) -> bool:
        """Return whether the tag closes an ancestor. This stops a missing end tag from hiding the rest of the page."""
        if (
            self.tag in _RAW_TEXT_TAGS
            or not name.startswith("/")
            or self.open[name[1:]]
        ):
            return False
        return any(ancestor.tag == name[1:] for ancestor in self.around)

    def goes_on_after(self, name: str) -> bool:
        """Update the open tag counts and return whether the skipped element is still open."""
        if name.startswith("/"):
            self.open[name[1:]] = max(0, self.open[name[1:]] - 1)
        elif name not in _NON_NESTING_TAGS:
            self.open[name] += 1
        return self.open[self.tag] > 0 and name not in ("/head", "body", "/form")


def parse_page(page: str) -> tuple[Element, str]:
    """Return a page's body tree and title, with character references decoded and whitespace collapsed.

    A heading that matches most of the title is promoted to ``h1``. Elements nested more than 256 levels deep are
    flattened into siblings and keep their text.
    """
    builder, skipped = _TreeBuilder(), None
    for text, name, attributes in scan_tags(page):
        if skipped and skipped.is_cut_short_by(name):
            skipped = None
        elif skipped:
            if skipped.tag == "title" and not builder.title:
                builder.title = " ".join(html.unescape(text).split())
            skipped = (
                skipped
                if attributes.endswith("/") or skipped.goes_on_after(name)
                else None
            )
            continue
        elif text:
            builder.add_text(text if name else _TRUNCATED_TAG.sub("", text))
        tag = name.removeprefix("/")
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif name in _HIDDEN_TAGS:
            skipped = (
                None
                if attributes.endswith("/")
                else _SkippedElement(name, builder.open)
            )
        elif (
            tag[:1].isalpha()
            and tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
        ):
            builder.start(tag, attributes) if tag == name else builder.end(tag)
    builder.close_from(1)
    return builder.open[0], builder.title
