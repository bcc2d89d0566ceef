"""Map a page onto its site's style tree and select the nodes that hold its main content.

A *node* represents the elements at the same DOM path across the pages of one host. Paragraphs, list items and other
prose elements with the same label share a node. Sibling containers with the same label are distinguished by position
if there are only a few of them.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import xxhash

from lakewright.llm.page_tree import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PROSE_TAGS,
    Element,
    parse_page,
)

# A branch is pruned if its importance is below this fraction of the importance of the page's core container.
MIN_IMPORTANCE = 0.3
# The weight of presentation relative to content grows with an element's number of styles: 1 - ATTENUATION ** styles.
ATTENUATION = 0.9
# Score multiplier for a core candidate that the page marks up as an article or that contains the headline.
DECLARED_ARTICLE_BONUS = 4

_MAX_NUMBERED_CONTAINERS = 8
_WRAPPER_TAGS = ("div", "section", "form")
_GENERIC_CONTAINER_TAGS = ("div", "td", "tr")
_PHRASE_END = re.compile(r"[.!?:|·•] |[。！？]")


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


@dataclass(slots=True)
class Node:
    """One page's statistics for a node. For prose, ``holder`` is the nearest enclosing container."""

    node: int
    parent: int
    holder: int
    tag: str
    label: str
    role: str | None
    style: int
    elements: int = 0
    chars: int = 0
    linked: int = 0
    phrases: set[int] = field(default_factory=set)


def _unmark_article_wrappers(body: Element) -> None:
    """Clear the boilerplate role (``FURNITURE``) from elements that wrap the article, such as a page-wide form."""
    candidates = []

    def scan_subtree(element: Element) -> tuple[int, bool, bool]:
        chars = len(element.text) - element.linked
        has_headline = element.tag == "h1"
        has_article = False
        for child_chars, child_has_headline, child_has_article in map(
            scan_subtree, element.children
        ):
            chars = chars + child_chars
            has_headline = has_headline or child_has_headline
            has_article = has_article or child_has_article
        has_article = (
            has_article
            or element.declared == MAIN
            or (element.declared == ARTICLE and has_headline)
        )
        if element.role == FURNITURE and (
            has_article or (has_headline and element.tag in _WRAPPER_TAGS)
        ):
            candidates.append((element, chars, has_article))
        return chars, has_headline, has_article

    def has_article_outside_boilerplate(element: Element) -> bool:
        return element.role != FURNITURE and (
            bool(element.declared)
            or any(map(has_article_outside_boilerplate, element.children))
        )

    total_chars = scan_subtree(body)[0]
    lacks_article = bool(candidates) and not has_article_outside_boilerplate(body)
    for element, chars, has_article in candidates:
        if (has_article and lacks_article) or 2 * chars > total_chars:
            element.role = element.declared


def _child_path_steps(children: Sequence[Element]) -> Iterator[str]:
    """Yield the path step that identifies each child's node among its siblings."""
    label_counts = Counter(
        child.label for child in children if child.tag not in PROSE_TAGS
    )
    seen_counts = Counter()
    for child in children:
        if 1 < label_counts[child.label] <= _MAX_NUMBERED_CONTAINERS:
            seen_counts[child.label] += 1
            yield f"{child.label} {child.role} {seen_counts[child.label]}/{label_counts[child.label]}"
        else:
            yield f"{child.label} {child.role}"


class Outline:
    """A page's ``nodes``, parents first, and its text ``blocks`` in document order as (node index, text) pairs.

    Pages of one host with the same nodes share a ``layout`` hash. Duplicates of an article share a ``gist`` hash.
    """

    def __init__(self, host: str, html: str):
        body, title = parse_page(html)
        _unmark_article_wrappers(body)
        self.nodes: list[Node] = []
        self.blocks: list[tuple[int, str]] = []
        self._places: dict[int, int] = {}
        self._add(body, _hash(host or html), -1)
        self.layout = _hash(str(list(self._places)))
        self.gist = _hash(
            title + max((text for _, text in self.blocks), key=len, default="")
        )

    def _add(self, element: Element, key: int, parent_index: int) -> None:
        steps = list(_child_path_steps(element.children)) if element.children else []
        index = self._places.setdefault(key, len(self.nodes))
        if index == len(self.nodes):
            container_key = (
                self.nodes[parent_index].holder if element.tag in PROSE_TAGS else key
            )
            role = (
                FURNITURE
                if index and self.nodes[parent_index].role == FURNITURE
                else element.role
            )
            style = _hash("\n".join(dict.fromkeys(steps)))
            self.nodes.append(
                Node(
                    key,
                    parent_index,
                    container_key,
                    element.tag,
                    element.label,
                    role,
                    style,
                )
            )
        node = self.nodes[index]
        node.elements += 1
        if element.text:
            node.chars += len(element.text)
            node.linked += 0 if element.tag == "h1" else element.linked
            node.phrases.update(map(_hash, _PHRASE_END.split(element.text)))
            self.blocks.append((index, element.text))
        for child, step in zip(element.children, steps):
            self._add(child, _hash(step, key), index)


@dataclass(eq=False)
class Branch:
    """A node of one layout with its site-wide statistics; see ``style_tree.merge_outlines``."""

    place: int
    parent: int
    tag: str
    label: str
    role: str | None
    styles: int
    presentation: float
    content: float
    chars: float
    held_chars: float
    held_information: float
    children: list["Branch"] = field(default_factory=list)
    size: float = 0.0
    importance: float = 0.0

    def weigh(self) -> None:
        """Compute the subtree's text size and importance, boosted by style diversity. Call on the children first."""
        self.size = self.chars + sum(
            child.size for child in self.children if child.role != FURNITURE
        )
        if self.size and self.role != FURNITURE:
            mean = (
                self.content * self.chars
                + sum(child.importance * child.size for child in self.children)
            ) / self.size
            self.importance = (
                mean + (1 - mean) * (1 - ATTENUATION**self.styles) * self.presentation
            )


class _Pruner:
    """Prunes the boilerplate branches of a layout.

    ``core`` is the container with the most informative prose, ``spine`` is the path from it to the root, and ``trunk``
    is the root of the article that contains it.
    """

    def __init__(self, branches: Sequence[Branch]):
        self.branches = branches
        for branch in reversed(branches):
            branch.weigh()
            if branch.place:
                branches[branch.parent].children.append(branch)
        headlines = [
            node
            for node in branches
            if node.tag == "h1" and node.importance >= MIN_IMPORTANCE
        ]
        headline_containers = {
            container
            for headline in headlines
            for container in self._lineage(headline)[1:3]
            if container.place
        }
        headline_parent_indices = {headline.parent for headline in headlines}

        def score_candidate(container: Branch) -> float:
            path = self._lineage(container)
            is_declared = any(node.role in (ARTICLE, MAIN) for node in path)
            headline_proximity = (not headline_containers.isdisjoint(path[:2])) + (
                container.place in headline_parent_indices
            ) / 2
            # Give text length a small weight so that a site with many versions of a single article still has a core.
            return (
                container.held_information + container.held_chars / 10
            ) * DECLARED_ARTICLE_BONUS ** (is_declared + headline_proximity)

        self.core = max(
            (node for node in branches if node.role != FURNITURE), key=score_candidate
        )
        self.least = (
            MIN_IMPORTANCE
            * self.core.held_information
            / max(self.core.held_chars, 1e-9)
        )
        self.spine = self._lineage(self.core)
        self.article = next((node for node in self.spine if node.role == ARTICLE), None)
        headline_paths = [self._lineage(headline) for headline in headlines]
        candidate_paths = [
            path
            for path in headline_paths
            if path[0].place < self.core.place or self.core in path
        ]
        self.to_headline = candidate_paths[-1] if candidate_paths else []
        common_ancestor = next(
            (node for node in self.spine if node in self.to_headline), self.core
        )
        self.trunk = min(
            self.article or self.core, common_ancestor, key=lambda node: node.place
        )

    def _lineage(self, branch: Branch) -> list[Branch]:
        path = [branch]
        while path[-1].place:
            path.append(self.branches[path[-1].parent])
        return path

    def _is_frame(self, container: Branch) -> bool:
        """Return whether a container is the page root or contains template content."""
        return not container.place or any(
            child.importance < self.least for child in container.children if child.size
        )

    def _continues_article(self, child: Branch, parent: Branch) -> bool:
        """Return whether a branch outside ``spine`` belongs to the article when no markup defines its extent."""
        if child.tag in PROSE_TAGS and (parent is self.core or not self.article):
            return child.tag != "table" or parent is self.core
        if parent is self.core:
            return 2 * child.importance * child.size >= self.core.held_information
        if self.article:
            return False
        # Comments and similar sections never precede the article, so use a lower threshold for earlier branches.
        min_ratio = 1 / 6 if child.place < self.core.place else 1 / 3
        has_enough_content = (
            child.held_information >= min_ratio * self.core.held_information
        )
        if (
            parent.place
            and has_enough_content
            and child.children
            and not self._is_frame(child)
        ):
            return True
        has_same_label = child.label == self.spine[self.spine.index(parent) - 1].label
        return has_same_label and not (
            child.label in _GENERIC_CONTAINER_TAGS and self._is_frame(parent)
        )

    def kept(
        self, branch: Branch, in_article: bool = False, in_prose: bool = False
    ) -> Iterator[int]:
        """Yield the indices of a branch and its retained descendants. Lists and tables are kept or dropped whole."""
        yield branch.place
        in_article = in_article or branch is self.article
        on_core_path = branch in self.spine
        in_prose = in_prose or (branch.tag in PROSE_TAGS and not on_core_path)
        for child in branch.children:
            if child in self.spine or child in self.to_headline:
                should_keep = True
            elif child.role == FURNITURE or (
                child.importance < self.least and not in_prose
            ):
                should_keep = False
            elif in_article or in_prose:
                should_keep = True
            elif on_core_path:
                should_keep = self._continues_article(child, branch)
            else:
                should_keep = child.tag in PROSE_TAGS or branch not in self.to_headline
            if should_keep:
                yield from self.kept(child, in_article, in_prose)


def select_content_nodes(branches: Sequence[Branch]) -> list[int]:
    """Return the indices of the layout's nodes that remain after pruning low-importance branches.

    The result is empty if the page has no declared article or headline and its best container is links or template text.
    """
    pruner = _Pruner(branches)
    is_template = (
        pruner.least < MIN_IMPORTANCE / 10
        and not pruner.article
        and not pruner.to_headline
    )
    return [] if is_template else sorted(pruner.kept(pruner.trunk))
