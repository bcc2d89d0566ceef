"""A task-local Patricia trie that maps each distinct byte string to its owner, the smallest identifier seen with it."""

import heapq
import pickle
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from io import BufferedReader
from itertools import groupby
from operator import itemgetter

from lakewright.sources.objects import ObjectFolder

_BYTES_PER_ENTRY = 400
_COMPARE_CHUNK_BYTES = 256


@dataclass(slots=True)
class Terminal:
    """The entry for one key: its smallest identifier, its occurrence count, and the identifiers of its duplicates.

    ``others`` is None when duplicate identifiers are not tracked.
    """

    owner: tuple
    copies: int
    others: list[tuple] | None

    def absorb(self, other: "Terminal") -> "Terminal":
        """Merge another entry for the same key into this one and return self."""
        self.owner, duplicate_id = sorted([self.owner, other.owner])
        self.copies += other.copies
        if self.others is not None:
            self.others += [duplicate_id, *other.others]
        return self


@dataclass(slots=True)
class _Node:
    edge: bytes
    terminal: Terminal | None = None
    children: dict[int, "_Node"] = field(default_factory=dict)


def _common_prefix_length(edge: bytes, key: bytes, offset: int) -> int:
    """Return the length of the common prefix of ``edge`` and ``key[offset:]``."""
    max_length = min(len(edge), len(key) - offset)
    for start in range(0, max_length, _COMPARE_CHUNK_BYTES):
        stop = min(max_length, start + _COMPARE_CHUNK_BYTES)
        diff_bits = int.from_bytes(edge[start:stop]) ^ int.from_bytes(
            key[offset + start : offset + stop]
        )
        if diff_bits:
            return stop - (diff_bits.bit_length() + 7) // 8
    return max_length


def _walk(subtree: _Node) -> Iterator[tuple[bytes, Terminal]]:
    """Yield a subtree's keys and their entries in byte order."""
    stack = [(b"", subtree)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.edge
        if node.terminal is not None:
            yield key, node.terminal
        stack += [
            (key, node.children[byte]) for byte in sorted(node.children, reverse=True)
        ]


class OwnerTrie:
    """A path-compressed radix trie of full byte strings. Two keys end at the same node only if they are equal."""

    def __init__(self):
        self.root = _Node(b"")
        self.nbytes = 0
        self._subtree_bytes = Counter()
        self._spilled = defaultdict(list)

    def insert(self, key: bytes, terminal: Terminal, identifier_bytes: int = 0) -> None:
        """Insert or merge a key's entry. ``identifier_bytes`` is the identifier's size beyond the per-entry estimate."""
        node, offset, added_bytes = self.root, 0, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = _Node(key[offset:])
                added_bytes = len(child.edge)
            elif not key.startswith(child.edge, offset):
                prefix_length = _common_prefix_length(child.edge, key, offset)
                split_node = node.children[key[offset]] = _Node(
                    child.edge[:prefix_length],
                    children={child.edge[prefix_length]: child},
                )
                child.edge, child = child.edge[prefix_length:], split_node
            node, offset = child, offset + len(child.edge)
        if node.terminal is None or terminal.others is not None:
            added_bytes += _BYTES_PER_ENTRY + identifier_bytes
        node.terminal = (
            terminal if node.terminal is None else node.terminal.absorb(terminal)
        )
        self.nbytes += added_bytes
        if key:
            self._subtree_bytes[key[0]] += added_bytes

    def spill_largest_subtree(self, folder: ObjectFolder) -> None:
        """Spill the root's largest subtree to a new file as a sorted run."""
        for byte, size in self._subtree_bytes.most_common(1):
            path = f"{folder.root}/{uuid.uuid4().hex}"
            count = 0
            folder.system.create_dir(folder.root)
            with folder.system.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as stream:
                for key, terminal in _walk(self.root.children.pop(byte)):
                    stream.write(
                        pickle.dumps(
                            (key, terminal.owner, terminal.copies, terminal.others)
                        )
                    )
                    count += 1
            self._spilled[byte].append(_read_spill_file(folder, path, count))
            self.nbytes -= size
            del self._subtree_bytes[byte]

    def terminals(self) -> Iterator[tuple[bytes, Terminal]]:
        """Yield each distinct key and its entry in byte order, using a streaming merge for spilled runs."""
        if self.root.terminal is not None:
            yield b"", self.root.terminal
        for byte in sorted({*self.root.children, *self._spilled}):
            runs = [
                _walk(self.root.children.pop(byte, _Node(b""))),
                *self._spilled.pop(byte, []),
            ]
            for key, entries in groupby(
                heapq.merge(*runs, key=itemgetter(0)), itemgetter(0)
            ):
                yield key, reduce(Terminal.absorb, map(itemgetter(1), entries))


def _read_spill_file(
    folder: ObjectFolder, path: str, count: int
) -> Iterator[tuple[bytes, Terminal]]:
    """Yield the entries of a spill file written by this task, then delete the file."""
    with BufferedReader(folder.system.open_input_file(path), 2**16) as stream:
        for _ in range(count):
            key, *terminal_fields = pickle.load(stream)
            yield key, Terminal(*terminal_fields)
    folder.system.delete_file(path)
