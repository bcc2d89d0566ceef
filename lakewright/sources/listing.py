"""Listing one folder inside a task, without holding the whole listing.

An *entry* is a name, a size and a modification time in microseconds. A subfolder's name ends in a slash, and it has
neither of the others.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, takewhile

import pyarrow.fs

Entry = tuple[str, int | None, int | None]
# Gives the entries of the folder at a path whose names come after a given one, in order of name, a page at a time.
Pager = Callable[[str, str], Iterator[Entry]]
# The names after the first, up to and including the second if there is one.
NameRange = tuple[str, str | None]

ENTRIES_PER_RANGE = 100_000


def iter_folder_entries(system: pyarrow.fs.FileSystem, path: str) -> Iterator[Entry]:
    """A folder's entries in any order. Those of a local or mounted one are streamed; other systems give all at once."""
    if system.type_name != "local":
        for info in system.get_file_info(pyarrow.fs.FileSelector(path)):
            if info.is_file:
                yield info.base_name, info.size, info.mtime_ns // 1000
            elif info.type == pyarrow.fs.FileType.Directory:
                yield f"{info.base_name}/", None, None
        return
    with os.scandir(path) as found:
        for each in found:
            if each.is_dir():
                yield f"{each.name}/", None, None
            elif each.is_file():
                try:
                    yield each.name, each.stat().st_size, each.stat().st_mtime_ns // 1000
                except FileNotFoundError:
                    continue


def s3_entries(path: str, after: str, client: object = None) -> Iterator[Entry]:
    """A ``Pager`` for S3-compatible stores, where a path is a bucket and a prefix. The default client needs boto3."""
    if client is None:
        import boto3

        client = boto3.client("s3")
    bucket, _, prefix = path.partition("/")
    request = {
        "Bucket": bucket,
        "Prefix": prefix,
        "Delimiter": "/",
        "StartAfter": prefix + after,
    }
    for page in client.get_paginator("list_objects_v2").paginate(**request):
        entries = [
            (each["Prefix"], None, None) for each in page.get("CommonPrefixes", ())
        ]
        for each in page.get("Contents", ()):
            entries.append(
                (
                    each["Key"],
                    each["Size"],
                    round(each["LastModified"].timestamp() * 10**6),
                )
            )
        yield from (
            (key.removeprefix(prefix), *rest)
            for key, *rest in sorted(entries)
            if key > prefix + after
        )


def _split_name_range(names: Sequence[str], until: str | None) -> list[NameRange]:
    """Ranges that cover what follows these names, cut where a count in their own characters would carry over."""
    last = names[-1]
    characters = set("".join(names)) - {"/"}
    unchanged = len(os.path.commonprefix([names[0], last]).removesuffix("/"))
    cuts = {
        last[:length] + character
        for length in range(unchanged + 1)
        for character in characters
    }
    inside = sorted(
        cut for cut in cuts if last < cut and (until is None or cut < until)
    )
    return list(zip([last, *inside], [*inside, until]))


def list_range(
    pager: Pager, path: str, names: NameRange, most: int
) -> tuple[list[Entry], list[NameRange]]:
    """The first ``most`` entries of a range of names, and the ranges into which the rest is cut for other tasks."""
    after, until = names
    entries = list(
        islice(
            takewhile(
                lambda entry: until is None or entry[0] <= until, pager(path, after)
            ),
            most,
        )
    )
    return entries, (
        _split_name_range([name for name, *_ in entries], until)
        if len(entries) == most
        else []
    )
