"""Extract tar archives into one row per member, and pack rows into tar archives."""

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from lakewright.operators.python_stages import flat_map_rows, map_partition_rows

MEMBER_SCHEMA = (
    "object_name string, position int, member_name string, content binary, error string"
)
_GZIP_MAGIC = b"\x1f\x8b"


def _iter_file_members(archive: bytes) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each regular file, one at a time. Raises if the archive is truncated or corrupt."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    with tarfile.open(
        fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
    ) as tar:
        for member in tar:
            if member.isfile():
                yield member.name, tar.extractfile(member).read()
        # Drain the stream: tarfile accepts a missing end marker, and gzip only verifies its checksum at EOF.
        while padding := stream.read(2**20):
            if any(padding):
                raise tarfile.ReadError("a member's header is damaged")
        if stream.tell() < tar.offset + tarfile.BLOCKSIZE:
            raise tarfile.ReadError("the archive has no end marker")


def _get_archive_error(archive: bytes | None) -> str | None:
    if archive is None:
        return "no content"
    try:
        for _ in _iter_file_members(archive):
            pass
    except (tarfile.TarError, EOFError, OSError, zlib.error) as error:
        return f"{type(error).__name__}: {error}"
    return None


def extract_tar_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per regular file in each plain or gzipped tar archive, with its zero-based ``position``.

    Each archive is fully validated before any member is emitted. An invalid one yields a single row with ``error`` set.
    """

    def extract_archive(object_name: str, archive: bytes | None) -> Iterator[tuple]:
        if error := _get_archive_error(archive):
            yield object_name, None, None, None, error
            return
        for position, (member_name, content) in enumerate(_iter_file_members(archive)):
            yield object_name, position, member_name, content, None

    return flat_map_rows(
        archives_df.select("object_name", "content"), extract_archive, MEMBER_SCHEMA
    )


def pack_tars(members_df: DataFrame) -> DataFrame:
    """Build tar archives from rows of object_name, position, member_name and content. Each must fit in memory.

    Members have no timestamp or owner metadata, so the output is byte-for-byte reproducible.
    """

    def pack_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for object_name, group in groupby(rows, itemgetter(0)):
            archive = io.BytesIO()
            with tarfile.open(fileobj=archive, mode="w", encoding="utf-8") as tar:
                for _, member_name, content in group:
                    header = tarfile.TarInfo(member_name)
                    header.size = len(content)
                    tar.addfile(header, io.BytesIO(content))
            yield object_name, archive.getvalue()

    # Set the partition count explicitly: size-based coalescing would leave too few tasks for many small members.
    spark = members_df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sorted_df = members_df.repartition(
        num_partitions, "object_name"
    ).sortWithinPartitions("object_name", "position")
    projected_df = sorted_df.select("object_name", "member_name", "content")
    return map_partition_rows(
        projected_df, pack_partition, "object_name string, content binary"
    )
