"""Read and write stored objects as DataFrame rows of name and binary content.

Jobs take a DataFrame with ``object_name`` and ``content`` columns, regardless of its source. It can come from one
bucket of the ``bucket_objects`` table, or from files in a directory or object store bucket.
"""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial, reduce
from importlib.util import find_spec
from itertools import batched
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.evaluation import arrow_function
from lakewright.functions.parsing import parse_json
from lakewright.functions.text import utf8_text
from lakewright.operators.python_stages import map_partition_rows
from lakewright.session import create_small_df
from lakewright.sources import files, listing
from lakewright.sources.listing import Pager
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize

OBJECTS_PREFIX = "objects:"

# Characters that file systems or Spark's readers treat specially, and leading characters Spark treats as hidden files.
_SPECIAL_CHARS_PATTERN = re.compile(r"[\x00-\x1f%:*?\\\[\]{}]|\A[._]")
_TEMP_FILE_PATTERN = re.compile(r"\.draft_[0-9a-f]{32}")
_MAX_SEGMENT_LENGTH = 255
_MAX_CONCURRENT_REQUESTS = 8
_FETCHED_BYTES_PER_BATCH = 32 * 2**20
# Target input size per task, and the estimated cost of opening a file, expressed in bytes read.
_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 64 * 2**10
_ENTRY_SCHEMA = "object_name string, size_bytes bigint, modified_micros bigint"
_RANGE_SCHEMA = "after string, until string"

Result = TypeVar("Result")


def name_matches(pattern: str) -> Column:
    """Return whether ``object_name`` matches a pattern in which ``*`` matches any characters, including slashes."""
    return F.col("object_name").like(
        re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%")
    )


def bucket_objects(
    spark: SparkSession, source: str, bucket: str, pattern: str = "*"
) -> DataFrame:
    """Load the objects matching ``pattern`` from one bucket of the source's ``bucket_objects`` table.

    A source of the form ``objects:PREFIX``, such as ``objects:s3a://`` or ``objects:/data/``, reads files directly
    instead. The bucket's path is the prefix followed by the bucket name.
    """
    if source.startswith(OBJECTS_PREFIX):
        return read_objects(
            spark, source.removeprefix(OBJECTS_PREFIX) + bucket, pattern
        )
    return load_table(spark, source, "bucket_objects").filter(
        (F.col("bucket") == bucket) & name_matches(pattern)
    )


def _entries_to_objects(entries_df: DataFrame, content: Column) -> DataFrame:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return entries_df.select(
        "object_name",
        F.lit(None).cast("string").alias("content_type"),
        F.timestamp_add("MICROSECOND", "modified_micros", epoch).alias("last_modified"),
        F.lit(None).cast("string").alias("metadata"),
        "size_bytes",
        content.alias("content"),
    )


def _make_entry(name: str, info: pyarrow.fs.FileInfo) -> tuple:
    return name, info.size, info.mtime_ns // 1000


def read_objects(
    spark: SparkSession, root: str, pattern: str = "*", pager: Pager | None = None
) -> DataFrame:
    """Recursively read matching files, including empty and hidden ones, with names relative to ``root``.

    Tasks list directories breadth-first. With a ``pager`` (the default for S3 if boto3 is installed), a task lists only
    the start of a large directory and splits the rest into name ranges for other tasks to list in parallel. Files are
    opened only if ``content`` is used, so this also works as a plain listing.
    """
    uri = files.as_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    entries_per_range = listing.ENTRIES_PER_RANGE
    if pager is None and uri.startswith("s3") and find_spec("boto3"):
        pager = listing.s3_entries

    def list_folders(ranges: Iterator[tuple]) -> Iterator[tuple]:
        folder = ObjectFolder(uri)
        for prefix, *name_range in ranges:
            path, remaining_ranges = f"{folder.root}/{prefix}", []
            if pager is None:
                entries = listing.iter_folder_entries(folder.system, path)
            else:
                entries, remaining_ranges = listing.list_range(
                    pager, path, name_range, entries_per_range
                )
            yield from (
                (prefix + name, *stats, "", None)
                for name, *stats in entries
                if not _TEMP_FILE_PATTERN.fullmatch(name)
            )
            yield from (
                (prefix, None, None, *subrange) for subrange in remaining_ranges
            )

    is_pending = F.col("size_bytes").isNull()
    read_cost = F.when(name_matches(pattern), F.col("size_bytes") + _OPEN_COST_BYTES)
    ranges_df = create_small_df(
        spark, [("", "", None)], f"object_name string, {_RANGE_SCHEMA}"
    )
    range_count, level_dfs, total_cost = 1, [], 0
    while range_count:
        repartitioned_df = ranges_df.repartition(min(range_count, parallelism))
        level_df = materialize(
            map_partition_rows(
                repartitioned_df, list_folders, f"{_ENTRY_SCHEMA}, {_RANGE_SCHEMA}"
            )
        )
        range_count, level_cost = level_df.agg(
            F.count_if(is_pending), F.sum(read_cost)
        ).first()
        ranges_df = level_df.filter(is_pending).select(ranges_df.columns)
        total_cost = total_cost + (level_cost or 0)
        level_dfs.append(level_df.filter(~is_pending & name_matches(pattern)))
    num_partitions = max(parallelism, total_cost // _BYTES_PER_TASK)
    entries_df = reduce(DataFrame.unionByName, level_dfs).repartition(
        num_partitions, "object_name"
    )
    return _entries_to_objects(
        entries_df, _make_fetch_udf(uri, ObjectFolder.read_file)("object_name")
    )


def read_objects_by_name(names_df: DataFrame, root: str) -> DataFrame:
    """Read the named objects under ``root`` without listing it. Missing objects produce rows with null values."""
    uri = files.as_uri(names_df.sparkSession, root)

    def fetch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        folder = ObjectFolder(uri)

        def fetch(name: str) -> tuple:
            path, info = folder.find(name)
            return (
                (*_make_entry(name, info), folder.read_file(path))
                if info.is_file
                else (name, None, None, None)
            )

        for batch in batched(rows, 1024):
            yield from folder.for_each(fetch, [name for (name,) in batch])

    fetched_df = map_partition_rows(
        names_df.select("object_name"),
        fetch_partition,
        f"{_ENTRY_SCHEMA}, content binary",
    )
    return _entries_to_objects(fetched_df, F.col("content"))


def object_text() -> Column:
    """Decode an object's content as UTF-8, returning null if it is missing or invalid."""
    return utf8_text(F.col("content"))


def metadata_field(name: str) -> Column:
    """Extract a field from an object's JSON metadata, returning null if it is missing or the JSON is malformed."""
    return parse_json(F.col("metadata"), f"`{name}` string")[name]


def explode_lines(df: DataFrame, text: Column, *extra_cols: Column | str) -> DataFrame:
    """Explode text into one row per ``line``, with a 1-based ``line_no``.

    Lines end in LF or CRLF. The trailing newline is optional.
    """
    split_df = df.select(
        *extra_cols,
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n").alias("_pieces"),
    )
    has_trailing_newline = F.element_at("_pieces", -1) == ""
    lines = F.slice(
        "_pieces", 1, F.array_size("_pieces") - has_trailing_newline.cast("int")
    )
    numbered_df = split_df.select(
        *split_df.columns[:-1], F.posexplode(lines).alias("line_no", "line")
    )
    return numbered_df.withColumn("line_no", F.col("line_no") + 1)


def storage_key(name: str) -> str:
    """Return the sanitized relative path at which an object is stored. Ordinary names are unchanged.

    Names come from data, so segments that could allow path traversal, be hidden or exceed the length limit are escaped
    or truncated. Distinct names map to distinct keys.
    """

    def sanitize_segment(segment: str) -> str:
        escaped = (
            _SPECIAL_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", segment)
            or "%"
        )
        if len(escaped.encode()) <= _MAX_SEGMENT_LENGTH:
            return escaped
        prefix = escaped.encode()[:160].decode(errors="ignore")
        extension = quote(posixpath.splitext(escaped)[1])[:16]
        return f"{prefix}%-{hashlib.sha256(segment.encode()).hexdigest()}{extension}"

    return "/".join(map(sanitize_segment, name.split("/")))


def verbatim_key(name: str) -> str:
    """Return the name unchanged if it is a safe relative file path, otherwise its ``storage_key``."""
    segments = name.split("/")
    has_valid_segments = all(
        segment not in ("", ".", "..") and len(segment.encode()) <= _MAX_SEGMENT_LENGTH
        for segment in segments
    )
    return name if has_valid_segments and "\0" not in name else storage_key(name)


class ObjectFolder:
    """Reads and writes individual objects under a root URI from within Spark tasks."""

    def __init__(self, uri: str):
        escaped_uri = re.sub(r"[^\x00-\x7f]+", lambda match: quote(match[0]), uri)
        self.system, self.root = pyarrow.fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", escaped_uri)
        )
        self.has_folders = self.system.type_name in ("local", "hdfs")

    def for_each(
        self, func: Callable[..., Result], *arg_lists: Sequence
    ) -> Iterator[Result]:
        """Call ``func`` per object and yield results in order. Object store calls run concurrently to hide latency."""
        if self.has_folders:
            yield from map(func, *arg_lists)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for start in range(0, len(arg_lists[0]), _MAX_CONCURRENT_REQUESTS):
                yield from pool.map(
                    func,
                    *(
                        values[start : start + _MAX_CONCURRENT_REQUESTS]
                        for values in arg_lists
                    ),
                )

    def find(self, name: str) -> tuple[str, pyarrow.fs.FileInfo]:
        """Return an object's path and file info, trying its verbatim key first and falling back to its storage key."""
        for path in dict.fromkeys([verbatim_key(name), storage_key(name)]):
            if (info := self.system.get_file_info(f"{self.root}/{path}")).is_file:
                break
        return path, info

    def read_file(self, path: str) -> bytes:
        """Read the file at a relative path returned by a listing or by ``find``."""
        with self.system.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            return stream.read()

    def read(self, name: str) -> bytes:
        """Read the object that ``write`` stored under ``name``."""
        return self.read_file(storage_key(name))

    def write(
        self, name: str, content: bytes, key: Callable[[str], str] = storage_key
    ) -> None:
        """Write an object atomically. Safe under task retries."""
        self.write_pieces(key(name), [content])

    def write_pieces(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically from a stream of chunks, so its full content need not fit in memory."""
        with self._upload_path(f"{self.root}/{path}") as upload_path:
            with self.system.open_output_stream(
                upload_path, compression=None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)

    def adopt(self, uri: str) -> None:
        """Hard-link a file from the same file system into this directory, falling back to a copy."""
        source = ObjectFolder(uri).root
        target = f"{self.root}/{posixpath.basename(source)}"
        if self.system.type_name == "local":
            with suppress(OSError):
                os.link(source, target)
        if not self.system.get_file_info(target).is_file:
            with self._upload_path(target) as upload_path:
                self.system.copy_file(source, upload_path)

    @contextmanager
    def _upload_path(self, path: str) -> Iterator[str]:
        """Yield the path to use for an atomic write.

        Object store uploads only become visible once complete. File systems need a temporary file and a rename.
        """
        if not self.has_folders:
            yield path
            return
        parent_dir = posixpath.dirname(path)
        temp_path = f"{parent_dir}/.draft_{uuid.uuid4().hex}"
        self.system.create_dir(parent_dir)
        yield temp_path
        self.system.move(temp_path, path)


def put_objects(
    df: DataFrame, root: str, name: str, content_col: str, verbatim: bool = False
) -> DataFrame:
    """Write each row's text or bytes in ``content_col`` as an object named by column ``name``, then emit the row.

    Writes are lazy and run when the result is evaluated, so a downstream manifest or table only lists objects that
    exist. Writes are idempotent, and rows with null content write nothing. With ``verbatim``, names that Spark's own
    readers would skip are not escaped.
    """
    uri = files.as_uri(df.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ObjectFolder(uri)
        write = partial(folder.write, key=verbatim_key if verbatim else storage_key)
        for batch in batches:
            non_null_batch = batch.filter(batch[content_col].is_valid())
            bodies = non_null_batch[content_col].cast(pa.large_binary()).to_pylist()
            list(folder.for_each(write, non_null_batch[name].to_pylist(), bodies))
            yield batch

    return df.mapInArrow(write_batches, df.schema)


def _make_fetch_udf(
    uri: str, read: Callable[[ObjectFolder, str], bytes]
) -> Callable[[Column | str], Column]:
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folder = ObjectFolder(uri)
        for names in batches:
            bodies, buffered_bytes = [], 0
            for body in folder.for_each(
                lambda name: read(folder, name), names.to_pylist()
            ):
                if buffered_bytes >= _FETCHED_BYTES_PER_BATCH:
                    yield pa.array(bodies, pa.binary())
                    bodies, buffered_bytes = [], 0
                bodies.append(body)
                buffered_bytes += len(body)
            yield pa.array(bodies, pa.binary())

    return F.arrow_udf(fetch, "binary")


def fetch_object(spark: SparkSession, root: str, name: Column) -> Column:
    """Fetch the bytes that ``put_objects`` stored under ``name``. Reading by manifest avoids a directory listing."""
    return _make_fetch_udf(
        files.as_uri(spark, root), ObjectFolder.read
    ).asNondeterministic()(name)


def storage_key_column(name: Column) -> Column:
    """Apply ``storage_key`` to a column of object names."""

    def to_storage_keys(names: pa.Array) -> pa.Array:
        return pa.array(map(storage_key, names.to_pylist()), names.type)

    return arrow_function(to_storage_keys, "string")(name)
