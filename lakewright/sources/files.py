"""Helpers for small control files and directory listings on any file system Spark is configured to access.

Use these for markers, manifests and templates. Read and write data through DataFrames.
"""

import uuid

from pyspark.sql import SparkSession

# The directory where a streaming file sink logs its committed files.
STREAM_METADATA_DIR = "_spark_metadata"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Generate a directory, table or namespace name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def child_path(folder: str, name: str) -> str:
    """Return the path of ``name`` directly under ``folder``, rejecting names that could resolve elsewhere."""
    if name in ("", ".", "..") or any(char in name for char in "/\\:*?[]{}"):
        raise ValueError(f"{name!r} cannot be used as a folder name")
    return f"{folder.rstrip('/')}/{name}"


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def from_uri(spark: SparkSession, uri: str) -> str:
    """Convert a percent-encoded URI to a decoded path."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName()
        for status in statuses
        if not folders_only or status.isDirectory()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), unique_name(".draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (fs, hadoop_path), (_, new_hadoop_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"could not rename {path} to {new_path}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, such as model weights, by streaming it. The target must not already exist."""
    (source_fs, source_path), (target_fs, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )
