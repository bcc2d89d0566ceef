"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.files import unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lakewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, job_name: str) -> str:
    """Return a unique working directory path for one job run."""
    return f"{get_shared_folder(spark)}/{unique_name(job_name)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory so that all downstream reads see the same partitions."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives Spark accurate size statistics.
    """
    path = new_workspace(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
