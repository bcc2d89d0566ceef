"""Size estimation and repartitioning, to match task and file counts to the data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.skew import find_hot_keys
from lakewright.sources.workspace import materialize

SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20
TASK_ROWS = 400_000


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based only on file sizes. Does not trigger a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``, so that joining it takes no shuffle."""
    return (
        estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_size_statistics(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate that looks too large to broadcast, so Spark plans joins with its actual size.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other side of the join before
    runtime statistics are available.
    """
    return (
        aggregated_df if fits_broadcast(aggregated_df) else materialize(aggregated_df)
    )


def _get_default_parallelism(frame: DataFrame) -> int:
    return frame.sparkSession.sparkContext.defaultParallelism


def _is_small(frame: DataFrame) -> bool:
    return (
        not frame.isStreaming
        and estimate_size_bytes(frame)
        <= _get_default_parallelism(frame) * SMALL_INPUT_BYTES_PER_CORE
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with few row groups would otherwise run in only a few tasks. A large input already has enough splits and is
    not shuffled.
    """
    return (
        frame.repartition(_get_default_parallelism(frame))
        if _is_small(frame)
        else frame
    )


def estimate_task_count(frame: DataFrame) -> int:
    """Return the task count that gives about ``TASK_ROWS`` rows per task, at least one per core. Triggers a count.

    Adaptive query execution sizes tasks by compressed bytes, which can leave one task with millions of narrow rows to
    sort or group.
    """
    return max(_get_default_parallelism(frame), math.ceil(frame.count() / TASK_ROWS))


def repartition_for_write(
    frame: DataFrame, partition_by: Sequence[str], may_be_skewed: bool = True
) -> DataFrame:
    """Repartition by the output partition columns, so that tasks do not each write a small file to every directory.

    Hot partitions are salted, and the rebalance hint splits any other oversized partition. Small inputs are instead
    hash partitioned across all cores: opening files dominates their cost, and rebalancing would do it all in one task.
    """
    if not partition_by:
        return frame
    hot_keys = find_hot_keys(frame, partition_by) if may_be_skewed else None
    salted_df = frame.withColumn(
        "_salt", F.lit(0) if hot_keys is None else hot_keys.salt(frame)
    )
    if _is_small(frame):
        return salted_df.repartition(
            _get_default_parallelism(frame), *partition_by, "_salt"
        ).drop("_salt")
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")
