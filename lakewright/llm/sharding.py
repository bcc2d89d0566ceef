"""Balance shard sizes using longest-processing-time (LPT) scheduling.

Groups of rows that must stay together are assigned, largest first, to the currently least-loaded shard. The few heavy
groups are collected and scheduled on the driver first. Light groups are hash-partitioned, and each partition is
scheduled by a task that starts from its share of the heavy loads. Every partition balances its own share, so the totals
are balanced too. With one partition, this is identical to the sequential schedule.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.columns import text_or_empty
from lakewright.operators.joins import look_up
from lakewright.operators.ordering import with_row_number
from lakewright.operators.python_stages import map_partition_rows
from lakewright.session import create_small_df
from lakewright.sources.workspace import materialize

NUM_SHARDS = 16
GROUPS_PER_PART = 50_000
MAX_HEAVY_GROUPS = 2**20
# A group is heavy if its load exceeds one partition's share of one shard divided by this factor.
_GRANULARITY = 8
_ASSIGNMENT_SCHEMA = "group_key binary, shard int"


class ShardHeap:
    """A min-heap of shards ordered by load, with ties broken by the lowest shard index."""

    def __init__(self, loads: Sequence[float]):
        self.heap = sorted((load, shard) for shard, load in enumerate(loads))

    def assign(self, size: int) -> int:
        """Assign a group to the least-loaded shard and return that shard's index."""
        load, shard = self.heap[0]
        heapq.heapreplace(self.heap, (load + size, shard))
        return shard

    def loads(self) -> list[float]:
        """Return the load of each shard, in shard order."""
        return [load for _, load in sorted((shard, load) for load, shard in self.heap)]


def text_size() -> Column:
    """Return the size of a row's text in UTF-8 bytes, plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def text_group() -> Column:
    """Return a grouping key shared by rows with identical text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def _schedule_groups(groups: DataFrame, shards: int, groups_per_part: int) -> DataFrame:
    num_groups, total_load = groups.agg(F.count("*"), F.sum("load")).first()
    num_partitions = max(
        1,
        min(
            math.ceil(num_groups / groups_per_part),
            MAX_HEAVY_GROUPS // (shards * _GRANULARITY),
        ),
    )
    # Fewer than n groups can each exceed 1/n of the total load, which bounds the rows collected to the driver.
    is_heavy = F.col("load") > (total_load or 0) // (
        num_partitions * shards * _GRANULARITY
    )
    largest_first = F.desc("load"), "group_key"
    heap = ShardHeap([0] * shards)
    heavy_groups = sorted(
        groups.filter(is_heavy).collect(), key=lambda row: (-row.load, row.group_key)
    )
    heavy_assignments = create_small_df(
        groups.sparkSession,
        [(key, heap.assign(load)) for key, load in heavy_groups],
        _ASSIGNMENT_SCHEMA,
    )
    initial_loads = [load / num_partitions for load in heap.loads()]

    def schedule_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Rotate the tie-breaking order per partition, or the first shard would get every partition's leftover group.
        offset = TaskContext.get().partitionId() % shards
        local_heap = ShardHeap(initial_loads[offset:] + initial_loads[:offset])
        return (
            (key, (local_heap.assign(load) + offset) % shards) for key, load in rows
        )

    light_groups = (
        groups.filter(~is_heavy)
        .repartition(num_partitions, "group_key")
        .sortWithinPartitions(*largest_first)
    )
    return map_partition_rows(
        light_groups, schedule_partition, _ASSIGNMENT_SCHEMA
    ).unionByName(heavy_assignments)


def assign_shards(
    documents: DataFrame,
    shards: int = NUM_SHARDS,
    group: str | None = None,
    size: str | None = None,
    groups_per_part: int = GROUPS_PER_PART,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based position within that shard.

    ``group`` and ``size`` are column names. By default, rows are grouped by text, treating null as empty, and sized by
    ``text_size``. Null group keys form one group and null sizes count as 0. A group is never split, even if it exceeds
    the average shard size; its rows get consecutive slots ordered by ``doc_id``, nulls first. Duplicate rows each get
    their own slot.
    """
    documents = documents.withColumns(dict.fromkeys(["shard", "slot"], F.lit(0)))
    group_key = (
        text_group()
        if group is None
        else F.unhex(F.sha2(F.to_json(F.struct(group)), 256))
    )
    load = (
        text_size()
        if size is None
        else F.coalesce(F.col(size).cast("bigint"), F.lit(0))
    )
    keyed = documents.select(
        F.struct("*").alias("values"),
        "doc_id",
        group_key.alias("group_key"),
        load.alias("load"),
    )
    groups = materialize(keyed.groupBy("group_key").agg(F.sum("load").alias("load")))
    assigned = look_up(
        keyed.drop("load"),
        materialize(_schedule_groups(groups, shards, groups_per_part)),
        ["group_key"],
    )
    numbered = with_row_number(
        assigned, ["group_key", "doc_id"], by=["shard"], name="slot"
    )
    output_row = (
        F.col("values")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_path)
