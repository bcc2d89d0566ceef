"""Atomic, versioned outputs backed by a commit log.

A job writes to a new directory and then creates a small numbered commit marker that points to it. Readers only follow
markers, so a failed run leaves no partial output visible and a rerun replaces the output atomically. Data is never
deleted or renamed, which also suits object stores. Each output supports only one writer at a time.

    ROOT/_commits/0000000001.json
    ROOT/load_3f9c2a71b0de/part-....parquet
"""

import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.numbers import first_match
from lakewright.session import batched_listing, create_empty_df
from lakewright.sources import files
from lakewright.sources.scanned_files import is_in_folders

LOAD_NAME_PATTERN = re.compile("load_[0-9a-f]{12}")


@dataclass(frozen=True)
class Commit:
    """A completed write, with its 1-based version number, data directory and commit metadata (``facts``)."""

    number: int
    folder: str
    facts: dict[str, Any]

    @property
    def name(self) -> str:
        """The name of the data directory, relative to the output root."""
        return self.folder.rpartition("/")[2]


class CommitLog:
    """The version history of one output, such as an export, an index or a model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def count(self) -> int:
        """Return the number of commits. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._marker(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        """Return whether the log has at least one commit."""
        return files.exists(self.spark, self._marker(1))

    def get(self, version: int | None = None) -> Commit:
        """Return the commit for the given version, defaulting to the latest."""
        version = self.count() if version is None else version
        if not files.exists(self.spark, self._marker(version)):
            raise FileNotFoundError(
                f"{self.root} has no finished version"
                + (f" {version}" if version else "")
            )
        marker = json.loads(files.read_text(self.spark, self._marker(version)))
        return Commit(version, f"{self.root}/{marker['folder']}", marker["facts"])

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.get(version) for version in range(1, self.count() + 1)]

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List directories not referenced by the last ``keep`` versions. Only delete them while no job is writing."""
        latest_version = self.count()
        retained_commits = map(
            self.get, range(max(1, latest_version - keep + 1), latest_version + 1)
        )
        referenced = {
            name
            for commit in retained_commits
            for name in (commit.name, *commit.facts.get("loads", ()))
        }
        load_names = filter(
            LOAD_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.root)
        )
        return [f"{self.root}/{name}" for name in load_names if name not in referenced]

    @contextmanager
    def publish(self, **facts: Any) -> Iterator[Commit]:
        """Yield a pending commit for the caller to fill with data and metadata. Commit only if the block succeeds."""
        commit = Commit(
            self.count() + 1, f"{self.root}/{files.unique_name('load')}", facts
        )
        yield commit
        marker = json.dumps({"folder": commit.name, "facts": commit.facts}, indent=1)
        files.create_text(self.spark, self._marker(commit.number), marker)

    def record(self, **facts: Any) -> Commit:
        """Create a metadata-only commit, for example to record evaluation results."""
        with self.publish(**facts) as commit:
            return commit


def is_live_file(load_name: str, size_thresholds: Mapping[str, int]) -> Column:
    """Return a filter for a load's files not superseded by compaction. Spark prunes the rest without opening them."""
    partitions_by_size = defaultdict(list)
    for partition, size in (size_thresholds or {}).items():
        partitions_by_size[size].append(partition)
    min_size_cases = [
        (is_in_folders(partitions, load_name), size)
        for size, partitions in partitions_by_size.items()
    ]
    return F.col("_metadata.file_size") >= first_match(min_size_cases, 0)


class CommittedTable(CommitLog):
    """A versioned Parquet table with atomic appends, atomic overwrites and time travel.

    Each commit lists the ``loads`` that make up the table. Each load's directory name maps to its compacted partitions
    and, for each partition, the size threshold below which files were merged into a later load.
    """

    def create(
        self, schema: StructType, partition_by: Sequence[str] = (), **facts: Any
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            initial_metadata = {
                "operation": "create",
                "added_rows": 0,
                "total_rows": 0,
                "loads": {},
            }
            self.record(
                schema=schema.jsonValue(),
                partition_by=list(partition_by),
                **initial_metadata,
                **facts,
            )

    def append(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **facts: Any
    ) -> Commit:
        """Append rows without rewriting existing data. The schema and partitioning must match the table's."""
        if not self.exists():
            return self._write("append", rows, partition_by, {}, 0, facts)
        metadata = self.get().facts
        schema_matches = (
            rows.schema.simpleString()
            == StructType.fromJson(metadata["schema"]).simpleString()
        )
        if not schema_matches or list(partition_by) != metadata["partition_by"]:
            raise ValueError(
                f"the rows do not have the columns and partitioning of {self.root}"
            )
        return self._write(
            "append",
            rows,
            partition_by,
            metadata["loads"],
            metadata["total_rows"],
            facts,
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **facts: Any
    ) -> Commit:
        """Overwrite the table with these rows, which may be derived from its current version."""
        return self._write("replace", rows, partition_by, {}, 0, facts)

    def _write(
        self,
        operation: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        old_loads: dict,
        old_count: int,
        facts: dict,
    ) -> Commit:
        metrics = Observation()
        with self.publish(operation=operation, **facts) as commit:
            rows.observe(metrics, F.count("*").alias("rows")).write.partitionBy(
                *partition_by
            ).parquet(commit.folder)
            added_rows = metrics.get["rows"]
            commit.facts.update(
                added_rows=added_rows,
                total_rows=old_count + added_rows,
                loads=old_loads | ({commit.name: {}} if added_rows else {}),
                partition_by=list(partition_by),
                schema=rows.schema.jsonValue(),
            )
        return commit

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        facts = self.get(as_of).facts
        schema = StructType.fromJson(facts["schema"])
        if not facts["loads"]:
            return create_empty_df(self.spark, schema)
        return reduce(DataFrame.unionByName, self.scans(facts)).select(*schema.names)

    def scans(self, facts: dict[str, Any]) -> list[DataFrame]:
        """Return a commit's file scans: one for all uncompacted loads, then one per partially compacted load."""
        # Without this option, Spark rejects partition directories under different root paths.
        options = {"ignoreInvalidPartitionPaths": True}
        reader = self.spark.read.schema(StructType.fromJson(facts["schema"])).options(
            **options
        )
        uncompacted_paths = [
            f"{self.root}/{load}"
            for load, thresholds in facts["loads"].items()
            if not thresholds
        ]
        with batched_listing(self.spark):
            scans = [reader.parquet(*uncompacted_paths)] if uncompacted_paths else []
            for load, thresholds in facts["loads"].items():
                if thresholds:
                    scans.append(
                        reader.parquet(f"{self.root}/{load}").filter(
                            is_live_file(load, thresholds)
                        )
                    )
        return scans

    def history(self) -> DataFrame:
        """Return one row per commit, with commit_no, operation, added_rows and total_rows."""
        markers_df = self.spark.read.json(
            f"{self.root}/_commits/*.json",
            schema="facts struct<operation:string,added_rows:bigint,total_rows:bigint>",
            multiLine=True,
        )
        version = F.substring_index("_metadata.file_name", ".", 1).cast("int")
        return markers_df.select(version.alias("commit_no"), "facts.*")


def store(rows: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``root`` with these rows and read back the new version."""
    table = CommittedTable(rows.sparkSession, root)
    return table.read(table.replace(rows, partition_by).number)


def read_committed_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of the committed table at ``root``."""
    return CommittedTable(spark, root).read()
