"""Compact the small files that repeated appends create in a committed table or a catalog table.

Compaction is planned from the file listing alone. In each partition, files below the target size are compacted if that
reduces the file count; no other files are read. Output is written to a new folder and validated against the input by
row count and checksum before the table references it. Existing files are never modified, moved or deleted.

Compacted data can be smaller than its input. If the output files are still below the target size, they are compacted
again in the same run, so a second run is always a no-op.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.operators.checksums import fingerprint
from lakewright.operators.joins import join_group_aggregates
from lakewright.operators.python_stages import flat_map_rows
from lakewright.session import batched_listing, create_empty_df, run_in_parallel
from lakewright.sources import files
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import LOAD_NAME_PATTERN, CommittedTable, is_live_file
from lakewright.sources.objects import ObjectFolder
from lakewright.sources.scanned_files import file_folder, list_scan_files
from lakewright.sources.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20

_PARTITIONS_PER_THREAD = 64


def _aggregate_partition_stats(listing: DataFrame, keys: Sequence[str]) -> DataFrame:
    return listing.groupBy(*keys).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def plan_compaction(
    listing: DataFrame, keys: Sequence[str], target_bytes: int
) -> DataFrame:
    """Return the partitions whose small ``files``, totalling ``bytes``, can be compacted into fewer ``new_files``."""
    small_file_stats = _aggregate_partition_stats(
        listing.filter(F.col("length") < target_bytes), keys
    )
    candidates = small_file_stats.withColumn(
        "new_files", F.greatest(F.lit(1), F.floor(F.col("bytes") / target_bytes))
    )
    return materialize(candidates.filter(F.col("new_files") < F.col("files")))


def _planned_partition_filter(plan: DataFrame, keys: Sequence[str]) -> Column:
    """Build a partition-pruning predicate for the plan. Its size grows by a few bytes per planned partition."""
    if not keys:
        return F.lit(True)
    hash_expr = f"xxhash64({', '.join(f'isnull(`{key}`), `{key}`' for key in keys)})"
    return F.expr(
        f"{hash_expr} IN ({', '.join(f'{value}L' for (value,) in plan.selectExpr(hash_expr).collect())})"
    )


def _deal_into_files(
    rows: DataFrame, plan: DataFrame, keys: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Distribute each table partition's rows evenly across one task per planned output file."""
    new_files, total_bytes, max_new_files = plan.agg(
        F.sum("new_files"), F.sum("bytes"), F.max("new_files")
    ).first()
    if not keys:
        # Range partitions are uneven, so target larger files: recompacting two small ones would create overlapping ranges.
        num_ranges = math.ceil(new_files / 2)
        return (
            rows.repartitionByRange(num_ranges, *sort_by)
            if sort_by
            else rows.repartition(new_files)
        )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        max_new_files,
        total_bytes // TARGET_FILE_BYTES,
    )
    task_id = F.pmod(F.hash(*keys) + F.pmod("_lot", "_files"), F.lit(num_tasks)).cast(
        "int"
    )
    return join_group_aggregates(
        rows, plan.select(*keys, F.col("new_files").alias("_files")), keys
    ).repartitionById(num_tasks, task_id)


def write_compacted(
    scans: Sequence[DataFrame],
    plan: DataFrame,
    keys: Sequence[str],
    target_bytes: int,
    folder: str,
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Compact the planned partitions' small files into a new folder, validate the output and return a scan of it."""
    should_compact = _planned_partition_filter(plan, keys) & (
        F.col("_metadata.file_size") < target_bytes
    )
    row_key = (
        F.col("_metadata.row_index")
        if file_format == "parquet"
        else F.to_json(F.struct(*scans[0].columns))
    )
    salted_scans = (
        scan.filter(should_compact).withColumn(
            "_lot", F.hash("_metadata.file_name", row_key)
        )
        for scan in scans
    )
    input_df = reduce(DataFrame.unionByName, salted_scans)
    schema = scans[0].schema
    repartitioned_df = _deal_into_files(input_df, plan, keys, sort_by).select(
        *schema.names
    )
    output_df = (
        repartitioned_df.sortWithinPartitions(*keys, *sort_by)
        if sort_by
        else repartitioned_df
    )
    output_df.write.save(folder, file_format, partitionBy=list(keys))
    with batched_listing(input_df.sparkSession):
        written_df = input_df.sparkSession.read.load(folder, file_format, schema)
    expected, actual = run_in_parallel(
        input_df.sparkSession,
        fingerprint,
        [df.select(schema.names) for df in (input_df, written_df)],
    )
    if actual != expected:
        raise RuntimeError(
            f"the merged files in {folder} do not hold the rows of the small ones"
        )
    return written_df


def _get_max_new_files(plan: DataFrame) -> int:
    return plan.agg(F.max("new_files")).first()[0] or 0


def _list_files(
    table: CommittedTable, facts: dict, scans: Sequence[DataFrame]
) -> DataFrame:
    """List a commit's live files with their partition values, ``load``, ``partition`` folder and ``length``."""
    keys = facts["partition_by"]
    empty_df = create_empty_df(table.spark, StructType.fromJson(facts["schema"]))
    listing = empty_df.select(
        *keys,
        F.lit("").alias("load"),
        F.lit("").alias("partition"),
        F.expr("0L AS length"),
    )
    filters = [
        is_live_file(load, compacted)
        for load, compacted in facts["loads"].items()
        if compacted
    ]
    path_cols = [
        F.regexp_extract(
            "_metadata.file_path", f".*/({LOAD_NAME_PATTERN.pattern})/(.*/|)", group
        )
        for group in (1, 2)
    ]
    for scan, is_live in zip_longest(
        reversed(scans), reversed(filters), fillvalue=F.lit(True)
    ):
        listing = listing.union(
            list_scan_files(scan)
            .filter(is_live)
            .select(*keys, *path_cols, "_metadata.file_size")
        )
    return listing


def get_file_statistics(table: CommittedTable) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per partition."""
    facts = table.get().facts
    return _aggregate_partition_stats(
        _list_files(table, facts, table.scans(facts)), facts["partition_by"]
    )


def compact(
    table: CommittedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Compact a committed table's files below the target size and return the pre-compaction ``get_file_statistics``.

    Larger files remain in use. Each pass is published in one atomic commit, so an interrupted pass changes nothing.
    """
    facts = table.get().facts
    keys = facts["partition_by"]
    scans = table.scans(facts)
    listing = materialize(_list_files(table, facts, scans))
    plan = plan_compaction(listing, keys, target_bytes)
    if max_new_files := _get_max_new_files(plan):
        is_planned = F.col("new_files").isNotNull()
        has_live_files = F.bool_or(
            ~is_planned | (F.col("length") >= target_bytes)
        ).alias("stays")
        compacted_partitions = F.collect_set(F.when(is_planned, F.col("partition")))
        retained_loads = (
            join_group_aggregates(listing, plan, keys, "left")
            .groupBy("load")
            .agg(compacted_partitions, has_live_files)
            .filter("stays")
        )
        loads = {}
        for load, partitions, _ in sorted(retained_loads.collect()):
            thresholds = facts["loads"][load] or {}
            loads[load] = thresholds | {
                partition: max(target_bytes, thresholds.get(partition, 0))
                for partition in partitions
            }
        with table.publish(
            **facts | {"operation": "compact", "added_rows": 0}
        ) as commit:
            write_compacted(
                scans, plan, keys, target_bytes, commit.folder, sort_by=sort_by
            )
            commit.facts["loads"] = loads | {commit.name: {}}
        if max_new_files > 1:
            compact(table, target_bytes, sort_by)
    return _aggregate_partition_stats(listing, keys)


def _list_scan_files(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """List a scan's files with their partition values, ``file``, ``folder`` and ``length``."""
    file_path = F.col("_metadata.file_path").alias("file")
    file_size = F.col("_metadata.file_size").alias("length")
    return list_scan_files(scan).select(
        *keys, file_path, file_folder().alias("folder"), file_size
    )


def get_table_statistics(namespace: Namespace, table: str) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition of a catalog table."""
    keys = namespace.partition_columns(table)
    return _aggregate_partition_stats(
        _list_scan_files(namespace.read(table), keys), keys
    )


def _carry_over_large_files(
    large: DataFrame, places: DataFrame, keys: Sequence[str]
) -> None:
    """Link or copy the large files of compacted partitions, unchanged, into the new partition folders."""

    def link_or_copy(file: str, folder: str) -> Iterator[tuple]:
        ObjectFolder(folder).adopt(file)
        yield (file,)

    files_to_link = join_group_aggregates(large.drop("folder"), places, keys).select(
        "file", "folder"
    )
    if not files_to_link.isEmpty():
        parallelism = large.sparkSession.sparkContext.defaultParallelism
        flat_map_rows(
            files_to_link.repartition(parallelism), link_or_copy, "file string"
        ).count()


def optimize(
    namespace: Namespace, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a catalog table's files below the target size and return the pre-compaction ``get_table_statistics``.

    Each compacted partition gets a new folder. Its large files are linked there with the same names and contents, or
    copied if the file system does not support links. The old and new folders hold the same rows, so the table stays
    consistent while partition locations are updated, and an interrupted run can be resumed by rerunning it. Concurrent
    writes to the table are not supported.
    """
    spark = namespace.spark
    keys = namespace.partition_columns(table)
    file_format = namespace.require_plain(table)

    def update_locations(partitions: Sequence[tuple]) -> None:
        for *values, uri in partitions:
            namespace.move_to(
                table, files.from_uri(spark, uri), dict(zip(keys, values))
            )

    with batched_listing(spark):
        scan = namespace.read(table)
        listing = materialize(_list_scan_files(scan, keys))
        plan = plan_compaction(listing, keys, target_bytes)
        if max_new_files := _get_max_new_files(plan):
            folder = f"{namespace.location}/{files.unique_name(table)}"
            written_df = write_compacted(
                [scan], plan, keys, target_bytes, folder, file_format
            )
            locations = materialize(
                _list_scan_files(written_df, keys).select(*keys, "folder").distinct()
            )
            _carry_over_large_files(
                listing.filter(F.col("length") >= target_bytes), locations, keys
            )
            location_rows = locations.select(
                *(F.col(key).cast("string") for key in keys), "folder"
            ).collect()
            run_in_parallel(
                spark,
                update_locations,
                batched(location_rows, _PARTITIONS_PER_THREAD),
                at_once=8,
            )
            if max_new_files > 1:
                optimize(namespace, table, target_bytes)
    return _aggregate_partition_stats(listing, keys)
