"""Object storage inventories, lifecycle rules and retention. These jobs only read listings and never delete objects."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakewright.functions.numbers import first_match
from lakewright.session import create_empty_df, run_in_parallel
from lakewright.sources import files
from lakewright.sources.formats import FORMATS, export, read_export
from lakewright.sources.objects import OBJECTS_PREFIX, ObjectFolder, read_objects
from lakewright.sources.schemas import TABLE_SCHEMAS
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import materialize, new_workspace

AS_OF = datetime(2025, 1, 1)
RETENTION_DAYS = 15
INVENTORY_SUFFIX = "-inventory.json"
_JSON_OPTIONS = {name: str(value) for name, value in FORMATS["jsonl"].options.items()}

LISTING_FIELDS = (
    "content_type",
    "etag",
    "is_dir",
    "last_modified",
    "metadata",
    "owner_id",
    "owner_name",
    "size_bytes",
    "storage_class",
    "tags",
    "version_id",
)


@dataclass(frozen=True)
class LifecycleRule:
    """A rule that transitions objects at least ``days`` old to ``storage_class``, or expires them if no class is set.

    Applies to object names starting with ``prefix`` in ``bucket``, or in all buckets if ``bucket`` is None.
    """

    days: int
    bucket: str | None = None
    prefix: str = ""
    storage_class: str | None = None

    def is_due(self) -> Column:
        """Return a predicate for objects that match this rule and have reached its age threshold."""
        condition = (
            (F.col("age_days") >= self.days)
            & F.col("object_name").startswith(self.prefix)
            & ~F.col("is_dir")
        )
        return (
            condition
            if self.bucket is None
            else condition & (F.col("bucket") == self.bucket)
        )


LIFECYCLE_RULES = (
    LifecycleRule(1, "frames"),
    LifecycleRule(30, "digits", "scratch/"),
    LifecycleRule(180, "corpus", "web/"),
    LifecycleRule(90, storage_class="COLD"),
)


def _utc_timestamp_literal(timestamp: datetime) -> Column:
    """Convert a UTC datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _resolve_bucket_paths(
    spark: SparkSession, source: str, buckets: Sequence[str]
) -> dict[str, str]:
    """Map each bucket of an ``objects:`` source to its path. Defaults to every directory under the source prefix."""
    prefix = source.removeprefix(OBJECTS_PREFIX)
    return {
        bucket: prefix + bucket
        for bucket in buckets or files.list_names(spark, prefix, folders_only=True)
    }


def list_bucket_objects(
    spark: SparkSession, source: str, buckets: Sequence[str]
) -> DataFrame:
    """List object metadata for ``buckets``, or for all buckets if none are given.

    Content is excluded. For ``objects:`` sources, fields that the underlying files do not provide are null.
    """
    if not source.startswith(OBJECTS_PREFIX):
        listing = load_table(spark, source, "bucket_objects").drop("content")
        return listing.filter(F.col("bucket").isin(*buckets)) if buckets else listing
    bucket_paths = _resolve_bucket_paths(spark, source, buckets)

    def list_bucket(bucket: str) -> DataFrame:
        return read_objects(spark, bucket_paths[bucket]).withColumns(
            {"bucket": F.lit(bucket), "is_dir": F.lit(False)}
        )

    empty_df = create_empty_df(spark, DataType.fromDDL(TABLE_SCHEMAS["bucket_objects"]))
    listings = run_in_parallel(spark, list_bucket, bucket_paths)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), listings, empty_df
    ).drop("content")


def _exclude_inventory_files(listing: DataFrame) -> DataFrame:
    """Filter out each bucket's own ``BUCKET-inventory.json``."""
    return listing.filter(
        F.col("object_name") != F.concat("bucket", F.lit(INVENTORY_SUFFIX))
    )


def _publish_inventory(entries_df: DataFrame, bucket_path: str, file_name: str) -> None:
    """Atomically replace the inventory file with a JSON array containing one entry per line.

    Rows are serialized in parallel. Because the output is a single file, one task then streams them to it in batches.
    """
    uri = files.as_uri(entries_df.sparkSession, bucket_path)

    def encode_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        yield b"["
        for index, batch in enumerate(batches):
            yield (
                ("," if index else "") + "\n" + ",\n".join(batch[0].to_pylist())
            ).encode()
        yield b"\n]\n"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ObjectFolder(uri).write_pieces(
            file_name,
            encode_json_array(filter(len, (batch.drop_null() for batch in batches))),
        )
        return iter(())

    lines_df = entries_df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("line"))
    # Spark does not call Python for an empty partition, so add a null sentinel row to give empty buckets an inventory.
    padded_df = lines_df.union(
        entries_df.sparkSession.range(1).select(F.lit(None).cast("string"))
    )
    padded_df.repartition(1).mapInArrow(write_partition, lines_df.schema).collect()


def write_inventories(
    listing: DataFrame, output: str, names_only: bool = False
) -> None:
    """Overwrite the inventories at ``output`` with JSON Lines partitioned by bucket.

    Each bucket's own inventory file is excluded, so publishing an inventory there does not affect the next one.
    """
    entries_df = _exclude_inventory_files(listing).select(
        "bucket", "object_name", *(() if names_only else LISTING_FIELDS)
    )
    export(entries_df, output, "jsonl", ["bucket"])


def object_inventory(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    names_only: bool = False,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Write a JSON inventory of every bucket, then read back and return the result."""
    output = output or new_workspace(spark, "inventories")
    write_inventories(list_bucket_objects(spark, source, buckets), output, names_only)
    return read_export(spark, output)


def age_in_days(as_of: datetime) -> Column:
    """Return the number of 24-hour periods from ``last_modified`` to ``as_of`` (UTC), rounded down."""
    micros = F.timestamp_diff(
        "MICROSECOND", "last_modified", _utc_timestamp_literal(as_of)
    )
    micros_per_day = F.lit(86_400_000_000)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )


def _with_lifecycle_action(
    listing: DataFrame, rules: Sequence[LifecycleRule], as_of: datetime
) -> DataFrame:
    """Add the ``age_days``, ``action`` and ``target_class`` columns.

    Expiration takes precedence over transition. If several transitions are due, the one with the highest age threshold
    applies. The rules compile to one expression, so the plan is a single scan of the listing.
    """
    rules_by_days_desc = sorted(rules, key=lambda rule: rule.days, reverse=True)
    due_class = first_match(
        [
            (rule.is_due(), rule.storage_class)
            for rule in rules_by_days_desc
            if rule.storage_class
        ]
    )
    expire_cases = [
        (rule.is_due(), "expire") for rule in rules if rule.storage_class is None
    ]
    needs_transition = due_class.isNotNull() & ~due_class.eqNullSafe(
        F.col("storage_class")
    )
    target_class = F.when(F.col("action") == "transition", due_class).cast("string")
    action = first_match([*expire_cases, (needs_transition, "transition")], "keep")
    actions_df = listing.withColumn("age_days", age_in_days(as_of)).withColumn(
        "action", action
    )
    return actions_df.withColumn("target_class", target_class)


def lifecycle_plan(
    spark: SparkSession,
    source: str,
    *,
    rules: Sequence[LifecycleRule] = LIFECYCLE_RULES,
    as_of: datetime = AS_OF,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Determine the lifecycle action for each object: keep, transition or expire."""
    plan_df = _with_lifecycle_action(
        list_bucket_objects(spark, source, buckets), rules, as_of
    )
    return plan_df.select(
        "bucket", "object_name", "age_days", "action", "target_class", "size_bytes"
    )


def _with_retention_status(
    listing: DataFrame, retention_days: Column, as_of: datetime
) -> DataFrame:
    locked_until = F.coalesce(
        "retain_until", F.timestamp_add("DAY", retention_days, "last_modified")
    )
    status = first_match(
        [
            (F.col("legal_hold"), "legal_hold"),
            (locked_until >= _utc_timestamp_literal(as_of), "retained"),
        ],
        "deletable",
    )
    return listing.withColumns(
        {
            "locked_until": locked_until,
            "status": status,
            "deletable": status == "deletable",
        }
    )


def retention_status(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = AS_OF,
    default_days: int = RETENTION_DAYS,
    days_by_bucket: Mapping[str, int] = MappingProxyType({}),
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Report whether a legal hold or retention date blocks the deletion of each object.

    An object's own retention date overrides the bucket default, even if it is earlier.
    """
    retention_days = first_match(
        [(F.col("bucket") == bucket, days) for bucket, days in days_by_bucket.items()],
        default_days,
    )
    status_df = _with_retention_status(
        list_bucket_objects(spark, source, buckets), retention_days, as_of
    )
    return status_df.select(
        "bucket", "object_name", "locked_until", "status", "deletable"
    )


def audit_buckets(
    spark: SparkSession,
    location: str,
    rules: Sequence[LifecycleRule] = LIFECYCLE_RULES,
    retention_days: int = RETENTION_DAYS,
    as_of: datetime = AS_OF,
    buckets: Sequence[str] = (),
) -> DataFrame:
    """Publish an inventory to each bucket at ``location`` and evaluate lifecycle and retention rules for its objects.

    Buckets are listed once, and that listing is used for both steps. The inventory is a single file,
    ``BUCKET-inventory.json``, which replaces the previous one. The audit leaves no other files in a bucket.
    """
    source = OBJECTS_PREFIX + (location if location.endswith("/") else f"{location}/")
    bucket_paths = _resolve_bucket_paths(spark, source, buckets)
    listing = materialize(
        _exclude_inventory_files(list_bucket_objects(spark, source, list(bucket_paths)))
    )

    def publish_bucket_inventory(bucket: str) -> None:
        entries_df = listing.filter(F.col("bucket") == bucket).select(
            "bucket", "object_name", *LISTING_FIELDS
        )
        _publish_inventory(entries_df, bucket_paths[bucket], bucket + INVENTORY_SUFFIX)

    run_in_parallel(spark, publish_bucket_inventory, bucket_paths)
    audit_df = _with_retention_status(
        _with_lifecycle_action(listing, rules, as_of), F.lit(retention_days), as_of
    )
    return audit_df.select(
        "bucket",
        "object_name",
        "size_bytes",
        "last_modified",
        "age_days",
        "action",
        "deletable",
    )
