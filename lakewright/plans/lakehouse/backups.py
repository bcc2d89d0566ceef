"""Backup and restore of selected collections, with checksum verification."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.operators.checksums import fingerprint, fingerprint_columns
from lakewright.session import run_in_parallel, create_small_df
from lakewright.sources import files
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommitLog
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

RESTORE_REPORT_SCHEMA = (
    "collection string, manifest_rows bigint, restored_rows bigint, verified boolean"
)


class BackupError(RuntimeError):
    """Raised when a backup cannot be safely created or restored."""


def create_backup(
    namespace: Namespace, collections: Sequence[str], root: str, backup_id: str
) -> None:
    """Copy collections to ``root/backup_id``, then write a manifest of schemas, row counts and checksums.

    A backup is complete only once its manifest is written. The ID of an interrupted backup can be reused.
    """
    commit_log = CommitLog(namespace.spark, files.child_path(root, backup_id))
    if commit_log.exists():
        raise BackupError(f"backup {backup_id} is finished and will not be overwritten")
    with commit_log.publish() as commit:

        def back_up_collection(collection: str) -> dict:
            df = namespace.read(collection)
            observation = Observation()
            df.observe(observation, *fingerprint_columns(df)).write.parquet(
                f"{commit.folder}/{collection}"
            )
            return {"schema": df.schema.jsonValue(), "fingerprint": observation.get}

        commit.facts["collections"] = dict(
            zip(
                collections,
                run_in_parallel(namespace.spark, back_up_collection, collections),
            )
        )


def restore_backup(namespace: Namespace, root: str, backup_id: str) -> DataFrame:
    """Restore a backup's collections and report whether each matches the manifest.

    Nothing is modified unless the backup is complete and all of its data still matches the manifest.
    """
    spark = namespace.spark
    commit_log = CommitLog(spark, files.child_path(root, backup_id))
    if not commit_log.exists():
        raise BackupError(f"backup {backup_id} does not exist or was never finished")
    commit = commit_log.get()
    manifest = commit.facts["collections"]

    def read_and_verify(collection: str) -> DataFrame:
        path = f"{commit.folder}/{collection}"
        entry = manifest[collection]
        if files.exists(spark, path):
            df = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(path)
            if fingerprint(df) == entry["fingerprint"]:
                return df
        raise BackupError(f"{collection} in backup {backup_id} has been altered")

    backup_dfs = dict(zip(manifest, run_in_parallel(spark, read_and_verify, manifest)))

    def restore_collection(collection: str) -> tuple:
        namespace.replace(collection, backup_dfs[collection])
        restored_df = namespace.read(collection)
        expected = manifest[collection]["fingerprint"]
        actual = fingerprint(restored_df)
        verified = (
            actual == expected and restored_df.dtypes == backup_dfs[collection].dtypes
        )
        return collection, expected["rows"], actual["rows"], verified

    return create_small_df(
        spark,
        run_in_parallel(spark, restore_collection, manifest),
        RESTORE_REPORT_SCHEMA,
    )


def collection_backup_restore(spark: SparkSession, source: str) -> DataFrame:
    """Run a recovery drill on scratch copies of the documents and embeddings: back up, drop, restore and verify.

    ``payload_size`` is the total number of text characters or vector elements restored.
    """
    size_exprs = {
        "documents": F.length("text"),
        "embeddings": F.array_size("embedding"),
    }
    namespace = Namespace.scratch(spark, "collections")
    root = new_workspace(spark, "backups")
    run_in_parallel(
        spark,
        lambda name: namespace.replace(name, load_table(spark, source, name)),
        size_exprs,
    )
    create_backup(namespace, list(size_exprs), root, "drill")
    for collection in size_exprs:
        namespace.drop(collection)
    report_df = restore_backup(namespace, root, "drill")
    size_dfs = (
        namespace.read(name).agg(
            F.lit(name).alias("collection"),
            F.coalesce(F.sum(size), F.lit(0)).alias("payload_size"),
        )
        for name, size in size_exprs.items()
    )
    return report_df.join(reduce(DataFrame.unionByName, size_dfs), "collection").select(
        "collection", "manifest_rows", "restored_rows", "payload_size", "verified"
    )
