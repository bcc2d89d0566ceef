"""Append micro-batches to a plain catalog table with exactly-once semantics.

Each batch is first written to its own staging directory next to the table. A marker file in the stream's checkpoint
then records that directory, and only then are the files moved into the table. A replayed batch finds the marker, skips
the write and moves any remaining files. The table contains plain Parquet files, so any engine can read it and
``optimize`` can compact it while the stream is stopped. Appends are not atomic: a batch's files appear one at a time.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.sources import files
from lakewright.sources.catalog import Namespace, to_nullable_schema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableSink:
    """A table sink tied to one stream's checkpoint. Creates the table or adds any missing columns."""

    def __init__(
        self,
        namespace: Namespace,
        table: str,
        schema: StructType | str,
        checkpoint: str,
        partition_by: Sequence[str] = (),
    ):
        self.namespace = namespace
        self.table = table
        self.partition_by = list(partition_by)
        self.spark = namespace.spark
        self.markers = f"{checkpoint}/staged/{table}"
        if not namespace.has(table):
            namespace.create(table, schema, partition_by)
        elif namespace.partition_columns(table) != self.partition_by:
            raise ValueError(
                f"{namespace.qualified(table)} is not partitioned by {self.partition_by}"
            )
        else:
            for field in to_nullable_schema(schema):
                namespace.add_column(table, field.name, field.dataType.simpleString())
        if namespace.require_plain(table) != "parquet":
            raise ValueError(f"{namespace.qualified(table)} is not a Parquet table")

    def append(self, batch: DataFrame, batch_no: int) -> None:
        """Append a batch idempotently, completing any partial earlier attempt."""
        marker_path = f"{self.markers}/{batch_no}"
        if not files.exists(self.spark, marker_path):
            path = f"{self.namespace.location}/_staged/{files.unique_name(self.table)}"
            observation = Observation()
            batch.observe(observation, F.count("*").alias("rows")).write.parquet(
                path, partitionBy=self.partition_by
            )
            files.create_text(
                self.spark, marker_path, path if observation.get["rows"] else ""
            )
        if staging_dir := files.read_text(self.spark, marker_path):
            for path, partition_spec in self._partitions(staging_dir, {}):
                target_dir = self.namespace.folder_for(self.table, partition_spec)
                for name in files.list_names(self.spark, path):
                    if name.startswith("part-"):
                        files.rename(
                            self.spark, f"{path}/{name}", f"{target_dir}/{name}"
                        )

    def _partitions(
        self, path: str, spec: dict[str, str | None]
    ) -> Iterator[tuple[str, dict[str, str | None]]]:
        if len(spec) == len(self.partition_by):
            yield path, spec
            return
        for name in files.list_names(self.spark, path, folders_only=True):
            key, value = map(unquote, name.split("="))
            yield from self._partitions(
                f"{path}/{name}",
                spec | {key: None if value == _NULL_PARTITION else value},
            )
