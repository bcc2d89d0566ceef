"""Streaming sinks with exactly-once semantics across stops, restarts and replays."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakewright.operators.joins import join_group_aggregates
from lakewright.sources import files
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommittedTable
from lakewright.sources.workspace import materialize
from lakewright.streaming.table_sink import TableSink


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming job.

    ``every=None`` processes the available input and stops (``availableNow``), as used by scheduled incremental runs.
    A job with multiple outputs starts one query per output, each with its own checkpoint subdirectory.
    """

    checkpoint: str
    every: str | None = "1 minute"

    @classmethod
    def catch_up(cls, job_dir: str) -> "StreamRun":
        """Create an ``availableNow`` run with its checkpoint under ``job_dir``."""
        return cls(f"{job_dir}/checkpoint", None)

    def checkpoint_of(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.checkpoint}/{name}"

    def _writer(self, rows: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        return rows.writeStream.option(
            "checkpointLocation", self.checkpoint_of(name)
        ).trigger(**trigger)

    def to_folder(
        self, rows: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append the stream to a directory as Snappy-compressed Parquet using Spark's file sink."""
        return self._writer(rows, name).start(
            path, "parquet", partitionBy=list(partition_by), compression="snappy"
        )

    def to_table(
        self,
        rows: DataFrame,
        namespace: Namespace,
        table: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append the stream to a plain catalog table. ``optimize`` can compact its small files between runs."""
        sink = TableSink(
            namespace, table, rows.schema, self.checkpoint_of(table), partition_by
        )
        return self.for_each_batch(rows, table, sink.append)

    def append(
        self,
        rows: DataFrame,
        place: Namespace | str,
        name: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append the stream to table ``name`` if ``place`` is a namespace, otherwise to directory ``place/name``."""
        if isinstance(place, Namespace):
            return self.to_table(rows, place, name, partition_by)
        return self.to_folder(rows, name, f"{place}/{name}", partition_by)

    def for_each_batch(
        self, rows: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a failure."""
        return self._writer(rows, name).foreachBatch(handler).start()

    def upsert(
        self, agg_df: DataFrame, keys: Sequence[str], name: str, table: CommittedTable
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table, which is created before the query starts.

        Spark's state store holds the groups and each batch contains the current rows for the updated keys, so replaying
        a batch is idempotent. Each batch with updates writes a new table version.
        """

        def upsert_batch(updates: DataFrame, _: int) -> None:
            # A recreated checkpoint has no state, even at the same path, but can be detected by its new query ID.
            query_id = json.loads(
                files.read_text(table.spark, f"{self.checkpoint_of(name)}/metadata")
            )["id"]
            metadata = table.get().facts
            if metadata.get("stream") not in (None, query_id):
                raise RuntimeError(
                    f"{table.root} is fed from another checkpoint, with the id {metadata['stream']}"
                )
            if not metadata["total_rows"]:
                table.replace(updates, stream=query_id)
            elif not (updates := materialize(updates)).isEmpty():
                table.replace(
                    updates.unionByName(
                        join_group_aggregates(table.read(), updates, keys, "left_anti")
                    ),
                    stream=query_id,
                )

        table.create(agg_df.schema.toNullable())
        return (
            self._writer(agg_df, name)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
