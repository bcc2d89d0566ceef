"""Stream CSV files from a landing directory into a table.

Files can be any size: each is read once, with one task per block. They must appear atomically, as they do after an
upload or a rename. Files whose names start with ``_`` or ``.`` are treated as still being written.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakewright.sources.catalog import Namespace, to_nullable_schema
from lakewright.sources.csv_files import (
    REJECTS_SCHEMA,
    CsvFormat,
    parse_in_order,
    scan_lines,
    split_valid_and_rejected,
)
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.objects import read_objects
from lakewright.sources.workspace import cached
from lakewright.streaming.sinks import StreamRun
from lakewright.streaming.table_sink import TableSink

logger = logging.getLogger(__name__)


def start_typed_csv_load(
    input_dir: str,
    csv_format: CsvFormat,
    namespace: Namespace,
    table: str,
    run: StreamRun,
    lineage_cols: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Append valid records from each new ``*.csv`` file to a table, and rejected lines to ``TABLE_quarantine``.

    Both tables are created if missing. Each data line is written to one of them exactly once, even across restarts.
    ``lineage_cols`` may include ``object_name`` and ``line_no``, which are placed before the record's columns.
    """
    lines = scan_lines(namespace.spark, input_dir, streaming=True)
    checkpoint = run.checkpoint_of(table)
    schema = StructType(
        [
            *(to_nullable_schema(REJECTS_SCHEMA)[name] for name in lineage_cols),
            *to_nullable_schema(csv_format.schema),
        ]
    )
    target_sink = TableSink(namespace, table, schema, checkpoint)
    quarantine_sink = TableSink(
        namespace, f"{table}_quarantine", REJECTS_SCHEMA, checkpoint
    )

    def load_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(parse_in_order(batch, csv_format)) as parsed_df:
            valid_df, rejected_df = split_valid_and_rejected(
                parsed_df, input_dir, csv_format
            )
            target_sink.append(valid_df.select(*lineage_cols, "record.*"), batch_no)
            quarantine_sink.append(rejected_df, batch_no)

    return [run.for_each_batch(lines, table, load_batch)]


def start_csv_load(
    input_dir: str, layout: CsvLayout, namespace: Namespace, table: str, run: StreamRun
) -> list[StreamingQuery]:
    """Ingest unquoted CSV files as raw rows: the file name plus untrimmed string fields, with empty fields as null.

    Lines with the wrong field count and entire files that are not UTF-8 are quarantined. Logs a warning at startup if
    any files appear to be still being written.
    """
    in_progress_files = read_objects(namespace.spark, input_dir, "*.csv").filter(
        F.col("object_name").rlike(r"(?:\A|/)[._]")
    )
    file_count, example_file = in_progress_files.agg(
        F.count("*"), F.min("object_name")
    ).first()
    if file_count:
        logger.warning(
            "%d files, such as %s, will not be loaded until they are renamed",
            file_count,
            example_file,
        )
    raw_format = CsvFormat(
        ", ".join(f"`{name}` string" for name in layout.columns),
        quoted=False,
        all_or_nothing=True,
    )
    return start_typed_csv_load(
        input_dir, raw_format, namespace, table, run, ["object_name"]
    )
