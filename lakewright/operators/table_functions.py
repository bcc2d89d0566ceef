"""Python user-defined table functions (UDTFs) that take a table argument in SQL and return a typed table.

    SELECT * FROM some_function(TABLE(SELECT ...), 'an argument')
    SELECT * FROM some_function(TABLE(sales) PARTITION BY outlet_sk, 'an argument')

Rows are streamed to Python as Arrow batches, so neither the input nor any single partition has to fit in memory.
There is no shuffle unless ``PARTITION BY`` is used.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.table_arg import TableArg
from pyspark.sql.types import DataType
from pyspark.sql.udtf import UserDefinedTableFunction

from lakewright.operators.skew import find_hot_keys

BATCH_ROWS = 4096

# Maps a record batch to output columns by name: a mapping of Arrow arrays, NumPy arrays or lists, or a pandas DataFrame.
BatchTransform = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def _typed(
    outputs: Mapping[str, Sequence], batch: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns)) | dict(outputs.items())
    if missing_cols := [name for name in schema.names if name not in columns]:
        raise ValueError(
            f"neither the function nor its input has the declared columns {', '.join(missing_cols)}"
        )
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def make_udtf(
    make_transform: Callable[..., BatchTransform],
    return_type: str,
    batch_rows: int = BATCH_ROWS,
) -> UserDefinedTableFunction:
    """Create a UDTF that takes a table and constant arguments. Call it directly or pass it to ``spark.udtf.register``.

    ``make_transform`` is called with the constants once per task or group, and returns the transform to apply to
    batches of at most ``batch_rows`` rows. The output is cast to the ``return_type`` schema, and a lossy cast raises an
    error. Declared columns that the transform does not return are passed through from the input.
    """
    schema = to_arrow_schema(DataType.fromDDL(return_type))

    class TableFunction:
        step: BatchTransform | None = None

        def eval(
            self, rows: pa.RecordBatch, *constants: pa.Array
        ) -> Iterator[pa.RecordBatch]:
            for offset in range(0, len(rows), batch_rows):
                if self.step is None:
                    self.step = make_transform(*(arg[0].as_py() for arg in constants))
                batch = rows.slice(offset, batch_rows)
                yield _typed(self.step(batch), batch, schema)

    return F.arrow_udtf(TableFunction, returnType=return_type)


def partition_table_arg(
    df: DataFrame, keys: Sequence[str], task_rows: int | None = None
) -> TableArg:
    """Build a table argument partitioned so each transform sees one key. Hot keys are salted across several tasks."""
    hot_keys = find_hot_keys(df, keys, task_rows)
    if hot_keys is None:
        return df.asTable().partitionBy(*keys)
    return (
        df.withColumn("_salt", hot_keys.salt(df)).asTable().partitionBy(*keys, "_salt")
    )
