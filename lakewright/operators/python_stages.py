"""Helpers for running Python code in a Spark plan, with Arrow batches as input and output.

Use them where no built-in expression applies: archives, custom file formats and user-supplied models.
"""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakewright.functions.evaluation import arrow_function
from lakewright.operators.model_cache import get_or_load_model

_BATCH_BYTES = 8 * 2**20
_BYTES_PER_VALUE = 16


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def _iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield rows in size-bounded record batches, so one input row can expand to more output than fits in memory."""
    buffer, num_bytes = [], 0
    for row in rows:
        buffer.append(row)
        num_bytes += sum(
            _BYTES_PER_VALUE + (len(value) if isinstance(value, (str, bytes)) else 0)
            for value in row
        )
        if num_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. It receives an iterator of tuples and yields rows matching ``schema``."""
    spark_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return _iter_record_batches(func(rows), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the rows it yields into a DataFrame with ``schema``."""
    return map_partition_rows(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def make_model_udf(
    load_model: Callable[[], Callable[[pa.Array], pa.Array | Sequence]],
    return_type: str,
    batch_size: int = 1024,
    name: str | None = None,
    revision: str = "1",
) -> Callable[[Column], Column]:
    """Create a UDF that loads a model once per worker and runs inference on at most ``batch_size`` values at a time.

    UDFs with the same ``name`` share the cached model until its ``revision`` changes. An unnamed UDF gets its own cache
    entry.
    """
    name, spark_type = name or uuid.uuid4().hex, DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = get_or_load_model(name, revision, load_model)
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                results = model(batch.slice(start, batch_size))
                yield (
                    results.cast(arrow_type)
                    if isinstance(results, pa.Array)
                    else pa.array(results, arrow_type)
                )

    return arrow_function(predict, spark_type)
