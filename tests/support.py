"""Helpers for building test data and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from lakewright.plans.plain_sql import get_reference_sql
from lakewright.sources.schemas import TABLE_SCHEMAS


def arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of table ``name``. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[name]))
    )


def create_table_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as Parquet to a source folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            arrow_table(name, records), folder / f"{name}.parquet", row_group_size=2000
        )
    return str(folder)


def add_file(folder: Path, name: str, records: Iterable[Mapping]) -> str:
    """Append a Parquet file to a streaming source table and return the source path."""
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, records),
        table_folder / f"{len(list(table_folder.iterdir()))}.parquet",
    )
    return str(folder)


def make_object_records(
    bucket: str, contents: Mapping[str, str | bytes | None], **columns
) -> list[dict]:
    """Build ``bucket_objects`` records from a mapping of object name to content."""
    encoded = {
        name: body.encode() if isinstance(body, str) else body
        for name, body in contents.items()
    }
    return [
        {
            "bucket": bucket,
            "object_name": name,
            "is_dir": False,
            "size_bytes": len(body or b""),
            "content": body,
        }
        | columns
        for name, body in encoded.items()
    ]


def create_objects_df(
    spark: SparkSession, contents: Mapping[str, str | bytes | None], **columns
) -> DataFrame:
    return create_table_df(
        spark, "bucket_objects", make_object_records("bucket", contents, **columns)
    )


def read_records(source: str, name: str, **column_values) -> list[dict]:
    """Read a sample table without Spark, applying optional equality filters on its columns."""
    filters = [(column, "=", value) for column, value in column_values.items()] or None
    return pq.read_table(f"{source}/{name}.parquet", filters=filters).to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, format(round(value, 9) + 0.0, ".7g")
    if isinstance(value, (int, Decimal)):
        return 1, str(Decimal(value).normalize() + 0)
    return (0, "") if value is None else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same rows, ignoring order. ``tolerance`` applies only to floats."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                data.collect() if isinstance(data, DataFrame) else data,
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            row, expected_row, tolerance
        ), f"got {str(row)[:600]}, expected {str(expected_row)[:600]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    """Run a query against the source tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(spark: SparkSession, job, source: str) -> int:
    """Assert that a job's columns and rows match its reference SQL, and return the row count."""
    columns, expected_rows = run_sql(get_reference_sql(job), source)
    result_df = job(spark, source)
    assert result_df.columns == columns
    assert_rows(result_df, expected_rows)
    return len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises when evaluated, simulating an interrupted job."""
    return df.where(
        F.assert_true(F.monotonically_increasing_id() < 0, "stopped midway").isNull()
    )


def fail_on_nth_call(
    func: Callable, n: int, exception_type: type[BaseException] = KeyboardInterrupt
) -> Callable:
    """Wrap ``func`` to raise ``exception_type`` on the nth call only, simulating a process crash."""
    calls = []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == n:
            raise exception_type
        return func(*args)

    return wrapper


def parquet_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet part file under a local folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(folder).removeprefix("file:")).rglob("part-*.parquet")
    }


@contextmanager
def started_together(
    request, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each ``name`` parameter of the module's selected tests and yield the futures by name.

    The checks run concurrently because a single small job leaves most cores idle.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
