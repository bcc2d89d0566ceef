"""Checksums for verifying that two copies of a table have the same rows, regardless of row order or file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType


def _hash_inputs(column: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash for a column. Spark's hash skips nulls, so null positions are hashed too."""
    if isinstance(data_type, AtomicType):
        return [column.isNull(), column]
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, AtomicType
    ):
        return [
            column.isNull(),
            F.transform(column, lambda element: element.isNull()),
            column,
        ]
    return [column.isNull(), F.to_json(column, {"ignoreNullFields": "false"})]


def fingerprint_columns(rows: DataFrame) -> list[Column]:
    """Return aggregate expressions for ``rows`` (the row count) and ``checksum`` (the exact sum of 64-bit row hashes)."""
    hash_exprs = (
        expr
        for field in rows.schema
        for expr in _hash_inputs(F.col(field.name), field.dataType)
    )
    checksum = F.coalesce(
        F.sum(F.xxhash64(*hash_exprs).cast("decimal(28,0)")), F.lit(0)
    ).cast("string")
    return [F.count("*").alias("rows"), checksum.alias("checksum")]


def fingerprint(rows: DataFrame) -> dict:
    """Compute a table's row count and checksum in a single scan, without shuffling its rows."""
    return rows.agg(*fingerprint_columns(rows)).first().asDict()
