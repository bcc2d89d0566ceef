"""Column helpers for transforming documents while preserving the caller's other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, overwriting any with the same names."""
    temp_name = unique_column_name(df, "record")
    with_struct_df = df.withColumn(temp_name, struct_col)
    fields = with_struct_df.schema[temp_name].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
