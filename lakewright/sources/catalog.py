"""Manage namespaces, tables and views in the session catalog.

All tables are external, so dropping or replacing one only updates the catalog and never deletes data files.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from lakewright.operators.layout import repartition_for_write
from lakewright.sources import files
from lakewright.sources.commits import CommittedTable
from lakewright.sources.tables import CATALOG_PREFIX
from lakewright.sources.workspace import get_shared_folder

# Marks a fully written staging table that is ready to replace its target.
_READY_SUFFIX = "__ready"


def identifier(name: str) -> str:
    """Validate that the name is safe to use in SQL statements and paths, and return it."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: Mapping[str, str | None]) -> str:
    values = (
        f"`{key}` = {'NULL' if text is None else _sql_string_literal(text)}"
        for key, text in partition.items()
    )
    return f"PARTITION ({', '.join(values)})" if partition else ""


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a schema in which every column is nullable."""
    return (
        DataType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def conform_to_schema(
    rows: DataFrame, schema: StructType | str, trim: bool = False
) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. With ``trim``, also trim string columns."""

    def conform_column(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        return (
            F.trim(value) if trim and isinstance(field.dataType, StringType) else value
        ).alias(field.name)

    return rows.select(*map(conform_column, to_nullable_schema(schema)))


class Namespace:
    """A catalog namespace, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = identifier(name)
        location_clause = (
            f"LOCATION {_sql_string_literal(files.qualified(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {location_clause}")
        self.location = files.from_uri(
            spark, spark.catalog.getDatabase(name).locationUri
        )
        for table in self.tables():
            if table.endswith(_READY_SUFFIX):
                self._take_over(table.removesuffix(_READY_SUFFIX))

    @classmethod
    def scratch(cls, spark: SparkSession, job_name: str) -> "Namespace":
        """Create an empty, uniquely named namespace in the shared working directory."""
        name = files.unique_name(job_name)
        return cls(spark, name, f"{get_shared_folder(spark)}/{name}")

    @property
    def source(self) -> str:
        """The ``source`` argument that points a report at this namespace."""
        return CATALOG_PREFIX + self.name

    def qualified(self, table: str) -> str:
        """Return the namespace-qualified table name for use in SQL."""
        return f"{self.name}.{identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def tables(self) -> list[str]:
        """Return the sorted names of the tables and views in the namespace."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def details(self, table: str) -> dict[str, str]:
        """Return the table's ``location`` and ``provider`` (file format)."""
        metadata = json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )
        return {
            "location": metadata["location"],
            "provider": metadata["provider"].lower(),
        }

    def require_plain(self, table: str) -> str:
        """Return the table's file format. Raises if its files are tracked by a streaming file sink's metadata log."""
        details = self.details(table)
        if files.exists(
            self.spark, f"{details['location']}/{files.STREAM_METADATA_DIR}"
        ):
            raise ValueError(
                f"{self.qualified(table)} is the file sink of a stream, which alone may change it"
            )
        return details["provider"]

    def folder_for(self, table: str, partition: Mapping[str, str | None]) -> str:
        """Return the location of a partition, adding it if missing, or the table location if ``partition`` is empty."""
        name = self.qualified(table)
        clause = _partition_clause(partition)
        if partition:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clause}")
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} {clause} AS JSON").first()[
                0
            ]
        )["location"]

    def partition_columns(self, table: str) -> list[str]:
        """Return the names of the table's partition columns."""
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.qualified(table))
            if column.isPartition
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table or view, refreshing it first to pick up files added by streams and other sessions."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def create(
        self,
        table: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        folder: str | None = None,
    ) -> None:
        """Create a table if it does not exist. Any files already at its location become part of the table."""
        if self.has(table):
            return
        folder = folder or f"{self.location}/{table}"
        folder_existed = files.exists(self.spark, folder)
        files.make_folder(self.spark, folder)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({to_nullable_schema(schema).toDDL()}) "
            f"USING {identifier(file_format)} {partition_clause} LOCATION {_sql_string_literal(folder)}"
        )
        if partition_by and folder_existed:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert rows, matching columns by name and casting them to the table's types."""
        name = self.qualified(table)
        conform_to_schema(rows, self.spark.table(name).schema).write.insertInto(name)

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table by swapping in a staging table, so that readers never see a partial write."""
        self._require_external(table)
        staging_table = files.unique_name(table)
        self.create(staging_table, rows.schema, partition_by)
        try:
            self.append(staging_table, repartition_for_write(rows, partition_by))
            self._put_in_place(staging_table, table)
        finally:
            self.drop(staging_table)

    def register(self, table: str, committed_table: CommittedTable) -> None:
        """Register the latest version of a committed table as an external table that any engine can read.

        Call this again after each write. A version that spans several loads is first rewritten as a single load.
        """
        self._require_external(table)
        metadata = committed_table.get().facts
        if len(metadata["loads"]) == 1 and not any(metadata["loads"].values()):
            folder = f"{committed_table.root}/{next(iter(metadata['loads']))}"
        else:
            inherited = {
                name: value
                for name, value in metadata.items()
                if name not in ("operation", "partition_by")
            }
            folder = committed_table.replace(
                committed_table.read(), metadata["partition_by"], **inherited
            ).folder
        staging_table = files.unique_name(table)
        self.create(
            staging_table,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
            folder=folder,
        )
        self._put_in_place(staging_table, table)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def _put_in_place(self, staging_table: str, table: str) -> None:
        """Swap in the staging table. After a crash, reopening the namespace finishes any swap already marked ready."""
        self.drop(table + _READY_SUFFIX)
        self._rename(staging_table, table + _READY_SUFFIX)
        self._take_over(table)

    def _take_over(self, table: str) -> None:
        if self.has(table + _READY_SUFFIX):
            self.drop(table)
            self._rename(table + _READY_SUFFIX, table)

    def move_to(
        self, table: str, folder: str, partition: Mapping[str, str | None]
    ) -> None:
        """Set the location of a partition, or of the table if ``partition`` is empty."""
        clause = _partition_clause(partition)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} {clause} SET LOCATION {_sql_string_literal(folder)}"
        )

    def create_from(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Create a table from a DataFrame if it does not exist. Return True if it was created."""
        if self.has(table):
            return False
        self.replace(table, rows, partition_by)
        return True

    def create_view(self, view: str, query: str) -> None:
        """Create a view from a query if it does not exist."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(view)} AS {query}")

    def add_column(self, table: str, column: str, column_type: str) -> None:
        """Add a nullable column to the table schema. This is idempotent and does not rewrite any files."""
        data_type = DataType.fromDDL(column_type)
        current_types = {
            field.name.lower(): field.dataType
            for field in self.spark.table(self.qualified(table)).schema
        }
        if column.lower() not in current_types:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({identifier(column)} {data_type.simpleString()})"
            )
        elif current_types[column.lower()] != data_type:
            raise ValueError(
                f"{self.qualified(table)} already has a column {column} of another type"
            )

    def drop(self, table: str) -> None:
        """Drop a table from the catalog if it exists."""
        self._require_external(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def _require_external(self, table: str) -> None:
        if (
            self.has(table)
            and self.spark.catalog.getTable(self.qualified(table)).tableType
            != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.qualified(table)} is not an external table, so dropping it could delete data"
            )
