"""Retail warehouse lifecycle: create, load, optimize and drop. The phases can run individually or in sequence."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.plans.lakehouse.compaction import TARGET_FILE_BYTES, optimize
from lakewright.session import batched_listing, run_in_parallel
from lakewright.sources.catalog import Namespace, conform_to_schema
from lakewright.sources.schemas import RETAIL_SCHEMAS
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import checkpoint

# Reports join on these keys to a filtered date dimension, which enables dynamic partition pruning.
PARTITION_KEYS = {
    "channel_sales": ["sold_date_sk"],
    "channel_returns": ["returned_date_sk"],
}


def create_tables(warehouse: Namespace) -> None:
    """Create any missing tables as empty tables with their declared schemas."""
    for table, schema in RETAIL_SCHEMAS.items():
        warehouse.create(table, schema, PARTITION_KEYS.get(table, ()))


def load_tables(warehouse: Namespace, source: str) -> None:
    """Overwrite every table from the source, casting to the declared types and trimming strings."""

    def load(table: str) -> None:
        df = conform_to_schema(
            load_table(warehouse.spark, source, table, declared=False),
            RETAIL_SCHEMAS[table],
            trim=True,
        )
        warehouse.replace(table, df, PARTITION_KEYS.get(table, ()))

    run_in_parallel(warehouse.spark, load, reversed(RETAIL_SCHEMAS))


def optimize_tables(
    warehouse: Namespace, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, DataFrame]:
    """Compact small files in each existing table and return the pre-compaction partition statistics by table."""
    tables = [table for table in RETAIL_SCHEMAS if warehouse.has(table)]
    with batched_listing(warehouse.spark):
        stats_before = run_in_parallel(
            warehouse.spark,
            lambda table: optimize(warehouse, table, target_bytes),
            tables,
        )
    return dict(zip(tables, stats_before))


def drop_tables(warehouse: Namespace) -> None:
    """Drop the tables from the catalog if they exist."""
    for table in RETAIL_SCHEMAS:
        warehouse.drop(table)


def summarize_partitions(warehouse: Namespace) -> DataFrame:
    """Count rows and string characters per non-empty table and partition, to validate a load against its source."""

    def select_row_metrics(table: str) -> DataFrame:
        df = warehouse.read(table)
        string_lengths = (
            F.coalesce(F.length(name), F.lit(0))
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        partition_col = (
            F.col(*PARTITION_KEYS[table])
            if table in PARTITION_KEYS
            else F.lit(None).cast("bigint")
        )
        return df.select(
            F.lit(table).alias("table_name"),
            partition_col.alias("partition_sk"),
            sum(string_lengths, F.lit(0).cast("bigint")).alias("characters"),
        )

    with batched_listing(warehouse.spark):
        return checkpoint(
            reduce(DataFrame.unionByName, map(select_row_metrics, RETAIL_SCHEMAS))
            .groupBy("table_name", "partition_sk")
            .agg(
                F.count("*").alias("row_count"), F.sum("characters").alias("text_chars")
            )
        )


def retail_warehouse_load(
    spark: SparkSession, source: str, *, warehouse: Namespace | None = None
) -> DataFrame:
    """Create and load the seven retail tables, partitioning fact tables by date, and return a load summary."""
    warehouse = warehouse or Namespace.scratch(spark, "warehouse")
    create_tables(warehouse)
    load_tables(warehouse, source)
    return summarize_partitions(warehouse)
