"""Copy a schema into another namespace one table at a time, so that an interrupted copy can be resumed."""

import logging
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakewright.session import create_small_df
from lakewright.sources.catalog import Namespace
from lakewright.sources.schemas import RETAIL_SCHEMAS
from lakewright.sources.tables import load_table

logger = logging.getLogger(__name__)

COPY_REPORT_SCHEMA = "table_name string, action string, source_rows bigint, target_rows bigint, seconds double"
DIMENSION_TABLES = ("date_dim", "outlets", "item_dim", "shoppers")


def _copy_table(source: str, target: Namespace, table: str) -> tuple[str, int, int]:
    source_df = load_table(target.spark, source, table, declared=False)
    source_count = source_df.count()
    if target.has(table):
        target_df = target.read(table)
        if target_df.dtypes == source_df.dtypes and target_df.count() == source_count:
            return "skipped", source_count, source_count
    target.replace(table, source_df)
    return "copied", source_count, target.read(table).count()


def copy_tables(source: str, target: Namespace, tables: Iterable[str]) -> DataFrame:
    """Copy tables in order and report whether each was ``copied``, ``skipped`` or ``failed``.

    A table is skipped if it exists in the target with the same schema and row count. A failure does not stop the
    remaining tables from being copied.
    """
    report = []
    for table in tables:
        start_time = time.monotonic()
        try:
            action, *counts = _copy_table(source, target, table)
        except Exception:
            logger.exception("could not copy %s", table)
            action, *counts = "failed", None, None
        elapsed_seconds = time.monotonic() - start_time
        logger.info("%s: %s in %.1f s", table, action, elapsed_seconds)
        report.append((table, action, *counts, elapsed_seconds))
    return create_small_df(target.spark, report, COPY_REPORT_SCHEMA)


def resumable_table_copy(
    spark: SparkSession, source: str, *, target: Namespace | None = None
) -> DataFrame:
    """Copy the retail dimension tables, then all retail tables, and return the report of the second run."""
    target = target or Namespace.scratch(spark, "copy")
    copy_tables(source, target, DIMENSION_TABLES)
    return copy_tables(source, target, RETAIL_SCHEMAS)
