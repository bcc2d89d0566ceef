"""Run all retail reports and persist their results, resuming from any previous run."""

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.discovery import Job, discover_jobs
from lakewright.plans.retail import customers, items, logistics, returns, sales, trends
from lakewright.session import run_in_parallel, create_small_df
from lakewright.sources import files
from lakewright.sources.commits import CommittedTable
from lakewright.sources.workspace import new_workspace

logger = logging.getLogger(__name__)

REPORTS = discover_jobs(sales, returns, customers, items, trends, logistics)
RUN_LOG_SCHEMA = (
    "report string, status string, row_count bigint, seconds double, error string"
)


def load_sql_reports(spark: SparkSession, sql_dir: str) -> dict[str, Job]:
    """Create a report job for each ``NAME.sql`` file in a directory.

    Each file holds one Spark SQL query over the tables registered by ``use_source``.
    """

    def make_job(path: str) -> Job:
        return lambda session, _: session.sql(files.read_text(session, path))

    file_names = (
        name for name in files.list_names(spark, sql_dir) if name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): make_job(files.child_path(sql_dir, name))
        for name in file_names
    }


def run_reports(
    spark: SparkSession,
    source: str,
    output: str,
    reports: Mapping[str, Job] = REPORTS,
    parallelism: int = 8,
) -> DataFrame:
    """Write each report under ``output/reports`` and return one status row per report.

    A report whose result already exists is marked ``skipped``. One that raises is marked ``failed`` without stopping
    the others, and is retried by the next run with the same output. Status rows are also appended to
    ``output/run_log``. Pass ``parallelism=1`` to time each report in isolation.
    """

    def run_report(name: str) -> tuple:
        result_table = CommittedTable(spark, f"{output}/reports/{name}")
        if result_table.exists():
            return name, "skipped", result_table.get().facts["total_rows"], 0.0, None
        start_time = time.monotonic()
        try:
            row_count = result_table.replace(reports[name](spark, source)).facts[
                "total_rows"
            ]
        except Exception as error:
            logger.exception("report %s failed", name)
            return (
                name,
                "failed",
                None,
                time.monotonic() - start_time,
                f"{type(error).__name__}: {error}",
            )
        elapsed_seconds = time.monotonic() - start_time
        logger.info("report %s: %d rows in %.1f s", name, row_count, elapsed_seconds)
        return name, "finished", row_count, elapsed_seconds, None

    status_df = create_small_df(
        spark, run_in_parallel(spark, run_report, reports, parallelism), RUN_LOG_SCHEMA
    )
    CommittedTable(spark, f"{output}/run_log").append(status_df)
    return status_df


def retail_report_suite(spark: SparkSession, source: str) -> DataFrame:
    """Run all retail reports in a new workspace and return the status, row count and duration of each."""
    return run_reports(spark, source, new_workspace(spark, "retail_reports"))
