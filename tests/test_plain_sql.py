"""Tests that every job with a reference SQL query matches the result of running that query in DuckDB."""

import pytest

from lakewright.plans.discovery import discover_all_jobs
from lakewright.plans.plain_sql import get_reference_sql
from tests.support import assert_matches_sql, started_together

SQL_JOBS = {
    name: job for name, job in discover_all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def compared(request, spark, tables):
    with started_together(
        request, lambda name: assert_matches_sql(spark, SQL_JOBS[name], tables)
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(compared, name):
    assert compared[name].result() > 0
