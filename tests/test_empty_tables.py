"""Test that no job fails or returns spurious rows when its input tables are empty."""

import pytest

from lakewright.plans.discovery import discover_all_jobs
from lakewright.plans.retail.suite import REPORTS
from lakewright.sources.schemas import TABLE_SCHEMAS
from tests.support import started_together, write_tables

# Jobs that return a fixed number of rows, even for empty input.
EXPECTED_ROW_COUNTS = {
    "channel_overlap": 1,
    "collection_backup_restore": 2,
    "quantity_band_stats": 5,
    "resumable_table_copy": 7,
    "retail_report_suite": len(REPORTS),
    "review_classifier_confusion": 36,
    "snapshot_time_travel": 3,
    "table_profile": 48,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_source = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )
    jobs = discover_all_jobs()
    with started_together(
        request, lambda name: jobs[name](spark, empty_source).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", discover_all_jobs())
def test_job_handles_empty_tables(results, name):
    rows = results[name].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    assert not any("failed" in tuple(row) for row in rows)
