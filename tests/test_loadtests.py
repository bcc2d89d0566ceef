"""Tests for load-test analysis on handwritten logs, and for the error bounds of approximate percentiles."""

import math
import random
from decimal import Decimal

from lakewright.plans.loadtests import latency, query_times
from lakewright.sources.commits import read_committed_table
from tests.support import assert_rows, read_records, write_tables


def make_request_record(elapsed_ms, label="Q1", success="TRUE", **overrides):
    row = {
        "suite_run": 1,
        "config": "flat",
        "phase": "query",
        "start_ms": 100,
        "request_label": label,
    }
    return row | {"elapsed_ms": elapsed_ms, "success": success} | overrides


def test_percentiles_are_not_interpolated(spark, tmp_path):
    log = [
        make_request_record(1),
        make_request_record(2, success=None),
        make_request_record(3, success="false"),
        make_request_record(4),
        make_request_record(None),
    ]
    report_df = latency.latency_report(
        spark, write_tables(tmp_path, request_log=log), output=str(tmp_path)
    )
    assert_rows(report_df, [(1, "query", 4, 2, 50.0, 4, 2.5, 1, 4, 3, 4, 4)])
    assert read_committed_table(spark, f"{tmp_path}/failed_requests").count() == 2


def test_duration_bands_include_lower_bound(spark, tmp_path):
    log = [
        make_request_record(10_000),
        make_request_record(0, config="partitioned"),
        make_request_record(9_999, "Q2"),
    ]
    speedup_df = query_times.config_speedup(
        spark, write_tables(tmp_path, request_log=log), output=str(tmp_path)
    )
    expected = [
        ("Q1", 10.0, 0.0, None, "10_to_30", "under_10"),
        ("Q2", 9.999, None, None, "under_10", None),
    ]
    assert_rows(speedup_df, expected)
    expected_bands = [
        ("flat", "10_to_30", 1),
        ("flat", "under_10", 1),
        ("partitioned", "under_10", 1),
    ]
    assert_rows(read_committed_table(spark, f"{tmp_path}/bands"), expected_bands)


def test_query_counts_as_failed_if_any_execution_fails(spark, tmp_path):
    log = [
        make_request_record(49, "Q0"),
        make_request_record(1950, "Q2"),
        make_request_record(2000, "Q1"),
        make_request_record(9000, "Q3"),
        make_request_record(None, "Q3"),
    ]
    log.append(make_request_record(5, success="false", suite_run=2))
    summary_df = query_times.query_time_summary(
        spark, write_tables(tmp_path, request_log=log)
    )
    assert_rows(
        summary_df,
        [(1, 3, 1, Decimal(4), 2.0, "Q0", "Q1"), (2, 0, 1, None, None, None, None)],
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, tables, tmp_path):
    rng = random.Random(2)
    log = read_records(tables, "request_log") + [
        make_request_record(rng.randrange(10**7)) for _ in range(120_000)
    ]
    estimates = latency.latency_percentiles_approx(
        spark, write_tables(tmp_path, request_log=log)
    ).collect()
    assert estimates
    for config, phase, num_samples, min_ms, max_ms, *percentiles in estimates:
        latencies = (
            row["elapsed_ms"]
            for row in log
            if (row["config"], row["phase"]) == (config, phase)
        )
        sorted_ms = sorted(
            elapsed_ms for elapsed_ms in latencies if elapsed_ms is not None
        )
        assert (num_samples, min_ms, max_ms) == (
            len(sorted_ms),
            sorted_ms[0],
            sorted_ms[-1],
        )
        tolerance = math.ceil(num_samples / 10_000) + 1
        for percent, estimate in zip(latency.PERCENTILES, percentiles):
            rank = num_samples * percent // 100
            assert (
                sorted_ms[max(rank - tolerance, 0)]
                <= estimate
                <= sorted_ms[min(rank + tolerance, num_samples - 1)]
            )
