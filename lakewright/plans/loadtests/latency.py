"""Latency, error rates and pass/fail results per load-test run.

A sample is a request with a non-null elapsed time. Failed and duplicate samples are included in every metric.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.formatting import duration_text
from lakewright.functions.numbers import first_match
from lakewright.operators.aggregates import exact_percentiles
from lakewright.operators.ordering import top_n_per_group
from lakewright.sources.commits import store
from lakewright.sources.tables import load_table
from lakewright.sources.workspace import new_workspace

PERCENTILES = (50, 90, 99)

# Maps each phase to (label prefix of its timed statements, number of slowest statements to report).
SLOWEST_BY_PHASE = {"query": ("Q", 10), "insert": ("INSERT INTO", 8)}

_PHASE_KEYS = ["suite_run", "phase"]


def is_successful() -> Column:
    """Check whether ``success`` equals "true", ignoring case. Any other value, including null, counts as an error."""
    return F.coalesce(F.col("success").rlike(r"(?i)\Atrue\z"), F.lit(False))


def _load_latency_samples(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "request_log").filter(
        F.col("elapsed_ms").isNotNull()
    )


def _aggregate_phase_totals(samples: DataFrame) -> DataFrame:
    error_count = F.count_if(~is_successful())
    return samples.groupBy(*_PHASE_KEYS).agg(
        F.count("*").alias("samples"),
        error_count.alias("errors"),
        (100 * error_count / F.count("*")).alias("error_pct"),
        (F.max(F.col("start_ms") + F.col("elapsed_ms")) - F.min("start_ms")).alias(
            "span_ms"
        ),
        F.avg("elapsed_ms").alias("avg_ms"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )


def latency_report(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Return sample and error counts, duration and exact latency percentiles per run and phase.

    Also writes the individual failed requests to ``output/failed_requests``.
    """
    store(
        failed_requests(spark, source),
        f"{output or new_workspace(spark, 'latency_report')}/failed_requests",
    )
    samples = _load_latency_samples(spark, source)
    percentiles = exact_percentiles(samples, _PHASE_KEYS, "elapsed_ms", PERCENTILES)
    percentiles_ms = percentiles.withColumnsRenamed(
        {f"p{percent}": f"p{percent}_ms" for percent in PERCENTILES}
    )
    return _aggregate_phase_totals(samples).join(percentiles_ms, _PHASE_KEYS)


def failed_requests(
    spark: SparkSession, source: str, *, message_length: int = 80
) -> DataFrame:
    """Return each failed sample with its label and its response message, truncated to fit on one report line."""
    message = F.substring("response_message", 1, message_length).alias("message")
    return (
        _load_latency_samples(spark, source)
        .filter(~is_successful())
        .select(*_PHASE_KEYS, "start_ms", "request_label", message)
    )


def latency_percentiles_approx(
    spark: SparkSession, source: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles per configuration and phase across all runs, using fixed-size mergeable sketches.

    The relative rank error is at most ``1 / accuracy``. Count, minimum and maximum are exact.
    """
    estimates = F.percentile_approx(
        "elapsed_ms", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        _load_latency_samples(spark, source)
        .groupBy("config", "phase")
        .agg(
            F.count("*").alias("samples"),
            F.min("elapsed_ms").alias("min_ms"),
            F.max("elapsed_ms").alias("max_ms"),
            *(
                estimates[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def slowest_requests(
    spark: SparkSession,
    source: str,
    *,
    phases: Mapping[str, tuple[str, int]] = SLOWEST_BY_PHASE,
) -> DataFrame:
    """Return the slowest queries and inserts of each run, with human-readable durations."""
    label = F.col("request_label")
    phase_limit = first_match(
        [
            ((F.col("phase") == phase) & label.startswith(prefix), limit)
            for phase, (prefix, limit) in phases.items()
        ]
    )
    statements = _load_latency_samples(spark, source).filter(
        F.col("phase").isin(*phases) & phase_limit.isNotNull()
    )
    max_limit = max(limit for _, limit in phases.values())
    elapsed_text = duration_text(F.col("elapsed_ms")).alias("elapsed_text")
    return (
        top_n_per_group(
            statements,
            _PHASE_KEYS,
            [F.desc("elapsed_ms"), "start_ms", label],
            max_limit,
        )
        .filter(F.col("position") <= phase_limit)
        .select(*_PHASE_KEYS, "position", label, "elapsed_ms", elapsed_text)
    )


def suite_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each run's totals and verdict (PASS if it has no errors). Duration excludes idle time between phases."""
    return (
        _aggregate_phase_totals(_load_latency_samples(spark, source))
        .groupBy("suite_run")
        .agg(
            F.count("*").alias("phases"),
            F.sum("samples").alias("samples"),
            F.sum("errors").alias("errors"),
            F.sum("span_ms").alias("duration_ms"),
        )
        .withColumn("verdict", F.when(F.col("errors") == 0, "PASS").otherwise("FAIL"))
    )
