"""Dataset splitting: exact-size random splits, time-based splits, leading fractions and per-worker batches.

Randomness comes from hashing the seed with each row's unique key, so it is independent of row order, file layout and
task retries.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakewright.functions.numbers import first_match
from lakewright.operators.ordering import with_row_number

MAX_SORT_ROWS = 100_000

_BITS_PER_PASS = 12
_INITIAL_SHIFT = 64 - _BITS_PER_PASS
_SKETCH_ACCURACY = 10_000


def _lot(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def _compute_hash_histogram(hashed_df: DataFrame, shift: int) -> list[Row]:
    return sorted(hashed_df.groupBy(F.shiftright("_lot", shift)).count().collect())


def _find_row_at_position(
    hashed_df: DataFrame,
    position: int,
    histogram: list[Row],
    shift: int,
    sortable_rows: int,
) -> Row:
    """Return the row at ``position`` in hash order by radix selection. Each pass narrows the search 4,096-fold."""
    for bucket, size in histogram:
        if position < size:
            bucket_df = hashed_df.filter(F.shiftright("_lot", shift) == bucket)
            if size <= sortable_rows or shift < _BITS_PER_PASS:
                return bucket_df.orderBy(*hashed_df.columns).offset(position).first()
            next_shift = shift - _BITS_PER_PASS
            return _find_row_at_position(
                bucket_df,
                position,
                _compute_hash_histogram(bucket_df, next_shift),
                next_shift,
                sortable_rows,
            )
        position -= size
    raise IndexError("the position lies beyond the last row")


def split_randomly(
    df: DataFrame,
    key: str,
    get_split_sizes: Callable[[int], Mapping[str, int]],
    seed: int,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Add a random ``split`` column. ``get_split_sizes`` maps the total row count to the exact size of each split.

    The dataset is not sorted or shuffled. Histograms of the hashed keys locate the first row of each split, and every
    row is then labelled by comparing it with those boundaries.
    """
    hashed_df = df.select(_lot(key, seed).alias("_lot"), key)
    histogram = _compute_hash_histogram(hashed_df, _INITIAL_SHIFT)
    row_count = sum(size for _, size in histogram)
    split_sizes = {
        name: size for name, size in get_split_sizes(row_count).items() if size
    }
    if sum(split_sizes.values()) != row_count or any(
        size < 0 for size in split_sizes.values()
    ):
        raise ValueError(f"{split_sizes} does not divide {row_count} rows")
    *leading_splits, last_split = split_sizes or [None]
    cases = []
    for name, end in zip(leading_splits, accumulate(split_sizes.values())):
        end_hash, end_key = _find_row_at_position(
            hashed_df, end, histogram, _INITIAL_SHIFT, sortable_rows
        )
        cases.append(
            (
                (_lot(key, seed) < end_hash)
                | ((_lot(key, seed) == end_hash) & (F.col(key) < end_key)),
                name,
            )
        )
    return df.withColumn("split", first_match(cases, last_split).cast("string"))


def split_by_time(
    df: DataFrame, time_col: str, validation_periods: int = 1, test_periods: int = 1
) -> DataFrame:
    """Add a ``split`` column: test for the latest distinct periods, validation for those before, train for the rest."""
    latest = (
        df.select(time_col)
        .dropna()
        .distinct()
        .orderBy(F.desc(time_col))
        .take(test_periods + validation_periods)
    )
    holdout_cases = [
        (F.col(time_col) == row[0], "test" if i < test_periods else "validation")
        for i, row in enumerate(latest)
    ]
    return df.withColumn("split", first_match(holdout_cases, "train"))


def take_fraction_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Return the floor(n * fraction) rows with the lowest values of a unique numeric key, with a 0-based ``position``.

    A quantile sketch gives a guaranteed upper bound on the cutoff key, so only rows up to it are read and sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    upper_quantile = min(1.0, fraction + 2 / _SKETCH_ACCURACY)
    approx_cutoff = F.percentile_approx(
        F.col(key).cast("double"), upper_quantile, _SKETCH_ACCURACY
    )
    row_count, bound, max_key = df.agg(F.count("*"), approx_cutoff, F.max(key)).first()
    # The sketch stores doubles, which can round to just below the 64-bit key they represent.
    cutoff_key = (
        None
        if bound is None
        else min(max_key, math.ceil(math.nextafter(bound, math.inf)))
    )
    numbered_df = with_row_number(df.filter(F.col(key) <= cutoff_key), [key])
    return numbered_df.filter(
        F.col("position") < math.floor(row_count * Fraction(str(fraction)))
    )


def shuffle_into_batches(
    df: DataFrame, key: str, seed: int, workers: int, batch_size: int
) -> DataFrame:
    """Add a random 0-based ``position``, then shard the rows by ``worker`` and batch each shard by ``batch_no``.

    Shards are contiguous position ranges of ceil(n / workers) rows or fewer. A worker's final partial batch is kept.
    """
    if workers < 1 or batch_size < 1:
        raise ValueError("there must be at least one worker and one row per batch")
    shuffled_df = with_row_number(df, [_lot(key, seed), key])
    rows_per_worker = F.lit(max(1, -(-shuffled_df.count() // workers)))
    return shuffled_df.withColumns(
        {
            "worker": F.call_function("div", "position", rows_per_worker).cast("int"),
            "batch_no": F.call_function(
                "div", F.col("position") % rows_per_worker, F.lit(batch_size)
            ),
        }
    )
