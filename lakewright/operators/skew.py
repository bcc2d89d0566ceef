"""Hot key detection and salting for skewed shuffles.

Adaptive query execution alone is not enough: it detects skew by compressed size, so it misses hot keys whose rows are
duplicates and compress well.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

# A key is hot if its row count, estimated from a sample of this fraction, exceeds the target for one task or file.
SAMPLED_SHARE = 0.001
HOT_KEY_ROWS = 2_000_000
# Any key outside the N most frequent accounts for less than 1/N of the rows.
MAX_HOT_KEYS = 4096


@dataclass(frozen=True)
class HotKeys:
    """Salting for skewed ``keys``. ``salts`` is the number of salt buckets for a row's key, 1 unless the key is hot."""

    keys: Sequence[str]
    salts: Column

    def salt(self, rows: DataFrame) -> Column:
        """Return a salt to add to the shuffle key. It is independent of row order, so task retries are deterministic.

        Hashing the input partition ID spreads duplicate rows, and hashing one non-key column splits a key whose rows
        are all in a single partition.
        """
        non_key_fields = (
            f
            for f in rows.schema
            if f.name not in self.keys and isinstance(f.dataType, AtomicType)
        )
        hash_cols = [rows[f"`{f.name}`"] for f in non_key_fields][:1]
        return F.pmod(F.hash(F.spark_partition_id(), *hash_cols), self.salts)

    @property
    def every_salt(self) -> Column:
        """Expression that explodes a row into one copy per salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self.salts - 1))


def _sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # PySpark ignores a seed passed as a keyword argument unless the fraction is passed as one too.
    return rows.select(*keys).sample(fraction=SAMPLED_SHARE, seed=0)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], task_rows: int | None = None
) -> HotKeys | None:
    """Detect keys estimated to exceed ``task_rows`` rows, with one salt per task needed. Return None if there are none.

    Scans the key columns once. Sampling affects only how rows are partitioned, not the results.
    """
    sampled_per_task = (task_rows or HOT_KEY_ROWS) * SAMPLED_SHARE
    key_hash = F.xxhash64(*keys)
    counts_df = _sample_keys(rows, keys).groupBy(key_hash).count()
    hot_counts = dict(
        counts_df.filter(F.col("count") > sampled_per_task)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_counts:
        return None
    # JSON literals, which Spark constant-folds into arrays, are much cheaper to build than a literal per key.
    hashes = F.from_json(F.lit(json.dumps(list(hot_counts))), "array<bigint>")
    salt_counts = F.from_json(
        F.lit(
            json.dumps([math.ceil(n / sampled_per_task) for n in hot_counts.values()])
        ),
        "array<int>",
    )
    num_salts = F.element_at(
        salt_counts, F.array_position(hashes, key_hash).cast("int")
    )
    return HotKeys(
        keys, F.when(key_hash.isin(list(hot_counts)), num_salts).otherwise(1)
    )


def build_hot_key_table(
    rows: DataFrame, keys: Sequence[str], salts_col: str, task_rows: int | None = None
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys with their salt counts, for joins that need key values, not hashes."""
    num_salts = F.ceil(
        F.count("*") / ((task_rows or HOT_KEY_ROWS) * SAMPLED_SHARE)
    ).cast("int")
    counts_df = _sample_keys(rows, keys).groupBy(*keys).agg(num_salts.alias(salts_col))
    return (
        counts_df.filter(F.col(salts_col) > 1)
        .orderBy(F.desc(salts_col))
        .limit(MAX_HOT_KEYS)
    )
