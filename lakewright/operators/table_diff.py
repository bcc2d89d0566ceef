"""Compute the diff between two versions of a table, and apply it to the old version.

Tables are treated as multisets: keys may be null or non-unique, and duplicate rows are counted. Comparisons are
null-safe, and strings must match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.full_join import column_named, full_join
from lakewright.operators.joins import look_up
from lakewright.sources.workspace import materialize

COPIES_AT_ONCE = 100_000


def _compute_net_counts(*signed_dfs: tuple[DataFrame, int]) -> DataFrame:
    """Return each distinct row with its net signed count as ``copies``, dropping rows that net to zero."""
    union_df, *other_dfs = (
        df.withColumn("copies", F.lit(sign)) for df, sign in signed_dfs
    )
    for df in other_dfs:
        union_df = union_df.union(df)
    return (
        union_df.groupBy(*union_df.columns[:-1])
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") != 0)
    )


def _replicate_rows(rows: DataFrame, copies: Column, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, given its upper bound ``max_copies``. Large counts are split across tasks."""
    rows = rows.withColumn("copies", copies)
    if max_copies > COPIES_AT_ONCE:
        chunk_offset = F.explode(
            F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))
        )
        chunk_size = F.least(F.col("copies") - F.col("done"), F.lit(COPIES_AT_ONCE))
        chunks_df = (
            rows.withColumn("done", chunk_offset)
            .withColumn("copies", chunk_size)
            .drop("done")
        )
        rows = chunks_df.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, the ``change`` type, and other columns as ``old_NAME`` and ``new_NAME`` (null if absent).

    Identical rows cancel out one for one, in the only shuffle of the full tables. A key with exactly one remaining row
    in each version is reported as ``changed``. All other remaining rows, including duplicates, are ``removed`` or
    ``added``, so non-unique keys cause no join fan-out. Column order may differ between the versions.
    """
    if dict(old.dtypes) != dict(new.dtypes) or not keys:
        raise ValueError(
            "a comparison needs a key, and two versions with the same columns and types"
        )
    value_cols = [name for name in old.columns if name not in keys]
    key_struct = F.struct(
        *(column_named(name).alias(f"key{i}") for i, name in enumerate(keys))
    ).alias("key")
    columns = [
        key_struct,
        *(column_named(name).alias(f"value{i}") for i, name in enumerate(value_cols)),
    ]
    net_df = materialize(
        _compute_net_counts((old.select(*columns), -1), (new.select(*columns), 1))
    )
    copies = F.col("copies")

    is_update = ((F.sum(F.abs(copies)) == 2) & (F.sum(copies) == 0)).alias("is_pair")
    updated_keys_df = materialize(
        net_df.groupBy("key").agg(is_update).filter("is_pair")
    )
    # This extra join key matches only for the old and new rows of an update, so all other rows stay unmatched.
    join_tag = F.when(F.col("is_pair"), 0).when(copies < 0, -1).otherwise(1)
    tagged_df = (
        look_up(net_df, updated_keys_df, ["key"], "left")
        .withColumn("lane", join_tag)
        .drop("is_pair")
    )
    joined_df = full_join(
        tagged_df.filter(copies < 0),
        tagged_df.filter(copies > 0),
        ["key", "lane"],
        ("old_", "new_"),
    )

    change_type = F.when(F.col("found_in") == "both", "changed").when(
        F.col("found_in") == "left", "removed"
    )
    max_copies = net_df.agg(F.max(F.abs(copies))).first()[0] or 0
    return _replicate_rows(
        joined_df, F.abs(F.coalesce("old_copies", "new_copies")), max_copies
    ).select(
        *(F.col(f"key.key{i}").alias(name) for i, name in enumerate(keys)),
        change_type.otherwise("added").alias("change"),
        *(
            F.col(f"{side}value{i}").alias(side + name)
            for side in ("old_", "new_")
            for i, name in enumerate(value_cols)
        ),
    )


def apply_diff(old: DataFrame, diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild the new version from ``old`` and a ``diff_tables`` result. Removing a missing row raises an error."""
    aliases = [f"column{i}" for i in range(len(old.columns))]

    def select_side(prefix: str, excluded_change: str) -> DataFrame:
        columns = (
            column_named(name if name in keys else prefix + name)
            for name in old.columns
        )
        return (
            diff.filter(F.col("change") != excluded_change)
            .select(*columns)
            .toDF(*aliases)
        )

    net_df = materialize(
        _compute_net_counts(
            (old.toDF(*aliases), 1),
            (select_side("old_", "added"), -1),
            (select_side("new_", "removed"), 1),
        )
    )
    min_copies, max_copies = net_df.agg(F.min("copies"), F.max("copies")).first()
    if (min_copies or 0) < 0:
        raise ValueError("the changes were not made from this version")
    return _replicate_rows(net_df, F.col("copies"), max_copies or 0).toDF(*old.columns)
